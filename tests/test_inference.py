"""Tests for topic inference and document scoring."""

import math
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests import plain_lda
from tests.comparing import assert_same_rows, to_sorted_rows
from topicloom import TopicModel, Vocabulary
from topicloom.functions import bags
from topicloom.functions.variational import (
    Posterior,
    digamma,
    dirichlet_kl_divergence,
    exp_digamma,
    trigamma,
)
from topicloom.operators.inference import score


def test_special_functions_match_known_values():
    expected = [-np.euler_gamma, -np.euler_gamma - 2 * math.log(2), math.log(1e12)]
    assert digamma(np.array([1.0, 0.5, 1e12])) == pytest.approx(expected, abs=1e-12)
    assert trigamma(np.array([1.0, 0.5])) == pytest.approx(
        [math.pi**2 / 6, math.pi**2 / 2]
    )
    divergences = dirichlet_kl_divergence(
        np.array([[1.0, 1.0], [2.0, 1.0]]), np.ones(2)
    )
    assert divergences == pytest.approx([0.0, math.log(2) - 0.5])


def test_exp_digamma_series_matches_reference():
    values = np.geomspace(1e-2, 1e12, 500)
    np.testing.assert_allclose(
        exp_digamma(values), np.exp(plain_lda.digamma(values)), rtol=1e-12
    )
    assert exp_digamma(np.array([1e-300, 1e-5])).tolist() == [0.0, 0.0]


def test_mixtures_match_reference_implementation(odd):
    model = odd.current.model
    expected = [
        (row.article_id, plain_lda.infer(row.tokens, model)[0].tolist())
        for row in odd.corpus().collect()
    ]
    assert_same_rows(odd.scored().select("article_id", "mixture"), expected)


def test_mixtures_are_bitwise_identical_across_partition_counts(odd):
    corpus = odd.corpus()
    single_partition_rows, multi_partition_rows = (
        to_sorted_rows(
            score(corpus.repartition(n), odd.current.model).select(
                "article_id", "mixture"
            )
        )
        for n in (1, 13)
    )
    assert single_partition_rows == multi_partition_rows


def test_scores_partition_of_long_documents_in_one_task(spark, odd):
    tokens = F.array_repeat(
        F.when(F.col("id") % 2 == 0, "spesies").otherwise("album"), 6_000
    )
    corpus = spark.range(4_000, numPartitions=1).select(tokens.alias("tokens"))
    assert score(corpus, odd.current.model).select("mixture").distinct().count() == 2


def test_bag_slices_cover_batch_in_order(monkeypatch):
    monkeypatch.setattr(bags, "SLICE_ENTRIES", 2)
    tokens = pa.array([["x"], None, ["c", "a", "b", "a"], [], ["b"], ["c", "b"]]).slice(
        1
    )
    features = bags.encode_tokens(
        tokens, pa.array(["a", "b", "c"]), np.array([1.0, 2.0, 3.0])
    )
    slices = list(bags.iter_bag_slices(features))
    assert len(slices) > 1
    assert np.concatenate([part.lengths for part in slices]).tolist() == [0, 3, 0, 1, 2]
    assert np.concatenate([part.weights for part in slices]).tolist() == [
        2,
        2,
        3,
        2,
        2,
        3,
    ]


def test_tiny_masses_and_priors_do_not_underflow():
    vocabulary = Vocabulary(pa.array(["a", "b"]), np.array([1.0, 1e-6]))
    masses = np.array([[1e-4, 1e-5], [1e-5, 50.0]])
    model = TopicModel(vocabulary, masses, np.full(2, 1e-5), 1e-5)
    features = bags.encode_tokens(
        pa.array([["a", "b"], ["b"]]), vocabulary.terms, vocabulary.idf
    )
    posterior = Posterior(bags.BagOfWordsBatch(features), model.for_tasks())
    assert posterior.mixtures().sum(axis=1) == pytest.approx(1.0)
    assert np.isfinite(posterior.bounds()).all()


def test_posterior_fits_variable_length_documents_without_entry_topic_matrix():
    rng = np.random.default_rng(0)
    terms = [f"term{i}" for i in range(400)]
    vocabulary = Vocabulary(pa.array(terms), rng.uniform(0.5, 2.0, 400))
    model = TopicModel(
        vocabulary, rng.gamma(0.1, 50.0, (400, 40)) + 0.1, np.full(40, 0.1), 0.1
    )
    doc_tokens = [rng.choice(terms, size % 500).tolist() for size in range(1_500)]
    batch = bags.BagOfWordsBatch(
        bags.encode_tokens(pa.array(doc_tokens), vocabulary.terms, vocabulary.idf)
    )
    tracemalloc.start()
    posterior = Posterior(batch, model.for_tasks())
    posterior.bounds()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < batch.weights.nbytes * model.num_topics / 4

    for size in (0, 1, 8, 9, 33, 130, 499):
        expected = plain_lda.infer(doc_tokens[size], model)[0]
        np.testing.assert_allclose(posterior.mixtures()[size], expected, rtol=1e-7)
    counts = np.zeros((len(batch.terms), model.num_topics))
    np.add.at(
        counts, batch.places, posterior.responsibilities() * batch.weights[:, None]
    )
    np.testing.assert_allclose(posterior.term_counts(), counts, rtol=1e-10)


def test_rejects_malformed_or_unknown_models(odd):
    model = odd.current.model
    with pytest.raises(ValueError, match="one mass per"):
        replace(model, masses=model.masses[1:])
    with pytest.raises(ValueError, match="positive"):
        replace(model, masses=model.masses * np.nan)
    with pytest.raises(LookupError, match="unheard_of"):
        odd.models.load("unheard_of")
