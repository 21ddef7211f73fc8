"""Tests for vocabulary selection and for sparse and long-format features."""

import math

import pytest
from pyspark.ml.feature import IDF, CountVectorizerModel
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from topicloom import RunConfig
from topicloom.operators.features import fit_term_weights
from topicloom.operators.vocabulary import fit_vocabulary, term_frequencies

DOCUMENTS = [
    (1, ["kota", "kota", "desa", "raja"]),
    (2, ["kota", "desa"]),
    (3, ["kota", "raja", "raja"]),
    (4, ["kota", "laut"]),
]
SCHEMA = "doc_id long, tokens array<string>"


@pytest.fixture
def corpus(spark):
    return spark.createDataFrame(DOCUMENTS, SCHEMA)


def test_term_ids_are_assigned_by_frequency(corpus):
    idf = math.log(5 / 3)
    expected = [(0, "kota", 5, 4, 0.0), (1, "raja", 3, 2, idf), (2, "desa", 2, 2, idf)]
    assert_same_rows(fit_vocabulary(corpus, RunConfig(min_df=2), 4), expected)


def test_max_df_is_inclusive_and_applies_before_vocab_cap(corpus):
    config = RunConfig(min_df=2, max_df=0.5, apply_max_df=True, vocab_size=2)
    assert_same_rows(
        fit_vocabulary(corpus, config, 4).select("term"), [("raja",), ("desa",)]
    )


@pytest.mark.parametrize("partitions", [1, 3])
def test_vocab_cap_breaks_ties_by_code_point(spark, partitions):
    terms = ["𠀡𠀡𠀡", "ｚｚｚ", "zzz", "ééé"]
    corpus_df = spark.createDataFrame(
        [(i, [term]) for i, term in enumerate(terms)], SCHEMA
    )
    vocab_df = fit_vocabulary(
        corpus_df.repartition(partitions), RunConfig(min_df=1, vocab_size=3), 4
    )
    assert_same_rows(
        vocab_df.select("term_id", "term"), [(0, "zzz"), (1, "ééé"), (2, "ｚｚｚ")]
    )


def test_empty_and_null_token_lists_have_no_terms(spark):
    corpus_df = spark.createDataFrame(
        [(1, []), (2, None), (3, ["b", "a", "b"])], SCHEMA
    )
    assert_same_rows(term_frequencies(corpus_df, "doc_id"), [(3, "a", 1), (3, "b", 2)])


def test_sparse_features_match_long_format_and_mllib(odd):
    corpus = odd.prepared_corpus()
    entries = F.inline(
        F.arrays_zip("features.term_ids", "features.counts", "features.weights")
    )
    exploded_df = corpus.features().select("article_id", entries)
    assert_same_rows(
        exploded_df,
        fit_term_weights(odd.corpus(), odd.config, "article_id").drop("term"),
    )

    terms = corpus.vocabulary.terms.to_pylist()
    vectorizer = CountVectorizerModel.from_vocabulary(terms, "tokens", "tf")
    term_counts_df = vectorizer.transform(corpus.documents)
    assert IDF(inputCol="tf").fit(term_counts_df).idf.toArray() == pytest.approx(
        corpus.vocabulary.idf
    )
