"""Tests for language identification: exact inference, gradient checks and held-out accuracy."""

import random
from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import SYLLABLES, documents, random_text, read_table_rows
from topicloom.llm import queries
from topicloom.llm.language_id import (
    TrainingConfig,
    fit_language_model,
    identify_languages,
    word_languages,
)
from topicloom.llm.word_crf import WordCrf, EncodedTexts, forward_backward

FAST_TRAINING_CONFIG = TrainingConfig(sample_size=80, steps=30, feature_bits=14)


def labelled_rows():
    rng = random.Random(14)
    rows = [
        (i, random_text(rng, 60, lang), lang)
        for i, lang in enumerate(list(SYLLABLES) * 30)
    ]
    return [*rows, (200, None, "aa"), (201, "12 34", "digits"), (202, "no label", None)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(documents(spark, labelled_rows()), FAST_TRAINING_CONFIG)


def test_forward_backward_equals_summing_over_all_paths():
    rng = np.random.default_rng(0)
    scores = rng.normal(0, 2, (6, 3))
    transitions = rng.normal(0, 1, (3, 3))
    texts = [[0, 1], [], [2, 3, 3, 5, 1], [4], [5, 0]]
    marginals = []
    transition_counts = np.zeros((3, 3))
    for text in filter(None, texts):
        paths = np.array(list(product(range(3), repeat=len(text))))
        path_probs = np.exp(
            scores[text, paths].sum(1) + transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        path_probs /= path_probs.sum()
        marginals += [np.bincount(labels, path_probs) for labels in paths.T]
        for prev_labels, next_labels in pairwise(paths.T):
            np.add.at(transition_counts, (prev_labels, next_labels), path_probs)
    word_ids = np.array(sum(texts, []))
    lengths = np.array([len(text) for text in texts])
    actual = forward_backward(scores, transitions, word_ids, lengths)
    np.testing.assert_allclose(actual[0], marginals, atol=1e-5)
    np.testing.assert_allclose(actual[1], transition_counts, atol=1e-5)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    true_labels = (0, 0, 1)
    crf = WordCrf(("x", "y"), rng.normal(0, 0.2, (2, 16)), rng.normal(size=(2, 2)))
    words = EncodedTexts.of(pa.array(["One, two: três!"]))

    def log_likelihood():
        scores = crf.features(words.distinct).scores(crf.weights)
        path_scores = {
            path: scores[words.numbers, path].sum()
            + crf.transitions[path[:-1], path[1:]].sum()
            for path in product(range(2), repeat=3)
        }
        return path_scores[true_labels] - np.logaddexp.reduce(
            list(path_scores.values())
        )

    for params, gradient in zip(crf[1:], crf.gradients(words, np.array(true_labels))):
        for i in range(params.size):
            baseline = log_likelihood()
            params.flat[i] += 1e-7
            assert (log_likelihood() - baseline) / 1e-7 == pytest.approx(
                gradient.flat[i], abs=1e-4
            )


def test_learned_transitions_improve_code_switched_predictions(spark, model):
    rng = random.Random(15)
    spans = [(rng.choice(list(SYLLABLES)), rng.randint(4, 15)) for _ in range(150)]
    docs = documents(
        spark, [(1, " ".join(random_text(rng, n, lang) for lang, n in spans))]
    )
    true_labels = [lang for lang, count in spans for _ in range(count)]

    def evaluate(crf):
        predictions = docs.select(word_languages(spark, crf, "text")).first()[0]
        return np.mean(
            [
                w.probability * (w.lang == lang)
                for w, lang in zip(predictions, true_labels)
            ]
        )

    assert evaluate(model) > max(
        0.97, evaluate(model._replace(transitions=0 * model.transitions))
    )


def test_edge_case_texts(spark, model):
    rng = random.Random(16)
    mixed_text = f"{random_text(rng, 30_000, 'aa')} {random_text(rng, 70_000, 'cc')}"
    texts = [
        None,
        "",
        " 12 -- 🌋 ́",
        random_text(rng, 9, "dd").upper() + "!!!",
        mixed_text,
        "語",
    ]
    rows = [*enumerate(texts), *[(None, random_text(rng, 9, "bb"))] * 2]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert [row.doc_id for row in predictions] == [doc_id for doc_id, _ in rows]
    assert [row[1:] for row in predictions[:3]] == [("und", 0)] * 3
    assert [predictions[i].lang_pred for i in (3, 4, 6, 7)] == ["dd", "cc", "bb", "bb"]
    assert predictions[4].score == pytest.approx(0.7, abs=0.01)
    assert model.languages == tuple(SYLLABLES) and predictions[5].lang_pred in SYLLABLES


def test_training_is_independent_of_row_order(spark, model):
    retrained = fit_language_model(
        documents(spark, labelled_rows()[::-1]).repartition(7), FAST_TRAINING_CONFIG
    )
    np.testing.assert_array_equal(retrained.weights, model.weights)


def test_handles_no_labels_single_label_ties_and_empty_input(spark, model):
    docs = documents(spark, [(1, "word", "zz"), (2, "7")])
    empty_docs = documents(spark, [])
    crfs = [
        fit_language_model(empty_docs),
        fit_language_model(docs),
        WordCrf.blank(("x", "y"), 4),
    ]
    predictions = [
        [row[1:] for row in identify_languages(docs, crf).collect()] for crf in crfs
    ]
    assert predictions == [
        [first, ("und", 0)] for first in (("und", 0), ("zz", 1), ("x", 0.5))
    ]
    assert identify_languages(empty_docs, model).collect() == []


def test_held_out_accuracy_on_sample_table(spark, sample_tables):
    predictions = {
        row.doc_id: row
        for row in queries.document_languages(spark, sample_tables).collect()
    }
    is_correct = []
    for doc_id, text, lang in read_table_rows(
        sample_tables, "documents", "doc_id", "text", "lang"
    ):
        row = predictions.pop(doc_id)
        assert (
            row.held_out == (crc32(str(doc_id).encode()) % 4 == 2)
            and 0 <= row.score <= 1
        )
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, text)))
        if row.held_out and row.lang_pred != "und":
            is_correct.append(row.lang_pred == lang)
    assert not predictions and np.mean(is_correct) > 0.97
