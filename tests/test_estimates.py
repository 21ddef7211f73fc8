"""Tests that sketches, samples and predictions stay within their documented error bounds."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, to_sorted_rows
from topicloom.operators.classification import predict_labels
from topicloom.operators.corpus import with_tokens
from topicloom.queries import scoring, terms, text


@pytest.fixture(params=["sample", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_terms_within_error_bounds(spark, data):
    corpus_rows = data.corpus().select("lang", "tokens").collect()
    estimates = terms.approx_distinct_terms(spark, data.folder).collect()
    assert len(estimates) == len({lang for lang, _ in corpus_rows}) + 1
    for row in estimates:
        token_lists = [
            tokens
            for lang, tokens in corpus_rows
            if row.scope == "all" or lang == row.lang
        ]
        assert (row.n_articles, row.n_tokens) == (
            len(token_lists),
            sum(map(len, token_lists)),
        )
        assert row.approx_terms == pytest.approx(
            len(set().union(*token_lists)), rel=0.05, abs=2
        )


def test_approx_frequent_terms_within_error_bounds(spark, data):
    counts = Counter(token for row in data.corpus().collect() for token in row.tokens)
    total = counts.total()
    estimates = terms.approx_frequent_terms(spark, data.folder).collect()
    assert {row.term for row in estimates} >= {
        t for t, n in counts.items() if n >= 0.001 * total
    }
    for row in estimates:
        assert row.total_tokens == total
        assert counts[row.term] >= 0.0005 * total
        assert abs(row.approx_tf - counts[row.term]) <= 0.0005 * total


def test_approx_length_quantiles_within_error_bounds(spark, data):
    rows = (
        with_tokens(data.texts(), data.tokenizer).filter("text IS NOT NULL").collect()
    )
    measures = {
        "chars": np.array([len(row.text) for row in rows]),
        "tokens": np.array([len(row.tokens) for row in rows]),
    }
    estimates = text.approx_length_quantiles(spark, data.folder).collect()
    assert len(estimates) == 14
    for measure, percentile, value, n_articles in estimates:
        values = measures[measure]
        assert n_articles == len(rows) and value in values
        assert (values < value).sum() <= (percentile + 0.5) / 100 * len(rows) + 1
        assert (values <= value).sum() >= (percentile - 0.5) / 100 * len(rows) - 1


def test_estimates_on_empty_corpus(spark, empty_tables):
    assert to_sorted_rows(terms.approx_distinct_terms(spark, empty_tables)) == [
        ("all", None, 0, 0, 0)
    ]
    assert terms.approx_frequent_terms(spark, empty_tables).isEmpty()
    assert text.approx_length_quantiles(spark, empty_tables).isEmpty()
    expected = [(topic, 0, 0, 0, 0.0) for topic in range(20)]
    assert_same_rows(scoring.sampled_topic_dominance(spark, empty_tables), expected)


def test_sampled_topic_dominance_within_error_bounds(spark, sample):
    exact_counts = Counter(
        topic for (topic,) in to_sorted_rows(sample.scored().select("dominant_topic"))
    )
    estimates = scoring.sampled_topic_dominance(spark, sample.folder).collect()
    corpus_size = exact_counts.total()
    sample_size = sum(row.n_dominant for row in estimates)
    assert len(estimates) == 20
    assert abs(sample_size - 0.05 * corpus_size) <= 1 + math.sqrt(corpus_size)
    for row in estimates:
        share = exact_counts[row.topic_id] / corpus_size
        assert (row.n_corpus, row.n_sampled) == (corpus_size, sample_size)
        assert (
            abs(row.share - share)
            <= 4 * math.sqrt(share * (1 - share) / sample_size) + 2 / sample_size
        )


def test_category_prediction_beats_majority_baseline_on_test_set(spark, sample):
    predictions_df = scoring.category_prediction(spark, sample.folder)
    rows = predictions_df.join(sample.table("articles"), "article_id").collect()
    (majority_class, _), *_ = Counter(
        row.category for row in rows if row.role == "train"
    ).most_common()
    test_rows = [row for row in rows if row.role == "test"]
    gain = sum(
        (row.predicted == row.category) - (majority_class == row.category)
        for row in test_rows
    )
    assert gain / len(test_rows) >= 0.25
    assert all(0 < row.confidence <= 1 for row in rows)


@pytest.mark.parametrize(
    "trains, expected", [("id < 0", (None, None)), ("id = 0", ("a", 1.0))]
)
def test_prediction_uses_only_training_labels(spark, trains, expected):
    rows = [(0, "a", [1.0, 0.0]), (1, "b", [0.0, 1.0]), (2, None, [0.0, 0.0])]
    scored_df = spark.createDataFrame(
        rows, "id int, label string, mixture array<double>"
    )
    predictions_df = predict_labels(scored_df, "label", F.expr(trains))
    assert (
        to_sorted_rows(predictions_df.select("predicted", "confidence"))
        == [expected] * 3
    )
