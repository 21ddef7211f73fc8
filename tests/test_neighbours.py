"""Tests for nearest-neighbour search against a brute-force baseline."""

import numpy as np
import pytest

from topicloom.operators import neighbours
from topicloom.operators.inference import with_dominant_topic
from topicloom.queries.scoring import related_articles


def make_scored_df(spark, mixtures):
    rows = [
        (7 * i - 20, list(map(float, mixture))) for i, mixture in enumerate(mixtures)
    ]
    df = spark.createDataFrame(rows, "article_id long, mixture array<double>")
    return with_dominant_topic(df)


def assert_within_tolerance(result, scored, tolerance, share=1.0):
    rows = scored.filter("has_signal").select("article_id", "mixture").collect()
    index_by_id = {row.article_id: i for i, row in enumerate(rows)}
    sqrt_mixtures = np.sqrt([row.mixture for row in rows])
    similarity = sqrt_mixtures @ sqrt_mixtures.T
    np.fill_diagonal(similarity, -1)
    ranked_scores = -np.sort(-similarity, axis=1)

    actual = result.collect()
    assert len(actual) == len(rows) * min(5, len(rows) - 1)
    assert len({(row.article_id, row.related_id) for row in actual}) == len(actual)
    within_tolerance = []
    for article_id, rank, related_id, score in actual:
        assert (
            abs(score - similarity[index_by_id[article_id], index_by_id[related_id]])
            < 1e-9
        )
        assert score <= ranked_scores[index_by_id[article_id], rank - 1] + 1e-9
        within_tolerance.append(
            score >= ranked_scores[index_by_id[article_id], rank - 1] - tolerance - 1e-9
        )
    assert np.mean(within_tolerance) >= share


@pytest.mark.parametrize("tolerance", [0.0, 0.02])
def test_meets_target_recall_with_small_blocks_and_duplicates(spark, tolerance):
    mixtures = np.random.default_rng(3).dirichlet(np.full(6, 0.3), 300)
    scored = make_scored_df(spark, [*mixtures, *[mixtures[0]] * 150, np.zeros(6)])
    result = neighbours.find_nearest_documents(
        scored, "article_id", 6, 5, tolerance, 1.0, block_size=60
    )
    assert_within_tolerance(result, scored, tolerance)


@pytest.mark.parametrize("concentration", [0.05, 0.3])
def test_comparisons_scale_linearly_with_document_count(
    spark, monkeypatch, concentration
):
    comparisons = spark.sparkContext.accumulator(0)
    original_search = neighbours._search
    comparison_counts = []

    def search_spy(queries, block, *args):
        comparisons.add(len(queries) * len(block))
        return original_search(queries, block, *args)

    monkeypatch.setattr(neighbours, "_search", search_spy)
    for num_docs in (1_500, 6_000):
        mixtures = np.random.default_rng(num_docs).dirichlet(
            np.full(20, concentration), num_docs
        )
        scored, comparisons.value = make_scored_df(spark, mixtures), 0
        result = neighbours.find_nearest_documents(
            scored, "article_id", 20, block_size=500
        )
        assert_within_tolerance(result, scored, 0.02, share=0.95)
        comparison_counts.append(comparisons.value)
    assert comparison_counts[1] < 4.8 * comparison_counts[0]


def test_fewer_documents_than_neighbours(spark):
    scored = make_scored_df(spark, [[1, 0], [0, 1], [0.5, 0.5]])
    assert_within_tolerance(
        neighbours.find_nearest_documents(scored, "article_id", 2), scored, 0.0
    )


def test_documents_without_signal_return_no_rows(spark):
    assert neighbours.find_nearest_documents(
        make_scored_df(spark, [[0, 0]]), "article_id", 2
    ).isEmpty()


def test_related_articles_on_sample_data(spark, sample):
    assert_within_tolerance(
        related_articles(spark, sample.folder), sample.scored(), 0.02, share=0.97
    )
