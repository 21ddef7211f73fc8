"""Tests for exact top-k vector search against brute-force pairwise scoring."""

import math

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import read_table_rows, with_conflicting_columns
from topicloom.llm import queries
from topicloom.llm.vector_search import (
    JoinLayout,
    quantize,
    replicate_to_tiles,
    top_inner_products,
)

SMALL_TILES = JoinLayout(tile_queries=7, tile_rows=60, min_groups=3)


def brute_force(query_vectors, vectors, k):
    for query_id, query in query_vectors.items():
        scores = [
            (-sum(map(math.prod, zip(query, v))), i)
            for i, v in vectors.items()
            if i != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -score


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "vec_id long, vector array<long>")
    )


def make_clustered_vectors(num_vectors, num_clusters):
    rng = np.random.default_rng(0)
    centroids = (
        200 * np.eye(num_clusters, dtype=int)[np.arange(num_vectors) % num_clusters]
    )
    return dict(enumerate((centroids + rng.integers(-6, 7, centroids.shape)).tolist()))


def test_clustered_vectors_with_duplicates_and_ties(spark):
    vectors = make_clustered_vectors(400, 6) | dict.fromkeys(
        range(1_000, 1_200), [203, 1, 0, 0, 2, 0]
    )
    vectors |= {-5: [0] * 6, -10: [-90, -90, 0, 0, 5, 5], -15: [1, 1, 1, 1, 1, 1]}
    df = make_vectors_df(spark, vectors.items())
    result_df = top_inner_products(
        df.filter("vec_id % 5 = 0"), df, 9, layout=SMALL_TILES
    )
    assert_same_rows(
        result_df,
        brute_force({i: v for i, v in vectors.items() if i % 5 == 0}, vectors, 9),
    )


def test_replicates_only_candidate_rows_to_each_group(spark):
    df = spark.createDataFrame(
        list(make_clustered_vectors(1_600, 8).items()), "id long, vector array<long>"
    )
    _, data_tiles_df = replicate_to_tiles(
        df.filter("id % 7 = 0"), df, 5, JoinLayout(min_groups=8)
    )
    assert data_tiles_df.select("group").distinct().count() == 8
    assert data_tiles_df.count() <= 1_600


def test_small_input_is_not_split_for_parallelism(spark):
    df = spark.createDataFrame(
        list(make_clustered_vectors(100, 4).items()), "id long, vector array<long>"
    )
    query_tiles_df, _ = replicate_to_tiles(df, df, 5, JoinLayout(min_groups=1))
    assert query_tiles_df.count() == 100


def test_edge_case_vectors_with_fewer_than_k_rows(spark):
    large_value = 2**30
    valid_vectors = {
        1: [1, 2],
        2: [],
        3: [-4, 0, 7],
        4: [large_value, large_value + 1],
        5: [large_value + 1, large_value - 1],
    }
    edge_case_rows = [
        (None, [1, 1]),
        (6, None),
        (7, [1, None]),
        (1, [1, 2]),
        (1, [9, 9]),
    ]
    df = make_vectors_df(spark, [*valid_vectors.items(), *edge_case_rows])
    assert_same_rows(
        top_inner_products(df, df, 20), brute_force(valid_vectors, valid_vectors, 20)
    )


def test_returns_no_rows_when_either_input_is_empty(spark):
    vectors_df = make_vectors_df(spark, [(1, [1]), (2, [2])])
    empty_df = make_vectors_df(spark, [])
    assert top_inner_products(vectors_df, empty_df, 3).isEmpty()
    assert top_inner_products(empty_df, vectors_df, 3).isEmpty()


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    values = [0.5, -0.001, 0.999, None, math.nan, math.inf, -math.inf]
    df = spark.createDataFrame([(values,)], "embedding array<float>")
    assert df.select(quantize("embedding")).first()[0] == [
        32,
        -1,
        63,
        None,
        None,
        None,
        None,
    ]


def test_sample_table_matches_brute_force(spark, tiny_tables):
    rows = read_table_rows(tiny_tables, "embeddings", "vec_id", "embedding")
    vectors = {vec_id: [math.floor(64 * x) for x in vector] for vec_id, vector in rows}
    expected = brute_force(
        {i: v for i, v in vectors.items() if i % 20 == 0}, vectors, 20
    )
    assert_same_rows(queries.nearest_vectors(spark, tiny_tables), expected)
