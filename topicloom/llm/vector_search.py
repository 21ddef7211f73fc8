"""Exact top-k inner product search using a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

Queries and data rows are assigned to the cell of their nearest pivot, and nearby cells form query
groups. For a vector ``x`` at distance ``r`` from its pivot ``p``, the score of a query ``q`` lies
within ``|q| * r`` of ``<q, p>``. The rows nearest to each pivot therefore give a lower bound on
every query's k-th best score. For each group and cell, these bounds determine the minimum pivot
distance and minimum norm of a candidate row. Only candidates are replicated to the group, which is
then searched locally.

Groups are split into tiles of bounded size on both sides, so a skewed cell only adds more tiles.
An exact method cannot prune unclustered vectors, so they require a blocked full scan.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.llm.batches import ragged_indices
from topicloom.plans.layout import top_n_per_group
from topicloom.plans.storage import store

MAX_PIVOTS = 1_024
SAMPLE_PER_PIVOT = 16
LLOYD_PASSES = 8
# A tile's data side may shrink to this fraction of its full size to make use of idle cores.
MIN_TILE_SHARE = 0.25
# Maximum number of elements in any score or distance matrix within a task.
MAX_MATRIX_CELLS = 1 << 21
# Relative tolerance that widens the bounds so floating-point error never prunes a candidate.
FLOAT_TOLERANCE = 1e-9
TILE_KEY = ["group", "query_part", "data_part"]
CELL_ASSIGNMENT_SCHEMA = (
    "id long, vector array<long>, cell long, group long, distance double, norm double"
)
BOUNDS_SCHEMA = "group long, cell long, min_distance double, min_norm double"


@dataclass(frozen=True)
class JoinLayout:
    """Partitioning settings for the join. They do not affect the result.

    Attributes:
        tile_queries, tile_rows: Approximate number of queries and data rows per tile.
        min_groups: Minimum number of query groups. More groups give tighter bounds but replicate
            more rows.
    """

    tile_queries: int = 4_096
    tile_rows: int = 32_768
    min_groups: int = 8


def quantize(vector: Column | str, scale: int = 64) -> Column:
    """Quantize each component to ``floor(scale * x)``, mapping non-finite values to null."""

    def quantize_component(x: Column) -> Column:
        return F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * scale))

    return F.transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    layout: JoinLayout = JoinLayout(),
) -> DataFrame:
    """Return up to ``k`` data rows per query by highest inner product, excluding its own id.

    Vectors are integer arrays; shorter or empty vectors are zero-padded. Rows with a null id,
    vector or component are dropped. Rows are deduplicated by id, keeping the vector that sorts
    first. Score ties are broken by the smaller id. A vector large enough to overflow a 64-bit score
    raises an error. Other columns are ignored.

    Returns:
        ``query_id``, the 1-based ``rank``, the data row's id, and the exact ``score``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    valid_inputs = [
        _select_valid_vectors(df, id_column, vector_column) for df in (queries, data)
    ]
    query_tiles, data_tiles = replicate_to_tiles(*valid_inputs, k, layout)

    def search(query_tile: pa.Table, data_tile: pa.Table) -> pa.Table:
        return _search_tile(query_tile, data_tile, k)

    candidates = (
        query_tiles.groupBy(*TILE_KEY)
        .cogroup(data_tiles.groupBy(*TILE_KEY))
        .applyInArrow(search, "query_id long, id long, score long")
    )
    top_k = top_n_per_group(candidates, ["query_id"], [F.desc("score"), "id"], k)
    return top_k.select("query_id", "rank", F.col("id").alias(id_column), "score")


def replicate_to_tiles(
    queries: DataFrame, data: DataFrame, k: int, layout: JoinLayout
) -> tuple[DataFrame, DataFrame]:
    """Replicate two ``(id, vector)`` tables to tiles, pruning data rows that are not candidates."""
    spark = data.sparkSession
    queries, data = store(queries), store(data)
    num_cells = min(MAX_PIVOTS, math.isqrt(data.count()) + 1)
    num_groups = max(
        layout.min_groups, math.ceil(queries.count() / layout.tile_queries)
    )
    sample = (
        data.orderBy(F.xxhash64("id")).limit(num_cells * SAMPLE_PER_PIVOT).toArrow()
    )
    pivots = _fit_centroids(_to_matrix(sample["vector"]).astype(float), num_cells)
    voronoi = spark.sparkContext.broadcast(
        (pivots, _find_nearest_centroids(pivots, _fit_centroids(pivots, num_groups)))
    )
    queries, data = (store(_assign_cells(df, voronoi)) for df in (queries, data))

    # These have at most MAX_PIVOTS**2 and MAX_PIVOTS rows, so both are safe to broadcast.
    bounds = store(_compute_group_bounds(queries, data, voronoi, k))
    tile_counts = F.broadcast(
        store(_compute_tile_counts(queries, data, bounds, num_groups, layout))
    )
    candidates = data.drop("group").join(F.broadcast(bounds), "cell")
    candidates = candidates.filter("distance >= min_distance AND norm >= min_norm")

    def assign_tiles(df: DataFrame, hash_column: str, replica_column: str) -> DataFrame:
        return df.join(tile_counts, "group").select(
            F.col("group").alias("group"),
            F.pmod(F.xxhash64("id"), F.col(f"{hash_column}s")).alias(hash_column),
            F.explode(F.sequence(F.lit(0), F.col(f"{replica_column}s") - 1)).alias(
                replica_column
            ),
            "id",
            "vector",
        )

    return assign_tiles(queries, "query_part", "data_part"), assign_tiles(
        candidates, "data_part", "query_part"
    )


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast("array<long>").alias("vector"),
    )
    valid = vectors.filter(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    return valid.groupBy("id").agg(F.min("vector").alias("vector"))


def _assign_cells(vectors: DataFrame, voronoi: Broadcast) -> DataFrame:
    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots, cell_to_group = voronoi.value
        for batch in batches:
            points = _to_matrix(batch["vector"], pivots.shape[1]).astype(float)
            centroids = _pad_to_width(pivots, points.shape[1])
            cells = _find_nearest_centroids(points, centroids)
            norms = np.linalg.norm(points, axis=1)
            if norms.max(initial=0) ** 2 >= 2**63 * (1 - FLOAT_TOLERANCE):
                raise OverflowError("A vector is too large for scores of 64 bits")
            distances = np.linalg.norm(points - centroids[cells], axis=1)
            columns = [
                batch["id"],
                batch["vector"],
                cells,
                cell_to_group[cells],
                distances,
                norms,
            ]
            yield pa.record_batch(
                columns, ["id", "vector", "cell", "group", "distance", "norm"]
            )

    return vectors.mapInArrow(assign_batches, CELL_ASSIGNMENT_SCHEMA)


def _compute_group_bounds(
    queries: DataFrame, data: DataFrame, voronoi: Broadcast, k: int
) -> DataFrame:
    """Compute the minimum pivot distance and norm of a candidate row for each group and cell.

    Each cell is summarized by its ``k + 1`` smallest distances, since one of those rows may be the
    query itself.
    """
    summary = top_n_per_group(
        data.select("cell", "distance"), ["cell"], ["distance"], k + 1
    ).toArrow()
    near_cells = summary["cell"].to_numpy()
    near_distances = summary["distance"].to_numpy()

    def compute_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots, cell_to_group = voronoi.value
        tolerance = FLOAT_TOLERANCE * (
            1 + np.linalg.norm(pivots, axis=1).max() + near_distances.max(initial=0)
        )
        min_distance = np.full((cell_to_group.max() + 1, len(pivots)), np.inf)
        min_norm = np.full(len(min_distance), np.inf)
        for batch in batches:
            for rows in _iter_row_slices(len(batch), max(len(near_cells), len(pivots))):
                block = batch[rows]
                # Normalize each query to unit length, which does not change its ranking.
                norms = block["norm"].to_numpy()
                groups = block["group"].to_numpy()
                points = (
                    _to_matrix(block["vector"], pivots.shape[1])
                    / np.maximum(norms, 1)[:, None]
                )
                pivot_scores = points[:, : pivots.shape[1]] @ pivots.T
                min_kth_score = np.full(len(block), -np.inf)
                if len(near_cells) > k:
                    lower_bounds = np.partition(
                        pivot_scores[:, near_cells] - near_distances, -k - 1, axis=1
                    )
                    min_kth_score = np.where(
                        norms > 0, lower_bounds[:, -k - 1] - tolerance, -np.inf
                    )
                np.minimum.at(
                    min_distance, groups, min_kth_score[:, None] - pivot_scores
                )
                np.minimum.at(min_norm, groups, min_kth_score)
        groups, cells = np.nonzero(min_distance < np.inf)
        columns = [groups, cells, min_distance[groups, cells], min_norm[groups]]
        yield pa.record_batch(columns, ["group", "cell", "min_distance", "min_norm"])

    min_aggs = (F.min(name).alias(name) for name in ("min_distance", "min_norm"))
    return (
        queries.mapInArrow(compute_bounds, BOUNDS_SCHEMA)
        .groupBy("group", "cell")
        .agg(*min_aggs)
    )


def _compute_tile_counts(
    queries: DataFrame,
    data: DataFrame,
    bounds: DataFrame,
    num_groups: int,
    layout: JoinLayout,
) -> DataFrame:
    """Compute each group's query and data partition counts to fit in memory and use all cores.

    Every data partition adds ``k`` candidates per query, so very small partitions are avoided.
    """
    cell_stats = data.groupBy("cell").agg(
        F.count("*").alias("rows"), F.max("distance").alias("radius")
    )
    candidate_cells = bounds.join(cell_stats, "cell").filter("radius >= min_distance")
    full_tiles = F.sum("rows") / layout.tile_rows
    cores_per_group = F.lit(
        data.sparkSession.sparkContext.defaultParallelism / num_groups
    )
    target_parallelism = F.least(cores_per_group, full_tiles / MIN_TILE_SHARE)
    data_parts = F.ceil(F.greatest(full_tiles, target_parallelism)).alias("data_parts")
    query_parts = F.ceil(F.count("*") / layout.tile_queries).alias("query_parts")
    query_part_counts = queries.groupBy("group").agg(query_parts)
    return query_part_counts.join(
        candidate_cells.groupBy("group").agg(data_parts), "group"
    )


def _search_tile(query_tile: pa.Table, data_tile: pa.Table, k: int) -> pa.Table:
    """Find the top ``k + 1`` rows for each query in a tile, then drop self-matches."""
    data_tile = data_tile.sort_by("id")
    query_ids = query_tile["id"].to_numpy()
    data_ids = data_tile["id"].to_numpy()
    points = _to_matrix(data_tile["vector"])
    queries = _to_matrix(query_tile["vector"], points.shape[1])[:, : points.shape[1]]
    # Floating-point arithmetic is much faster, and exact as long as all sums stay below 2^53.
    if (
        math.prod(
            np.linalg.norm(matrix, axis=1).max(initial=0)
            for matrix in (queries, points)
        )
        < 2**52
    ):
        queries, points = queries.astype(float), points.astype(float)
    top_n = min(k + 1, len(data_ids))
    results = [np.empty((3, 0), np.int64)]
    for rows in _iter_row_slices(len(query_ids) if top_n else 0, len(data_ids)):
        scores = queries[rows] @ points.T
        cutoff = np.partition(scores, -top_n, axis=1)[:, [-top_n]]
        above, tied = scores > cutoff, scores == cutoff
        max_ties = top_n - above.sum(axis=1, keepdims=True)
        query, row = np.nonzero(
            above | tied & (tied.cumsum(axis=1, dtype=np.int32) <= max_ties)
        )
        matches = np.stack(
            [query_ids[rows][query], data_ids[row], scores[query, row].astype(np.int64)]
        )
        results.append(matches[:, matches[0] != matches[1]])
    return pa.table(list(np.concatenate(results, axis=1)), ["query_id", "id", "score"])


def _fit_centroids(points: np.ndarray, max_centroids: int) -> np.ndarray:
    """Fit 1 to ``max_centroids`` centroids using k-means with farthest-point initialization."""
    if not len(points):
        return np.zeros((1, points.shape[1]))
    sq_norms = (points**2).sum(axis=1)
    seeds = [0]
    min_sq_dists = np.full(len(points), np.inf)
    while len(seeds) < min(max_centroids, len(points)):
        min_sq_dists = np.minimum(
            min_sq_dists,
            sq_norms + sq_norms[seeds[-1]] - 2 * (points @ points[seeds[-1]]),
        )
        seeds.append(min_sq_dists.argmax())
    centroids = points[seeds]
    for _ in range(LLOYD_PASSES):
        labels = _find_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, points)
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    nearest = np.empty(len(points), np.int64)
    for rows in _iter_row_slices(len(points), len(centroids)):
        nearest[rows] = (points[rows] @ centroids.T - half_sq_norms).argmax(axis=1)
    return nearest


def _iter_row_slices(num_rows: int, num_columns: int) -> Iterator[slice]:
    step = max(1, MAX_MATRIX_CELLS // max(num_columns, 1))
    return (slice(start, start + step) for start in range(0, num_rows, step))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), np.int64)
    matrix[ragged_indices(lengths)] = vectors.flatten().to_numpy()
    return matrix


def _pad_to_width(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, [(0, 0), (0, width - matrix.shape[1])])
