"""Approximate nearest-neighbour search over topic mixtures, in time linear in the corpus size.

Similarity is the Bhattacharyya coefficient: the dot product of the square roots of two mixtures,
which are points on the unit sphere. Points are sorted by their random-hyperplane LSH signature
(Charikar, 2002), split into fixed-size blocks, and compared only within their block. Dense regions
and duplicate documents produce more blocks rather than larger ones.

One ordering finds about half of the neighbours, so several are searched. Recall is then measured
against an exact search for a sample of documents, and orderings are added until it meets the target.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.bags import lists_to_matrix, to_list_array
from topicloom.plans.layout import get_shuffle_partitions, top_n_per_group
from topicloom.plans.storage import ScratchSpace, store

Batches = Iterator[pa.RecordBatch]

BLOCK_SIZE = 1_000
ORDERINGS_PER_PASS = 8
MAX_ORDERINGS = 256
NUM_HYPERPLANES = 62
SAMPLE_SIZE = 500
CANDIDATES_SCHEMA = (
    "id bigint, found array<struct<similarity:double,related_id:bigint>>"
)

logger = logging.getLogger(__name__)


def find_nearest_documents(
    scored: DataFrame,
    key: str,
    num_topics: int,
    count: int = 5,
    tolerance: float = 0.02,
    min_recall: float = 0.97,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find the ``count`` nearest neighbours of each document.

    ``key`` must be a unique integer column. Documents without signal are excluded. Recall is the
    fraction of rows whose similarity is within ``tolerance`` of the exact value at the same rank.

    Returns:
        Rows of ``key``, ``rank``, ``related_id`` and ``similarity``.

    Raises:
        RuntimeError: ``min_recall`` was not reached within ``MAX_ORDERINGS`` orderings.
    """
    columns = F.col(key).cast("long").alias("id"), F.transform("mixture", F.sqrt).alias(
        "point"
    )
    with ScratchSpace(scored.sparkSession) as scratch:
        points = scratch.store(scored.filter("has_signal").select(*columns))
        sample = points.orderBy(F.xxhash64("id")).limit(SAMPLE_SIZE).toArrow()
        ground_truth = _compute_exact_similarities(points, sample, num_topics, count)
        is_complete = F.size("found") >= min(count, sample.num_rows - 1)
        in_sample = F.col("id").isin(sample["id"].to_pylist())
        best = None
        for start in range(0, MAX_ORDERINGS, ORDERINGS_PER_PASS):
            orderings = range(start, start + ORDERINGS_PER_PASS)
            candidates = search_orderings(
                points, sample, orderings, num_topics, count, block_size
            )
            best = store(
                _merge_candidates(
                    candidates if best is None else candidates.union(best), count
                )
            )
            if best.filter(~is_complete).isEmpty():
                recall = _compute_recall(
                    best.filter(in_sample), ground_truth, tolerance
                )
                logger.info("Recall after %d orderings: %.3f", orderings.stop, recall)
                if recall >= min_recall:
                    return _rank_neighbours(best).withColumnRenamed("id", key)
    raise RuntimeError(
        f"{MAX_ORDERINGS} orderings did not reach a recall of {min_recall}"
    )


def search_orderings(
    points: DataFrame,
    sample: pa.Table,
    orderings: range,
    num_topics: int,
    count: int,
    block_size: int,
) -> DataFrame:
    """Return one row per point and ordering, with the top candidates from the point's block.

    Each block contains at most ``block_size`` points.
    """
    sample_points = lists_to_matrix(sample["point"], num_topics)
    centroid = sample_points.sum(axis=0) / max(len(sample_points), 1)

    def add_signatures(batches: Batches) -> Batches:
        for batch in batches:
            centred = lists_to_matrix(batch["point"], num_topics) - centroid
            for ordering in orderings:
                planes = np.random.default_rng(ordering).normal(
                    size=(num_topics, NUM_HYPERPLANES)
                )
                # Orthogonal hyperplanes split the points more evenly than independent ones.
                planes[:, :num_topics] = np.linalg.qr(planes)[0]
                signatures = (centred @ planes > 0) @ (
                    1 << np.arange(NUM_HYPERPLANES)[::-1]
                )
                tagged_batch = batch.append_column(
                    "ordering", pa.array(np.full(len(batch), ordering))
                )
                yield tagged_batch.append_column("sides", pa.array(signatures))

    def search_blocks(batches: Batches) -> Batches:
        for batch in batches:
            _, starts, sizes = np.unique(
                batch["ordering"], return_index=True, return_counts=True
            )
            for start, size in zip(starts, sizes, strict=True):
                for rows in np.array_split(
                    np.arange(start, start + size), -(-size // block_size)
                ):
                    block = batch.slice(rows[0], len(rows))
                    yield _search(block, block, num_topics, count)

    hashed = points.mapInArrow(
        add_signatures, "id bigint, point array<double>, ordering bigint, sides bigint"
    )
    sort_keys = "ordering", "sides", F.xxhash64("ordering", "id")
    # Target at least one partition per ordering; tiny partitions would make blocks too small to search.
    target_partitions = len(orderings) * max(1, points.count() // block_size)
    partitioned = hashed.repartitionByRange(
        min(get_shuffle_partitions(points.sparkSession), target_partitions), *sort_keys
    )
    return partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        search_blocks, CANDIDATES_SCHEMA
    )


def _compute_exact_similarities(
    points: DataFrame, sample: pa.Table, num_topics: int, count: int
) -> dict[tuple[int, int], float]:
    """Return the exact top similarities of the sampled points, keyed by id and rank."""
    sample_bc = points.sparkSession.sparkContext.broadcast(sample)

    def search_batches(batches: Batches) -> Batches:
        return (_search(sample_bc.value, batch, num_topics, count) for batch in batches)

    candidates = points.mapInArrow(search_batches, CANDIDATES_SCHEMA).select(
        "id", F.inline("found")
    )
    top_rows = top_n_per_group(
        candidates, ["id"], [F.desc("similarity")], count
    ).collect()
    return {(row.id, row.rank): row.similarity for row in top_rows}


def _compute_recall(
    found: DataFrame, ground_truth: dict[tuple[int, int], float], tolerance: float
) -> float:
    rows = _rank_neighbours(found).collect()
    misses = sum(
        row.similarity < ground_truth[row.id, row.rank] - tolerance - 1e-12
        for row in rows
    )
    return 1 - misses / max(len(ground_truth), 1)


def _merge_candidates(found: DataFrame, count: int) -> DataFrame:
    """Deduplicate each point's candidates and keep the ``count`` most similar.

    The number of rows aggregated per point is bounded by the number of orderings.
    """
    sorted_candidates = F.sort_array(
        F.flatten(F.collect_list("found")), asc=False
    ).alias("found")
    deduplicated = F.filter(
        "found",
        lambda x, i: F.array_position("found.related_id", x["related_id"]) == i + 1,
    )
    return (
        found.groupBy("id")
        .agg(sorted_candidates)
        .withColumn("found", F.slice(deduplicated, 1, count))
    )


def _rank_neighbours(found: DataFrame) -> DataFrame:
    pairs = found.select("id", F.posexplode("found").alias("place", "pair"))
    return pairs.select(
        "id", F.expr("place + 1 AS rank"), "pair.related_id", "pair.similarity"
    )


def _search(
    queries: pa.Table | pa.RecordBatch,
    block: pa.RecordBatch,
    num_topics: int,
    count: int,
) -> pa.RecordBatch:
    """Return the top ``count`` points in ``block`` for each query, by descending similarity."""
    query_ids = queries["id"].to_numpy()
    block_ids = block["id"].to_numpy()
    similarity = (
        lists_to_matrix(queries["point"], num_topics)
        @ lists_to_matrix(block["point"], num_topics).T
    )
    similarity[query_ids[:, None] == block_ids] = -1.0
    rows = np.arange(len(query_ids))
    ids = np.zeros((len(rows), count), np.int64)
    scores = np.zeros((len(rows), count))
    for rank in range(count):
        best = similarity.argmax(axis=1)
        ids[:, rank], scores[:, rank] = block_ids[best], similarity[rows, best]
        similarity[rows, best] = -1.0
    is_valid = scores >= 0
    pairs = pa.StructArray.from_arrays(
        [np.minimum(scores[is_valid], 1.0), ids[is_valid]], ["similarity", "related_id"]
    )
    return pa.record_batch(
        {"id": query_ids, "found": to_list_array(is_valid.sum(axis=1), pairs)}
    )
