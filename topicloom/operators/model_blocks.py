"""Store model state during training as a table of blocks that executors read and update."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.blocks import (
    Batches,
    BatchStatistics,
    TermBlock,
    sum_block_statistics,
    group_blocks_by_slot,
)
from topicloom.functions.variational import Topics
from topicloom.plans.layout import row_index_in_partition
from topicloom.plans.storage import ScratchSpace

# Every block has a copy of its model's document prior so that it can be updated independently.
MODEL_SCHEMA = "block long, masses binary, doc_prior binary"

# Maps (slot, block masses, document prior, batch statistics) to the updated masses and prior.
BlockUpdateFn = Callable[
    [int, np.ndarray, np.ndarray, BatchStatistics], tuple[np.ndarray, np.ndarray]
]


def store_blocks(
    spark: SparkSession,
    topics: Sequence[Topics],
    blocks: Sequence[TermBlock],
    scratch: ScratchSpace,
) -> DataFrame:
    """Split the models into blocks and store them as a ``MODEL_SCHEMA`` table."""
    topics_bc = spark.sparkContext.broadcast(topics)

    def build_block_rows(batches: Batches) -> Batches:
        for block_id in chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            model = topics_bc.value[blocks[block_id].slot]
            yield _to_row(
                block_id, model["masses"][blocks[block_id].terms], model["doc_prior"]
            )

    try:
        return scratch.store(
            spark.range(len(blocks)).mapInArrow(build_block_rows, MODEL_SCHEMA)
        )
    finally:
        topics_bc.destroy()


def assemble_topics(
    batches: Sequence[pa.RecordBatch], blocks: Sequence[TermBlock]
) -> list[Topics]:
    """Reassemble the models from all rows of a ``MODEL_SCHEMA`` table."""
    rows = {
        block_id.as_py(): (masses.as_buffer(), prior.as_py())
        for batch in batches
        for block_id, masses, prior in zip(
            batch["block"], batch["masses"], batch["doc_prior"]
        )
    }
    topics = []
    for block_ids in group_blocks_by_slot(blocks):
        prior = np.frombuffer(rows[block_ids[0]][1]).copy()
        masses = np.concatenate([np.frombuffer(rows[i][0]) for i in block_ids]).reshape(
            -1, len(prior)
        )
        topics.append(
            Topics(masses=masses, total_masses=masses.sum(axis=0), doc_prior=prior)
        )
    return topics


def with_model_blocks(packs: DataFrame, stored_blocks: DataFrame) -> DataFrame:
    """Add one copy of the stored blocks to every partition of ``packs``.

    Each partition's first row is joined to all blocks and the remaining rows to block 0 only, then
    duplicated values are set to null. With this Cartesian join, each task reads the blocks directly
    from their files, so they are neither collected for a broadcast nor shuffled.
    """
    is_first_pack = F.col("is_first")
    is_first_block = F.col("block") == 0
    return (
        packs.withColumn("is_first", row_index_in_partition() == 0)
        .join(
            stored_blocks.coalesce(1).hint("shuffle_replicate_nl"),
            is_first_pack | is_first_block,
        )
        .select(
            F.when(is_first_block, F.col("pack")).alias("pack"),
            *(
                F.when(is_first_pack, F.col(name)).alias(name)
                for name in stored_blocks.columns
            ),
        )
    )


def split_models_and_packs(
    batches: Batches, blocks: Sequence[TermBlock]
) -> tuple[list[Topics], Batches]:
    """Split a ``with_model_blocks`` partition into models and packs (both empty if it has no rows)."""
    model_batches, buffered_packs = [], []
    for batch in batches:
        model_batches.append(_filter_not_null(batch, "masses"))
        buffered_packs.append(_filter_not_null(batch, "pack"))
        if sum(map(len, model_batches)) == len(blocks):
            break
    packs = chain(
        buffered_packs, (_filter_not_null(batch, "pack") for batch in batches)
    )
    return (assemble_topics(model_batches, blocks) if model_batches else []), packs


def update_blocks(
    update: BlockUpdateFn, blocks: Sequence[TermBlock], batches: Batches
) -> Batches:
    """Yield updated blocks. ``batches`` must hold their current rows and all their partial sums."""
    current_rows = []

    def iter_partial_sums() -> Batches:
        for batch in batches:
            current_rows.extend(_filter_not_null(batch, "masses").to_pylist())
            yield _filter_not_null(batch, "num_docs")

    totals = sum_block_statistics(iter_partial_sums(), blocks)
    for row in current_rows:
        block_id = row["block"]
        block = blocks[row["block"]]
        masses = np.frombuffer(row["masses"]).reshape(block.shape)
        statistics = totals.get(block_id) or BatchStatistics.empty(block.shape)
        yield _to_row(
            block_id,
            *update(block.slot, masses, np.frombuffer(row["doc_prior"]), statistics),
        )


def _to_row(block_id: int, masses: np.ndarray, doc_prior: np.ndarray) -> pa.RecordBatch:
    values = (
        [np.asarray(array, dtype=float).tobytes()] for array in (masses, doc_prior)
    )
    return pa.record_batch([[block_id], *values], ["block", "masses", "doc_prior"])


def _filter_not_null(batch: pa.RecordBatch, column: str) -> pa.RecordBatch:
    return batch.filter(batch[column].is_valid())
