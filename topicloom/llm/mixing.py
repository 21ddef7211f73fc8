"""Mix sources to target weights using proportionate-fair scheduling (Baruah et al., 1996).

Each source's documents are ordered by hash, concatenated and split into fixed-size blocks. Block
``b`` of a source with weight ``w`` is released at slot ``floor(b / w)`` and is due before slot
``ceil((b + 1) / w)``. Each slot is assigned to the released block with the earliest deadline. After
any ``t`` slots, each source's block count differs from ``w * t`` by less than one.

Slots are partitioned into segments (the ``stretch`` column) that are scheduled in parallel. Queue
lengths depend only on release times, and determine which blocks carry over into each segment. The
result is identical to scheduling all slots sequentially. Only built-in Spark functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicloom.llm.rows import ROW_KEY, row_key, text_or_empty
from topicloom.plans.bounds import TooManyRowsError
from topicloom.plans.layout import repartition_by_keys, get_shuffle_partitions
from topicloom.plans.storage import ScratchSpace, store

MAX_SOURCES = 10_000
BUCKETS_PER_PARTITION = 4
# Digits in the largest weight once scaled to an integer; exceeds the precision of a double.
QUOTA_DIGITS = 21
MAX_SLOT = 1 << 62


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for source mixing. Weights and sizes are based on character counts.

    Attributes:
        weights: Relative weights by source name, with None for documents that have a null source.
            Sources without a positive weight are not selected, and those without documents are
            ignored. Defaults to each source's size, damped by ``exponent`` above the mean size.
        exponent: 1 keeps the original proportions, and 0 caps large sources at the mean size.
        epochs: Maximum number of passes over a source. The mixture ends when any source is exhausted.
        block_size: Characters per block. A document belongs to the block in which it starts.
        resolution: Slots per segment, raised to the number of sources if that is larger. It only
            controls partitioning and does not change the schedule.
        seed: Seed for the document order within each source.
    """

    weights: Mapping[str | None, float] | None = None
    exponent: float = 0.5
    epochs: int = 1
    block_size: int = 8_192
    resolution: int = 3_600
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.epochs, self.block_size, self.resolution) < 1:
            raise ValueError("epochs, block_size and resolution must be at least 1")
        if not 0 <= self.exponent <= 1:
            raise ValueError("exponent must lie in [0, 1]")
        if not all(
            0 <= weight < float("inf") for weight in (self.weights or {}).values()
        ):
            raise ValueError("Weights must be finite and not negative")


def schedule_sources(
    documents: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    carried: Sequence[str] = ("*",),
) -> DataFrame:
    """Assign each document a position in a stream that interleaves sources at their target weights.

    A null source is treated as a separate source. Null and empty texts count as one character. A
    long text spans several blocks but is listed once. Duplicate rows are scheduled separately, and
    deadline ties are broken by source name. Raises an error if more than ``MAX_SOURCES`` sources
    have a weight, or if a weight is so small that a deadline exceeds ``MAX_SLOT``.

    Args:
        carried: Input columns to pass through. The text column is shuffled only if it is included.

    Returns:
        One row per input row, plus one for each later ``epoch`` that selects it again. Pass-through
        columns are nested in ``document``. The other columns are ``size``, the source's
        ``target_weight``, the ``offset`` and ``block`` within the source, the block's ``release``,
        ``deadline`` and ``slot``, and ``selected``: whether the slot precedes the end of the mixture.
        A source whose share of the mixture covers all its text always keeps its final partial block.
    """
    # Compute running totals within hash-range buckets so that no task sorts an entire source.
    bucket_bits = (
        BUCKETS_PER_PARTITION * get_shuffle_partitions(documents.sparkSession)
    ).bit_length()
    rows = (
        documents.select(
            F.struct(*carried).alias("document"),
            *row_key(id_column, text_column),
            _source_key(F.col(source_column)).alias("source"),
            F.greatest(F.length(text_or_empty(text_column)), F.lit(1))
            .cast("long")
            .alias("size"),
        )
        .withColumn("draw", F.xxhash64(F.lit(mixture.seed), *ROW_KEY))
        .withColumn("lot", F.shiftright("draw", 64 - bucket_bits))
    )
    buckets = store(rows.groupBy("source", "lot").agg(F.sum("size").alias("size")))
    sources = store(
        _compute_quotas(
            buckets.groupBy("source").agg(F.sum("size").alias("total")), mixture
        )
    )
    max_deadline_expr = F.max(F.try_divide(F.col("blocks") + 1, "target_weight"))
    num_sources, max_deadline = sources.agg(F.count("*"), max_deadline_expr).first()
    if num_sources > MAX_SOURCES:
        raise TooManyRowsError(
            f"Expected at most {MAX_SOURCES:,} sources with a weight"
        )
    if num_sources and max_deadline > MAX_SLOT:
        raise ValueError("The weights lie too far apart for the slots to be numbered")
    slots = _earliest_deadline_first(sources, max(mixture.resolution, num_sources))

    bucket_offsets = buckets.select(
        "source", "lot", _preceding_size(["source"], ["lot"]).alias("lot_start")
    )
    rows_with_blocks = (
        rows.withColumn(
            "in_lot", _preceding_size(["source", "lot"], ["draw", *ROW_KEY])
        )
        .join(bucket_offsets, ["source", "lot"])
        .join(F.broadcast(sources), "source", "left")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(mixture.epochs - 1))))
        .withColumn("offset", F.expr("epoch * total + lot_start + in_lot"))
        .withColumn("block", F.expr(f"`offset` div {mixture.block_size}"))
    )
    end_slot = _first_exhausted_slot(sources, slots)
    slots_needed = (
        F.col("total") * mixture.epochs / mixture.block_size / F.col("target_weight")
    )
    is_selected = (F.col("slot") < end_slot) | (
        F.round(slots_needed, 6) <= end_slot + 1
    )
    return (
        rows_with_blocks.join(slots, ["source", "block"], "left")
        .select(
            "document",
            "epoch",
            "size",
            "target_weight",
            "offset",
            "block",
            "release",
            "deadline",
            "slot",
            F.coalesce(is_selected, F.lit(False)).alias("selected"),
        )
        .filter("selected OR epoch = 0")
    )


def mixed_stream(schedule: DataFrame) -> DataFrame:
    """Return the pass-through columns of the selected documents in slot order."""
    return schedule.filter("selected").orderBy("slot", "offset").select("document.*")


def _source_key(name: Column) -> Column:
    """Build a non-null join key that distinguishes a null source name from an empty one."""
    return F.coalesce(F.concat(F.lit(":"), name.cast("string")), F.lit(""))


def _preceding_size(group: list[str], order_by: list[str]) -> Column:
    window = (
        Window.partitionBy(*group)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - F.col("size")


def _compute_quotas(totals: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Compute each weighted source's block count and its share as ``quota / all_quotas``."""
    if mixture.weights is None:
        total = F.col("total")
        mean = totals.agg(F.avg("total")).scalar()
        damped = total**mixture.exponent * mean ** (1 - mixture.exponent)
        weight = F.when(total > mean, damped).otherwise(total)
    else:
        entries = (
            (_source_key(F.lit(s)), F.lit(float(w))) for s, w in mixture.weights.items()
        )
        weight = F.create_map(*chain(*entries)).cast("map<string, double>")[
            F.col("source")
        ]
    weighted = totals.withColumn("weight", weight).filter("weight > 0")
    max_weight, total_weight = weighted.agg(F.max("weight"), F.sum("weight")).first()

    # Scale weights to integers by a power of ten so that releases and deadlines use exact division.
    shift = QUOTA_DIGITS - 1 - math.floor(math.log10(max_weight or 1))
    scientific_parts = F.split(F.format_string("%.16e", "weight"), "e")
    quota = F.concat_ws(
        "e", scientific_parts[0], scientific_parts[1].cast("int") + shift
    )
    quotas = weighted.withColumn("quota", quota.cast(f"decimal({QUOTA_DIGITS + 1}, 0)"))
    block_size = mixture.block_size
    return quotas.select(
        "source",
        "total",
        F.expr(f"(total * {mixture.epochs} + {block_size - 1}) div {block_size}").alias(
            "blocks"
        ),
        (F.col("weight") / (total_weight or 1)).alias("target_weight"),
        "quota",
        quotas.agg(F.sum("quota")).scalar().alias("all_quotas"),
    )


def _earliest_deadline_first(sources: DataFrame, segment_size: int) -> DataFrame:
    """Compute each block's ``release``, ``deadline`` and ``slot``, in ``segment_size``-slot segments."""
    with ScratchSpace(sources.sparkSession) as scratch:
        blocks = scratch.store(
            _with_queue_lengths(_generate_blocks(sources, segment_size), segment_size)
        )
        released = blocks.select("stretch", "source", "block", "release", "deadline")
        carried_over = _carried_over_blocks(blocks, sources, segment_size)
        priority_window = Window.partitionBy("stretch").orderBy("deadline", "source")
        candidates = released.unionByName(carried_over, allowMissingColumns=True)
        candidates = scratch.store(
            candidates.withColumn("rank", F.row_number().over(priority_window))
        )
        busy_slots = blocks.select(
            F.expr(f"turn div {segment_size} AS stretch"), F.col("turn").alias("slot")
        )
        scheduled = candidates.join(
            _assign_slot_ranks(candidates, busy_slots), ["stretch", "rank"]
        )
        return store(scheduled.select("source", "block", "release", "deadline", "slot"))


def _generate_blocks(sources: DataFrame, segment_size: int) -> DataFrame:
    """Generate each source's blocks plus an end sentinel, tagged with their release segment."""
    chunks = sources.withColumn(
        "run", F.explode(F.expr(f"sequence(0, blocks, {segment_size})"))
    )
    return (
        repartition_by_keys(chunks, "source", "run")
        .withColumn(
            "block",
            F.explode(
                F.expr(f"sequence(run, least(run + {segment_size - 1}, blocks))")
            ),
        )
        .select(
            "source",
            "block",
            F.expr("(block * all_quotas) div quota").alias("release"),
            F.expr("((block + 1) * all_quotas + quota - 1) div quota").alias(
                "deadline"
            ),
        )
        .withColumn("stretch", F.expr(f"release div {segment_size}"))
    )


def _with_queue_lengths(blocks: DataFrame, segment_size: int) -> DataFrame:
    """Add queue statistics that do not depend on the order in which queued blocks are scheduled.

    ``turn`` is a block's slot under FIFO scheduling, so its values are the occupied slots. ``room``
    is the minimum queue length between the block's release and the end of its segment.
    """
    segment_window = Window.partitionBy("stretch")
    release_window = segment_window.orderBy("release", "source")
    numbered = blocks.withColumn("nth", F.row_number().over(release_window) - 1)
    delay = F.max(F.col("release") - F.col("nth"))

    # This unpartitioned window processes only one row per segment.
    preceding_window = Window.orderBy("stretch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    idle_slots = F.max(F.col("delay") - F.col("before")).over(preceding_window)
    first_free_slots = (
        numbered.groupBy("stretch")
        .agg(F.count("*").alias("released"), delay.alias("delay"))
        .withColumn(
            "before", F.coalesce(F.sum("released").over(preceding_window), F.lit(0))
        )
        .select("stretch", (F.col("before") + idle_slots).alias("free"))
    )
    interval_end = F.coalesce(
        F.lead("release").over(release_window), (F.col("stretch") + 1) * segment_size
    )
    return (
        numbered.join(first_free_slots, "stretch")
        .withColumn(
            "turn", F.col("nth") + F.greatest("free", delay.over(release_window))
        )
        .withColumn("waiting", F.greatest(F.col("turn") + 1 - interval_end, F.lit(0)))
        .withColumn(
            "room", F.min("waiting").over(segment_window.orderBy(F.desc("nth")))
        )
        .select(*blocks.columns, "turn", "room")
    )


def _carried_over_blocks(
    blocks: DataFrame, sources: DataFrame, segment_size: int
) -> DataFrame:
    """Return the blocks that may still be queued at the start of each segment.

    ``room`` is the minimum queue length from the block's release up to that point. No deadline is
    missed, so at most one block per source carries over, and a segment with no releases is long
    enough to drain the queue.
    """
    overruns = (
        blocks.groupBy((F.col("stretch") + 1).alias("heir"))
        .agg(
            F.expr("min(least(turn - release, room)) AS fewest"),
            F.max("turn").alias("last"),
        )
        .filter(f"last >= heir * {segment_size}")
    )
    current_block = F.expr(f"(heir * {segment_size} * quota) div all_quotas").alias(
        "block"
    )
    min_queue_length = F.when(
        F.col("heir") == F.col("stretch") + 1, F.col("room")
    ).otherwise(F.col("fewest"))
    since_release_window = Window.partitionBy("source", "block").orderBy("heir")
    return (
        repartition_by_keys(overruns, "heir")
        .crossJoin(F.broadcast(sources))
        .select("heir", "fewest", "source", current_block)
        .join(blocks, ["source", "block"])
        .filter("stretch < heir")
        .withColumn("room", F.min(min_queue_length).over(since_release_window))
        .select(
            F.col("heir").alias("stretch"),
            "source",
            "block",
            "release",
            "deadline",
            "room",
        )
    )


def _assign_slot_ranks(candidates: DataFrame, busy_slots: DataFrame) -> DataFrame:
    """Return each occupied ``slot`` with the within-segment ``rank`` of the block assigned to it."""

    def remove_min(queue: Column) -> Column:
        return F.array_remove(queue, F.array_min(queue))

    def enqueue_carried_over(queue: Column, block: Column) -> Column:
        # If the queue would exceed ``room``, its highest-priority block was already scheduled.
        appended = F.array_append(queue, block["rank"])
        return F.when(F.size(queue) < block["room"], appended).otherwise(
            remove_min(appended)
        )

    def schedule_slot(state: Column, released: Column) -> Column:
        def dequeue(queue: Column) -> Column:
            order = F.array_append(state["order"], F.array_min(queue))
            return F.struct(remove_min(queue).alias("queue"), order.alias("order"))

        # Wrap the queue in a single-element array so it is evaluated once instead of once per use.
        return F.transform(F.array(F.concat(state["queue"], released)), dequeue)[0]

    releases = candidates.filter("room IS NULL").selectExpr(
        "stretch", "release AS slot", "rank"
    )
    steps = (
        repartition_by_keys(
            releases.unionByName(busy_slots, allowMissingColumns=True), "stretch"
        )
        .groupBy("stretch", "slot")
        .agg(F.collect_list("rank").alias("released"))
        .groupBy("stretch")
        .agg(F.sort_array(F.collect_list(F.struct("slot", "released"))).alias("steps"))
    )
    carried_over = (
        candidates.filter("room > 0")
        .groupBy("stretch")
        .agg(F.sort_array(F.collect_list(F.struct("room", "rank"))).alias("inherited"))
    )
    empty_array = F.array().cast("array<int>")
    initial_queue = F.coalesce(
        F.aggregate("inherited", empty_array, enqueue_carried_over), empty_array
    )
    initial_state = F.struct(initial_queue.alias("queue"), empty_array.alias("order"))
    order = F.aggregate("steps.released", initial_state, schedule_slot)["order"]
    assignments = F.zip_with(
        "steps.slot",
        order,
        lambda slot, rank: F.struct(slot.alias("slot"), rank.alias("rank")),
    )
    return steps.join(carried_over, "stretch", "left").select(
        "stretch", F.inline(assignments)
    )


def _first_exhausted_slot(sources: DataFrame, slots: DataFrame) -> int:
    """Return the first slot assigned to a source that has no blocks left."""
    sentinels = slots.join(F.broadcast(sources), "source").filter("block = blocks")
    return sentinels.agg(F.min("slot")).first()[0] or 0
