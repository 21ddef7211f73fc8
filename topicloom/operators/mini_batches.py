"""Sample a training run's mini-batches in one pass, then serialize and store them by step.

A document is stored once for every step that samples it, so the format is compact: term ids and
counts are downcast to the smallest integer type that fits, and many documents are serialized into
one binary value (a pack). Weights are recomputed from the counts on read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.config import RunConfig
from topicloom.functions.bags import positions_by_value, build_weighted_features
from topicloom.functions.blocks import Batches
from topicloom.functions.sampling import is_sampled
from topicloom.plans.storage import ScratchSpace, freeing_shuffles

# Bytes of features to buffer before packing. Each chunk is split by step and hash bucket (``lot``),
# so smaller chunks would produce tiny packs.
CHUNK_BYTES = 1 << 25
PACKED_BATCH_SCHEMA = "step long, lot long, pack binary"

# Batches of document features, each paired with the slot of the model it trains.
SlotFeatures = Iterator[tuple[int, pa.StructArray]]


def store_batches(
    features: DataFrame, key: str, configs: Sequence[RunConfig], scratch: ScratchSpace
) -> DataFrame:
    """Store ``pack`` rows partitioned by ``step``, with one evenly sized file per step and core."""
    spark = features.sparkSession
    path = scratch.path()
    num_cores = spark.sparkContext.defaultParallelism
    num_steps = max(config.max_iterations for config in configs)
    # Bucket by a hash of the key so that a retried task assigns each document to the same file.
    bucket = F.pmod(F.xxhash64(key), num_cores).alias("lot")
    sampled = features.select(
        _sample_steps(features, key, configs).alias("draws"), bucket, "features"
    )
    partition_id = (F.col("step") * num_cores + F.col("lot")).cast("int")
    packed = sampled.mapInArrow(
        partial(_pack_batches, num_cores), PACKED_BATCH_SCHEMA
    ).repartitionById(num_steps * num_cores, partition_id)
    with freeing_shuffles(spark):
        packed.select("pack", "step").write.parquet(path, partitionBy="step")
    return spark.read.schema("pack binary, step long").parquet(path)


def unpack_batches(batches: Batches, factors: Sequence[np.ndarray]) -> SlotFeatures:
    """Deserialize a ``pack`` column into features per slot, weighting counts by ``factors[slot]``."""
    for batch in batches:
        for pack in batch["pack"]:
            documents = pa.ipc.open_stream(pack.as_py()).read_next_batch()
            doc_indices = pc.list_parent_indices(documents["slots"]).to_numpy()
            for slot, positions in positions_by_value(
                documents["slots"].flatten().to_numpy()
            ):
                slot_docs = documents.take(doc_indices[positions])
                term_ids, counts = (
                    slot_docs[name].flatten().to_numpy()
                    for name in ("term_ids", "counts")
                )
                lengths = slot_docs["term_ids"].value_lengths().to_numpy()
                yield slot, build_weighted_features(
                    lengths, term_ids, counts, factors[slot]
                )


def _sample_steps(
    features: DataFrame, key: str, configs: Sequence[RunConfig]
) -> Column:
    """Return an array of each ``step`` that samples a document and the ``slots`` that use it.

    Sampling is determined by key, seed and step. Training tasks with the same seed sample the same
    documents, which are therefore stored only once.
    """

    def literal_array(literals: Iterator[str]) -> Column:
        return F.expr(f"array({', '.join(literals)})")

    seeds = literal_array(f"{config.seed}L" for config in configs)
    last_steps = literal_array(f"{config.max_iterations}" for config in configs)
    sample_rates = literal_array(f"{config.subsampling_rate}D" for config in configs)
    slots = (
        F.array("slot")
        if "slot" in features.columns
        else F.lit(list(range(len(configs))))
    )

    def sample_step(step: Column) -> Column:
        def is_in_batch(slot: Column) -> Column:
            return is_sampled(sample_rates[slot], key, seeds[slot], step) & (
                step <= last_steps[slot]
            )

        return F.struct(step.alias("step"), F.filter(slots, is_in_batch).alias("slots"))

    steps = F.sequence(F.lit(1), F.array_max(last_steps))
    return F.filter(
        F.transform(steps, sample_step), lambda draw: F.size(draw["slots"]) > 0
    )


def _pack_batches(lots: int, batches: Batches) -> Batches:
    """Serialize each chunk of a partition into one pack per step and hash bucket (``lot``)."""
    for batch in _coalesce_batches(batches):
        draws = batch["draws"].flatten()
        doc_indices = pc.list_parent_indices(batch["draws"]).to_numpy()
        slots = _downcast_lists(draws.field("slots"))
        bags = pa.record_batch(
            {
                name: _downcast_lists(batch["features"].field(name))
                for name in ("term_ids", "counts")
            }
        )
        partition_ids = (
            draws.field("step").to_numpy() * lots + batch["lot"].to_numpy()[doc_indices]
        )
        for partition_id, positions in positions_by_value(partition_ids):
            pack = _to_bytes(
                bags.take(doc_indices[positions]).append_column(
                    "slots", slots.take(positions)
                )
            )
            yield pa.record_batch(
                {
                    "step": [partition_id // lots],
                    "lot": [partition_id % lots],
                    "pack": [pack],
                }
            )


def _coalesce_batches(batches: Batches) -> Batches:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= CHUNK_BYTES:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _downcast_lists(lists: pa.ListArray) -> pa.ListArray:
    min_dtype = np.min_scalar_type(pc.max(lists.flatten()).as_py() or 0)
    return lists.cast(pa.list_(pa.from_numpy_dtype(min_dtype)))


def _to_bytes(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()
