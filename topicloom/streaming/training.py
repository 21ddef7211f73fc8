"""Continuous training on the change feed, publishing a model version after every micro-batch."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from topicloom.operators.edits import distinct_edits, filter_valid_edits
from topicloom.operators.features import encode
from topicloom.operators.training import compute_batch_statistics, apply_online_update
from topicloom.plans.layout import partitions_per_slice
from topicloom.plans.storage import temporary_table
from topicloom.sources.model_store import ModelBundle, ModelHistory
from topicloom.streaming.sinks import Sink, consume_batch

# Edits are hashed by id into this many buckets, and each training step reads a range of buckets.
NUM_BUCKETS = 1 << 16


class TrainingSink(Sink):
    """Trains on each valid edit exactly once, using the fixed vocabulary of ``start``.

    Each model version records its last micro-batch id, so a restart resumes from the latest version
    and a replayed micro-batch is not applied twice. The number of edits seen so far is used as the
    corpus size.

    Args:
        start: The initial model, used until a version is published.
        steps_per_batch: The number of training steps per micro-batch, regardless of its size.
    """

    def __init__(
        self,
        deliveries: DataFrame,
        folder: str,
        start: ModelBundle,
        steps_per_batch: int = 16,
    ) -> None:
        edits = filter_valid_edits(distinct_edits(deliveries), start.tokenizer)
        features = edits.select(
            F.pmod(F.xxhash64("edit_id"), NUM_BUCKETS).alias("lot"),
            F.lit(0).alias("slot"),
            encode(deliveries.sparkSession, start.model.vocabulary).alias("features"),
        )
        super().__init__(features, folder)
        self.history = ModelHistory(self.spark, f"{folder}/models")
        self._first = replace(start, notes={"batch_id": -1, "steps": 0, "edits": 0})
        self._steps_per_batch = steps_per_batch

    def writer(self) -> DataStreamWriter:
        return self.stream.writeStream.foreachBatch(self._learn)

    def current(self) -> ModelBundle:
        """Return the latest model. Its notes hold the cumulative ``steps`` and ``edits`` counts."""
        return self.history.latest() or self._first

    def _learn(self, batch: DataFrame, batch_id: int) -> None:
        bundle = self.current()
        if batch_id <= bundle.notes["batch_id"]:
            consume_batch(batch)
            return
        model = bundle.model
        config = bundle.tokenizer.config
        n_steps = self._steps_per_batch
        with temporary_table(batch.sortWithinPartitions("lot")) as features:
            batch_size = features.count()
            if not batch_size:
                return
            total_edits = bundle.notes["edits"] + batch_size
            n_partitions = partitions_per_slice(features, n_steps)
            for step in range(n_steps):
                bucket_filter = F.col("lot").between(
                    step * NUM_BUCKETS // n_steps,
                    (step + 1) * NUM_BUCKETS // n_steps - 1,
                )
                (stats,) = compute_batch_statistics(
                    features.filter(bucket_filter), [model], n_partitions
                )
                global_step = bundle.notes["steps"] + step + 1
                model = apply_online_update(
                    model,
                    stats,
                    total_edits * n_steps / batch_size,
                    config,
                    global_step,
                )
        notes = {
            "batch_id": batch_id,
            "steps": global_step,
            "edits": total_edits,
            "steps_per_batch": n_steps,
        }
        self.history.publish(replace(bundle, model=model, notes=notes))
