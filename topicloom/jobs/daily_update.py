"""Update a model incrementally with one online learning step per day of edits."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.dates import utc_date
from topicloom.operators.edits import distinct_edits, filter_valid_edits
from topicloom.operators.features import encode
from topicloom.operators.training import compute_batch_statistics, apply_online_update
from topicloom.plans.bounds import collect_bounded
from topicloom.plans.layout import partitions_per_slice, with_pushdown_barrier
from topicloom.plans.storage import temporary_table
from topicloom.sources.model_store import ModelBundle, ModelHistory

MAX_DAYS = 100_000


def apply_daily_updates(
    deliveries: DataFrame,
    base_bundle: ModelBundle,
    corpus_size: int,
    history: ModelHistory,
    save_every: int = 10,
) -> ModelBundle:
    """Train on each UTC day of ``received_at`` not yet covered by the history, in order.

    Only the topic masses are updated; the vocabulary, IDF weights and priors are fixed. Each day's
    valid edits with a positive feature are scaled to a corpus of ``corpus_size`` documents.

    A day is complete once a later day has edits. Only complete days are checkpointed to the
    history: every ``save_every`` days and after the last one. The latest day may still receive
    edits, so each call recomputes its update from the last complete day.

    Returns:
        The model after the latest day, which is ``base_bundle`` if there are no days at all.
    """
    bundle = history.latest() or replace(base_bundle, notes={})
    config = replace(bundle.tokenizer.config, learn_doc_prior=False)
    if "last_day" in bundle.notes:
        last_day = datetime.fromisoformat(bundle.notes["last_day"]).replace(
            tzinfo=timezone.utc
        )
        deliveries = deliveries.filter(
            F.col("received_at") >= last_day + timedelta(days=1)
        )

    with temporary_table(_daily_features(deliveries, bundle)) as features:
        days = sorted(
            collect_bounded(
                features.select("day").distinct(), MAX_DAYS, "days of edits"
            )
        )
        partitions = partitions_per_slice(features, len(days))
        for step, row in enumerate(days, start=bundle.notes.get("steps", 0) + 1):
            batch = features.filter(F.col("day") == row.day)
            (stats,) = compute_batch_statistics(batch, [bundle.model], partitions)
            model = apply_online_update(
                bundle.model, stats, corpus_size / stats.num_docs, config, step
            )
            metadata = {"steps": step, "last_day": row.day.isoformat()}
            bundle = replace(bundle, model=model, notes=metadata)
            if row is not days[-1] and (step % save_every == 0 or row is days[-2]):
                history.publish(bundle)
    return bundle


def _daily_features(deliveries: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Encode and deduplicate valid edits with a positive feature, sorting each partition by day."""
    edits = filter_valid_edits(deliveries, bundle.tokenizer)
    features = encode(deliveries.sparkSession, bundle.model.vocabulary)
    return (
        with_pushdown_barrier(edits, "features", features)
        .filter(F.array_max("features.weights") > 0)
        .select("edit_id", utc_date("received_at").alias("day"), "features")
        .transform(distinct_edits)
        .withColumn("slot", F.lit(0))
        .sortWithinPartitions("day")
    )
