"""Streaming views of the change feed. Each takes raw deliveries and deduplicates the edits.

No watermarks are used: a late edit updates the day, window or page that it belongs to, however
late it arrives. The same functions give the same results on a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.dates import utc_date
from topicloom.functions.text import Tokenizer
from topicloom.operators.corpus_profile import percent
from topicloom.operators.edits import (
    distinct_edits,
    is_delete,
    latest_edit_struct,
    screen_edits,
    filter_valid_edits,
)
from topicloom.operators.inference import score
from topicloom.operators.vocabulary import term_frequencies
from topicloom.plans.bounds import broadcast_if_small
from topicloom.sources.model_store import ModelBundle

MICROSECONDS_PER_HOUR = 3_600_000_000


def daily_funnel(
    deliveries: DataFrame, tokenizer: Tokenizer, late_hours: int = 24
) -> DataFrame:
    """Count all edits, late edits, deletes and edits passing each filter by UTC edit ``day``."""
    delay_micros = F.unix_micros("received_at") - F.unix_micros("edited_at")
    return (
        screen_edits(distinct_edits(deliveries), tokenizer)
        .groupBy(utc_date("edited_at").alias("day"))
        .agg(
            F.count("*").alias("n_edits"),
            F.count_if(delay_micros > late_hours * MICROSECONDS_PER_HOUR).alias(
                "n_late"
            ),
            F.count_if(is_delete()).alias("n_deletes"),
            F.count_if(F.col("outcome").isin("few_tokens", "kept")).alias(
                "n_length_ok"
            ),
            F.count_if(F.col("outcome") == "kept").alias("n_usable"),
        )
        .withColumn("retention_pct", percent(F.col("n_usable"), F.col("n_edits")))
    )


def unknown_term_counts(
    deliveries: DataFrame, tokenizer: Tokenizer, known: DataFrame
) -> DataFrame:
    """Compute the running ``tf``, ``df`` and ``first_day`` of each ``term`` not in ``known``."""
    edits = filter_valid_edits(distinct_edits(deliveries), tokenizer)
    return (
        term_frequencies(edits, "edited_at")
        .join(broadcast_if_small(known.select("term")), "term", "left_anti")
        .groupBy("term")
        .agg(
            F.sum("tf").alias("tf"),
            F.count("*").alias("df"),
            utc_date(F.min("edited_at")).alias("first_day"),
        )
    )


def score_edits(deliveries: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Return every valid edit with the columns added by ``inference.score``."""
    return score(
        filter_valid_edits(distinct_edits(deliveries), bundle.tokenizer), bundle.model
    )


def topic_windows(
    deliveries: DataFrame, bundle: ModelBundle, days: int = 7
) -> DataFrame:
    """Aggregate edits with ``has_signal`` by dominant ``topic_id`` and sliding window.

    A new window starts at every UTC midnight.
    """
    return (
        score_edits(deliveries, bundle)
        .filter("has_signal")
        .groupBy(F.window("edited_at", f"{days} days", "1 day"), "dominant_topic")
        .agg(
            F.count("*").alias("n_edits"),
            F.avg("probability").alias("mean_probability"),
        )
        .select(
            utc_date("window.start").alias("window_start"),
            F.col("dominant_topic").alias("topic_id"),
            "n_edits",
            "mean_probability",
        )
    )


def latest_page_topics(deliveries: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Return each page's latest ``edit_id``, ``n_edits``, ``state`` and ``dominant_topic``.

    ``state`` is 'deleted', 'filtered' or 'scored', and only scored pages have a topic. Edits are
    scored before aggregation, so the state store holds a few numbers per page and never the text.
    """
    is_valid = F.col("outcome") == "kept"
    state = (
        F.when(is_delete(), "deleted").when(is_valid, "scored").otherwise("filtered")
    )
    return (
        score(screen_edits(distinct_edits(deliveries), bundle.tokenizer), bundle.model)
        .withColumns(
            {
                "state": state,
                "dominant_topic": F.when(is_valid, F.col("dominant_topic")),
            }
        )
        .groupBy("article_id")
        .agg(
            latest_edit_struct("state", "dominant_topic").alias("edit"),
            F.count("*").alias("n_edits"),
        )
        .select(
            "article_id", "edit.edit_id", "n_edits", "edit.state", "edit.dominant_topic"
        )
    )
