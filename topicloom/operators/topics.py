"""Summarize topics from a term table: ``term_id``, ``term`` and ``masses`` indexed by topic_id.

When a table contains multiple models, ``by`` lists the columns that identify each model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.plans.layout import top_n_per_group


def explode_topic_masses(terms: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per ``topic_id`` and term, with its ``mass``."""
    return terms.select(
        *by, "term_id", "term", F.posexplode("masses").alias("topic_id", "mass")
    )


def sum_topic_masses(terms: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each topic's ``total`` mass across all terms."""
    return (
        explode_topic_masses(terms, by)
        .groupBy(*by, "topic_id")
        .agg(F.sum("mass").alias("total"))
    )


def with_weights(
    masses: DataFrame, terms: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``weight`` (mass / topic total) to a subset of ``explode_topic_masses(terms)`` rows."""
    totals = sum_topic_masses(terms, by)
    return masses.join(totals, [*by, "topic_id"]).withColumn(
        "weight", F.expr("mass / total")
    )


def top_terms(terms: DataFrame, per_topic: int, by: Sequence[str] = ()) -> DataFrame:
    """Return each topic's top terms by mass with a 1-based ``rank``; ties sort by term ascending."""
    order = [F.desc("mass"), "term"]
    ranked = top_n_per_group(
        explode_topic_masses(terms, by), [*by, "topic_id"], order, per_topic
    )
    weighted = with_weights(ranked, terms, by)
    return weighted.select(*by, "topic_id", "rank", "term_id", "term", "weight")


def nest_topics(ranked_terms: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Nest ``top_terms`` output into one row per model: ``topics``, each with its ranked terms."""
    ranked_pair = F.struct("rank", F.struct("term", "weight").alias("pair"))
    return (
        ranked_terms.groupBy(*by, "topic_id")
        .agg(F.sort_array(F.collect_list(ranked_pair))["pair"].alias("top_terms"))
        .groupBy(*by)
        .agg(
            F.sort_array(F.collect_list(F.struct("topic_id", "top_terms"))).alias(
                "topics"
            )
        )
    )


def build_term_lists(ranked_terms: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``top_terms`` output into one row per topic, with its ``terms`` in rank order."""
    sorted_terms = F.sort_array(F.collect_list(F.struct("rank", "term")))
    return ranked_terms.groupBy(*by, "topic_id").agg(
        sorted_terms["term"].alias("terms")
    )
