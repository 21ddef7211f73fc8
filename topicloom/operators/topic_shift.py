"""Measure how much each edit changes a page's topic mixture from the previous version."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicloom.functions.mixtures import array_sum, dominant_topic
from topicloom.operators.edits import distinct_edits
from topicloom.plans.storage import store

TIME_BUCKET_SECONDS = 3_600


def detect_topic_shifts(
    articles: DataFrame, edits: DataFrame, min_similarity: float = 0.5
) -> DataFrame:
    """Compare each edit with the previous version of its page. Both inputs must already be scored.

    A page's versions are its article and edits, limited to those with signal. The article sorts
    after edits with the same timestamp, or first if its timestamp is null. ``previous_edit_id`` is
    null when the previous version is the article. An edit is flagged ``off_topic`` if its
    Bhattacharyya ``similarity`` is below ``min_similarity``.
    """

    def to_versions(scored: DataFrame, time_col: str, is_article: bool) -> DataFrame:
        sort_keys = (
            F.col(time_col).alias("time"),
            F.lit(is_article).alias("is_article"),
            "edit_id",
        )
        return scored.select(
            "article_id", F.struct(*sort_keys, "mixture").alias("version")
        )

    articles = articles.filter("has_signal").withColumn(
        "edit_id", F.lit(None).cast("long")
    )
    versions = to_versions(
        distinct_edits(edits.filter("has_signal")), "edited_at", False
    )
    versions = store(versions.union(to_versions(articles, "updated_at", True)))
    overlaps = F.zip_with(
        "previous.mixture", "version.mixture", lambda a, b: F.sqrt(a * b)
    )
    return (
        _with_previous_version(versions)
        .filter("previous IS NOT NULL AND NOT version.is_article")
        .select(
            "version.edit_id",
            "article_id",
            F.col("previous.edit_id").alias("previous_edit_id"),
            dominant_topic("previous.mixture").alias("old_topic"),
            dominant_topic("version.mixture").alias("new_topic"),
            array_sum(overlaps).alias("similarity"),
        )
        .withColumn("off_topic", F.col("similarity") < min_similarity)
    )


def _with_previous_version(versions: DataFrame) -> DataFrame:
    """Add the ``previous`` version, using hourly buckets to avoid skew from heavily edited pages."""
    time_bucket = F.floor(F.unix_seconds("version.time") / TIME_BUCKET_SECONDS)
    versions = versions.withColumn(
        "stretch", F.coalesce(time_bucket, F.lit(-(1 << 63)))
    )
    last_in_previous_bucket = F.lag(F.max("version")).over(
        Window.partitionBy("article_id").orderBy("stretch")
    )
    boundary_versions = versions.groupBy("article_id", "stretch").agg(
        last_in_previous_bucket.alias("carried")
    )
    previous_in_bucket = F.lag("version").over(
        Window.partitionBy("article_id", "stretch").orderBy("version")
    )
    return (
        versions.withColumn("previous", previous_in_bucket)
        .join(boundary_versions, ["article_id", "stretch"])
        .withColumn("previous", F.coalesce("previous", "carried"))
    )
