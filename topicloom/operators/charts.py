"""Data for a run's four charts: term bars, word clouds, dominant topics and the heat map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicloom.plans.layout import top_n_per_group

MAX_CLOUD_WORDS = 100
CLOUDS_PER_ROW = 4
HEAT_MAP_DOCUMENTS = 20


def build_term_bars(top_terms: DataFrame) -> DataFrame:
    """Return one bar chart row per top term, with the chart ``title`` and a value ``label``."""
    num_terms = F.count("*").over(Window.partitionBy("topic_id"))
    return top_terms.select(
        "topic_id",
        "rank",
        "term",
        "weight",
        F.format_string("Topic %d: Top %d Terms", "topic_id", num_terms).alias("title"),
        F.format_string("%.3f", "weight").alias("label"),
    )


def build_word_clouds(
    top_terms: DataFrame, max_words: int = MAX_CLOUD_WORDS
) -> DataFrame:
    """Normalize top term weights by each topic's maximum and assign each topic a grid position."""
    max_weight = F.max("weight").over(Window.partitionBy("topic_id"))
    return top_terms.filter(F.col("rank") <= max_words).select(
        "topic_id",
        "term",
        "weight",
        (F.col("weight") / max_weight).alias("relative_size"),
        F.floor(F.col("topic_id") / CLOUDS_PER_ROW).cast("int").alias("grid_row"),
        (F.col("topic_id") % CLOUDS_PER_ROW).alias("grid_column"),
    )


def count_dominant_topics(
    scored: DataFrame, num_topics: int | None = None
) -> DataFrame:
    """Count documents by dominant topic. Documents with ``has_signal`` false count toward topic 0.

    Topics with no documents are omitted, or included with zero counts if ``num_topics`` is given.
    The unpartitioned windows process only one row per topic.
    """
    counts = scored.groupBy(F.col("dominant_topic").alias("topic_id")).agg(
        F.count("*").alias("n_articles"),
        F.count_if(~F.col("has_signal")).alias("n_no_signal"),
    )
    if num_topics is not None:
        topics = generate_topic_ids(scored.sparkSession, num_topics)
        counts = topics.join(counts, "topic_id", "left").fillna(0)
    total = F.sum("n_articles").over(Window.partitionBy())
    return counts.select(
        "topic_id",
        F.row_number().over(Window.orderBy("topic_id")).alias("position"),
        "n_articles",
        "n_no_signal",
        F.coalesce(F.try_divide("n_articles", total), F.lit(0.0)).alias("share"),
    )


def generate_topic_ids(spark: SparkSession, num_topics: int) -> DataFrame:
    """Return a DataFrame of ``topic_id`` values from 0 to ``num_topics - 1``."""
    topics = spark.range(num_topics, numPartitions=1)
    return topics.select(F.col("id").cast("int").alias("topic_id"))


def select_heat_map_sample(
    documents: DataFrame, key: str, sample_size: int = HEAT_MAP_DOCUMENTS
) -> DataFrame:
    """Select the documents with the smallest keys and add a ``label``: 'D0', 'D1' and so on."""
    sample = top_n_per_group(documents, [], [key], sample_size)
    return sample.withColumn("label", F.format_string("D%d", F.col("rank") - 1)).drop(
        "rank"
    )


def build_heat_map_cells(sample: DataFrame, key: str) -> DataFrame:
    """Explode a scored sample to long format: one ``probability`` per document and ``topic_id``."""
    return sample.select(
        key, "label", F.posexplode("mixture").alias("topic_id", "probability")
    )


def build_heat_map_matrix(sample: DataFrame, key: str, num_topics: int) -> DataFrame:
    """Return a scored sample in wide format (``t0``, ``t1``, ...), rounded to two decimals."""
    topic_exprs = [
        f"round(mixture[{topic}], 2) AS t{topic}" for topic in range(num_topics)
    ]
    return sample.selectExpr(f"`{key}`", "label", *topic_exprs)
