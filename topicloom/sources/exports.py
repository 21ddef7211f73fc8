"""Export the vocabulary and topics (flat or nested) for downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.sources.csv_corpus import READ_OPTIONS, write_csv

VOCABULARY_SCHEMA = "term_id int, term string"
TOPICS_CSV_SCHEMA = "topic_id int, rank int, term string, weight double"


def export_vocabulary(vocabulary: DataFrame, path: str) -> DataFrame:
    """Write a vocabulary to one UTF-8 JSON Lines file, sorted by term ID, and read it back."""
    terms = vocabulary.select(F.col("term_id").cast("int"), "term")
    _to_single_sorted_partition(terms, "term_id").write.mode("overwrite").json(path)
    return vocabulary.sparkSession.read.schema(VOCABULARY_SCHEMA).json(
        path, mode="FAILFAST"
    )


def export_topics_csv(top_terms: DataFrame, path: str) -> DataFrame:
    """Write a model's top terms to one CSV file, sorted by topic and rank, and read it back."""
    df = top_terms.select("topic_id", "rank", "term", "weight")
    write_csv(_to_single_sorted_partition(df, "topic_id", "rank"), path)
    return read_topics_csv(top_terms.sparkSession, path)


def read_topics_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``export_topics_csv``, failing on any malformed line."""
    return (
        spark.read.options(**READ_OPTIONS)
        .schema(TOPICS_CSV_SCHEMA)
        .csv(path, mode="FAILFAST")
    )


def export_json_documents(documents: DataFrame, path: str) -> DataFrame:
    """Write each row to a separate JSON file and read the files back."""
    options = {"maxRecordsPerFile": 1, "ignoreNullFields": False, "timeZone": "UTC"}
    documents.write.mode("overwrite").options(**options).json(path)
    return documents.sparkSession.read.schema(documents.schema).json(
        path, mode="FAILFAST"
    )


def _to_single_sorted_partition(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Sort rows into a single partition.

    The config bounds the row count: at most the vocabulary size, or topics times terms per topic.
    """
    return df.repartition(1).sortWithinPartitions(*sort_cols)
