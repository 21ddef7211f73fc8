"""Read the encyclopedia's Parquet tables with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "articles": (
        "article_id bigint, url string, title string, text string, lang string, category string, "
        "creator_id bigint, created_at timestamp, updated_at timestamp"
    ),
    "article_edits": (
        "edit_id bigint, article_id bigint, edit_type string, edited_at timestamp, "
        "received_at timestamp, editor_id bigint, text string"
    ),
    "dump_records": "record_id bigint, file_name string, raw_record string",
    "pages": "page_id bigint, url string, html string",
    "stop_words": "lang string, word string",
    "run_configs": (
        "config_name string, min_text_length int, max_text_length int, min_tokens int, "
        "num_topics int, max_iterations int, vocab_size int, min_df int, max_df double, "
        "terms_per_topic int"
    ),
    "saved_models": (
        "model_name string, saved_at timestamp, doc_prior array<double>, term_prior double"
    ),
    "saved_vocab": "model_name string, term_id bigint, term string, idf double",
    "saved_weights": "model_name string, term_id bigint, masses array<double>",
}
# Approximate input size limit per micro-batch when processing a backlog.
MAX_BYTES_PER_TRIGGER = 16 << 30


def table_path(folder: str, name: str) -> str:
    """Return a table's path, which may be a single file or a folder."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table as a stream, in place, picking up files as they are added."""
    # The file source requires a folder or a glob. A single-name glob matches a file or a folder.
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER)
        .parquet(f"{folder}/{{{name}.parquet}}")
    )
