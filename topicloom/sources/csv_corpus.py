"""Read and write CSV corpora with a header, RFC 4180 quoting and multiline text fields.

Multiline CSV is not splittable, so each file is read by one task. Use many files for large corpora.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from topicloom.functions.csv_fields import is_single_record, quote_field
from topicloom.plans.bounds import broadcast_if_small
from topicloom.plans.layout import row_index_in_partition
from topicloom.plans.storage import store
from topicloom.sources.csv_quoting import find_files_with_unclosed_quotes
from topicloom.sources.csv_types import apply_schema
from topicloom.sources.files import Folder
from topicloom.sources.tables import MAX_BYTES_PER_TRIGGER

DUMP_SCHEMA = (
    StructType()
    .add("id", LongType())
    .add("revision", LongType())
    .add("updated_at", TimestampType())
    .add("url", StringType())
    .add("title", StringType())
    .add("text", StringType())
)

# Quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
DIALECT = {
    "quote": '"',
    "escape": '"',
    # If unset, the parser defaults to the NUL character and strips it from values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # An unquoted table of numbers can exceed Spark's default 20,480-column limit and fail the job.
    "maxColumns": str(1 << 20),
}
# With enforceSchema disabled, Spark validates each file's header against the schema.
READ_OPTIONS = {
    **DIALECT,
    "header": "true",
    "mode": "PERMISSIVE",
    "enforceSchema": "false",
}
WRITE_OPTIONS = {
    **DIALECT,
    "header": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'",
}


def read_csv_corpus(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool = True,
    check_quotes: bool = True,
) -> DataFrame:
    """Read CSV files that have a ``text`` column, keeping malformed records.

    Missing trailing fields are null and extra fields are dropped. A field that is empty or cannot
    be cast to its type becomes null without affecting the rest of the record.

    Args:
        schema: Column names and types, matching the header. Defaults to all strings.
        multi_line: Disable for files with one record per line so Spark can split them.
        check_quotes: Disable to skip the validation scan when quoting is known to be valid.

    Raises:
        ValueError: The header has no ``text`` column, or an unclosed quote would cause
            subsequent records to be parsed as part of one field.
    """
    options = {**READ_OPTIONS, "multiLine": multi_line}
    header_schema = spark.read.options(**options).csv(path).schema
    schema = schema or header_schema
    columns = header_schema.names or schema.names
    if "text" not in columns:
        raise ValueError(
            f"The CSV header at {path} has no 'text' column, only {columns}"
        )
    if (
        multi_line
        and check_quotes
        and (malformed := find_files_with_unclosed_quotes(spark, path).take(10))
    ):
        files = ", ".join(row.file for row in malformed)
        raise ValueError(
            f"Records would be lost to a quote that is never closed in {files}"
        )
    return apply_schema(
        spark.read.options(**options).schema(_to_string_schema(schema)).csv(path),
        schema,
    )


def stream_csv_corpus(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Stream CSV files from a landing folder, with the parsing rules of ``read_csv_corpus``."""
    reader = spark.readStream.schema(_to_string_schema(schema)).options(
        **READ_OPTIONS, multiLine=True, maxBytesPerTrigger=MAX_BYTES_PER_TRIGGER
    )
    return apply_schema(reader.csv(folder), schema)


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files compatible with ``read_csv_corpus``, overwriting existing output."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def split_records(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse ``raw_record`` into additional string columns using the ``read_csv_corpus`` dialect."""
    fields = F.from_csv(
        "raw_record", ", ".join(f"`{name}` string" for name in columns), DIALECT
    )
    return records.withColumn("fields", fields).select(*records.columns, "fields.*")


def restore_dump_files(records: DataFrame, folder: str, columns: Sequence[str]) -> None:
    """Write the ``raw_record`` column of an archived dump as CSV files with a header.

    Each task writes one file without a shuffle, so an oversized source file is restored as several
    files that can be read in parallel. Records are written unchanged, except that a record with
    malformed quoting becomes a single quoted field so it cannot corrupt subsequent records.
    """
    raw = F.col("raw_record")
    record = F.when(is_single_record(raw), raw).otherwise(quote_field(raw))
    header = F.when(row_index_in_partition() == 0, ",".join(columns) + "\n").otherwise(
        ""
    )
    records.filter(raw != "").select(F.concat(header, record)).write.text(folder)


def land_dump_files(records: DataFrame, landing: Folder, columns: Sequence[str]) -> str:
    """Incrementally restore new records and return a glob pattern matching all landed files.

    Each batch is staged with a manifest of its records and published by a single rename. Streams
    never see a partial batch, and an interruption neither loses nor duplicates records.
    """
    join_keys = ["file_name", "record_id"]
    versions = landing.versions("records")
    new_keys = records.select(*join_keys)
    if versions:
        manifests = [
            f"{landing.path}/version={version}/records" for version in versions
        ]
        new_keys = new_keys.join(
            landing.spark.read.schema(new_keys.schema).parquet(*manifests),
            join_keys,
            "left_anti",
        )
    if not versions or not new_keys.isEmpty():
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        new_keys = store(new_keys, f"{landing.path}/{staging_dir}/records")
        if versions:
            records = records.join(broadcast_if_small(new_keys), join_keys, "left_semi")
        restore_dump_files(records, f"{landing.path}/{staging_dir}/files", columns)
        landing.rename(staging_dir, f"version={max(versions, default=0) + 1}")
    return f"{landing.path}/version=*/files"


def _to_string_schema(schema: StructType) -> StructType:
    return StructType([StructField(name, StringType()) for name in schema.names])
