"""Row keys that identify documents even when ids are null or duplicated.

Operators identify a document by ``ROW_KEY``, a composite key of its id and text hash, so rows with
the same id but different text remain distinct. Null ids are encoded as ``NULL_ID_SENTINEL``, which
sorts last and works as a join key, and are decoded back to null on output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NULL_ID_SENTINEL = (1 << 63) - 1
ROW_KEY = ["id", "text_hash"]
ROW_KEY_SCHEMA = "id long, text_hash long"


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def encode_null_id(column: str) -> Column:
    return F.coalesce(F.col(column).cast("long"), F.lit(NULL_ID_SENTINEL))


def decode_null_id(column: str = "id") -> Column:
    return F.nullif(F.col(column), F.lit(NULL_ID_SENTINEL))


def row_key(id_column: str, text_column: str) -> list[Column]:
    text_hash = F.xxhash64(text_or_empty(text_column))
    return [encode_null_id(id_column).alias("id"), text_hash.alias("text_hash")]


def keyed_texts(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select ``id``, ``text_hash`` and ``text`` for every row as non-null columns."""
    text = text_or_empty(text_column).alias("text")
    return documents.select(*row_key(id_column, text_column), text)


def filter_kept_documents(
    documents: DataFrame,
    decisions: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the documents that a dedup operator marked as ``kept``, preserving all columns.

    Rows with the same id and text are deduplicated by keeping the first in all-column sort order.
    """
    kept_keys = decisions.filter("kept").select(
        encode_null_id(id_column).alias("id"), "text_hash"
    )
    keyed_rows = documents.select(
        *row_key(id_column, text_column), F.struct("*").alias("document")
    )
    row_number = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy("document"))
    deduplicated = keyed_rows.withColumn("repeat", row_number).filter("repeat = 1")
    return deduplicated.join(kept_keys, ROW_KEY, "semi").select("document.*")
