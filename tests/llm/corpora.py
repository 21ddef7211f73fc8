"""Helpers for building small document tables from synthetic text."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names the operators use for their internal and output columns.
CONFLICTING_COLUMNS = """id text_hash digest node root kept keep_id start end size slot block document row line
    key rank score group vector findings blocks n_tokens lang_pred component_id repeat""".split()
SYLLABLES = {
    "aa": "th er on an re he in ed".split(),
    "bb": "sch ung ein ich ge ber ü en".split(),
    "cc": "ción ez ar os ña que ll do".split(),
    "dd": "ма ко ни ст ра ве лю ой".split(),
}


def words(rng: random.Random, count: int, language: str = "aa") -> list[str]:
    syllables = SYLLABLES[language]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(rng: random.Random, word_count: int, language: str = "aa") -> str:
    return " ".join(words(rng, word_count, language))


def to_arrow(rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with ``SCHEMA``, filling missing trailing columns with nulls."""
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to exercise name collisions."""
    return with_conflicting_columns(spark.createDataFrame(to_arrow(rows)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("x") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def id_order(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id
