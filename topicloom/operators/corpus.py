"""Build the modelling corpus from batch or streaming DataFrames with a ``text`` column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from topicloom.config import RunConfig
from topicloom.functions.text import Tokenizer
from topicloom.plans.bounds import broadcast_if_small
from topicloom.plans.layout import with_pushdown_barrier
from topicloom.plans.storage import store

DUPLICATE_SALT_BUCKETS = 1_024


def length_ok(config: RunConfig) -> Column:
    """Return whether the raw ``text`` is within the length bounds, or null if it is null."""
    return F.length("text").between(config.min_text_length, config.max_text_length)


def filter_by_length(documents: DataFrame, config: RunConfig) -> DataFrame:
    """Keep documents whose raw text is non-null and within the length bounds."""
    _require_text_column(documents)
    return documents.filter(length_ok(config))


def with_tokens(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``tokens`` to every document."""
    _require_text_column(documents)
    return with_pushdown_barrier(documents, "tokens", tokenizer.tokens("text"))


def select_corpus(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Filter documents by text length and token count, replacing ``text`` with ``tokens``."""
    tokenized = with_tokens(filter_by_length(documents, tokenizer.config), tokenizer)
    return tokenized.filter(F.size("tokens") >= tokenizer.config.min_tokens).drop(
        "text"
    )


def screen(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Label each document with its ``select_corpus`` filter outcome without dropping any rows.

    ``outcome`` is 'missing', 'too_short', 'too_long', 'few_tokens' or 'kept', and ``tokens`` is
    null unless the outcome is 'kept'. Texts outside the length bounds are not tokenized.
    """
    _require_text_column(documents)
    config = tokenizer.config
    tokens = F.when(length_ok(config), tokenizer.tokens("text"))
    has_min_tokens = F.array_size("tokens") >= config.min_tokens
    outcome = (
        F.when(F.col("text").isNull(), "missing")
        .when(F.length("text") < config.min_text_length, "too_short")
        .when(F.length("text") > config.max_text_length, "too_long")
        .when(has_min_tokens, "kept")
        .otherwise("few_tokens")
    )
    return (
        with_pushdown_barrier(documents, "tokens", tokens)
        .withColumns(
            {"outcome": outcome, "tokens": F.when(has_min_tokens, F.col("tokens"))}
        )
        .drop("text")
    )


def funnel_counts() -> list[Column]:
    """Return ``loaded``, ``length_ok`` and ``tokens_ok`` count aggregates for ``screen`` output."""
    outcome = F.col("outcome")
    return [
        F.count("*").alias("loaded"),
        F.count_if(outcome.isin("few_tokens", "kept")).alias("length_ok"),
        F.count_if(outcome == "kept").alias("tokens_ok"),
    ]


def number_duplicates(documents: DataFrame, key: str, content_col: str) -> DataFrame:
    """Add a zero-based ``copy`` index within each group of documents with equal ``content_col``.

    ``documents`` must already be stored and ``key`` must be unique. Duplicates are counted per salt
    bucket first to avoid skew, so no task sorts all copies of a heavily duplicated document. Only
    rows with ``copy > 0`` are joined back, so the documents are not shuffled unless those rows are
    too many to broadcast.
    """
    salted = documents.select(
        key, content_col, F.pmod(F.xxhash64(key), DUPLICATE_SALT_BUCKETS).alias("salt")
    )
    running_count = F.sum(F.count("*")).over(
        Window.partitionBy(content_col).orderBy("salt")
    )
    bucket_offsets = salted.groupBy(content_col, "salt").agg(running_count.alias("end"))
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(content_col, "salt").orderBy(key)
    )
    numbered = salted.withColumn("from_end", rank_in_bucket).join(
        bucket_offsets, [content_col, "salt"]
    )
    duplicates = store(
        numbered.select(key, F.expr("end - from_end AS copy")).filter("copy > 0")
    )
    return documents.join(broadcast_if_small(duplicates), key, "left").fillna(
        0, ["copy"]
    )


def _require_text_column(documents: DataFrame) -> None:
    schema = documents.schema
    if "text" not in schema.names or not isinstance(
        schema["text"].dataType, StringType
    ):
        raise ValueError(
            f"Documents need a string column 'text', but have {schema.simpleString()}"
        )
