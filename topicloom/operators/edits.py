"""Operators for the change feed of page edits.

Each row has ``edit_id``, ``article_id``, ``edit_type``, ``edited_at``, ``received_at`` and ``text``.
Edits are delivered at least once and may arrive out of order. A page's latest edit is the one with
the greatest ``edited_at``, with ties broken by the larger ``edit_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions.text import Tokenizer
from topicloom.operators.corpus import screen, select_corpus


def is_delete() -> Column:
    return F.col("edit_type") == "delete"


def distinct_edits(deliveries: DataFrame) -> DataFrame:
    """Deduplicate by ``edit_id``. Streams keep all IDs in state to drop arbitrarily late duplicates."""
    return deliveries.dropDuplicates(["edit_id"])


def filter_valid_edits(edits: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return the non-delete edits that pass the corpus filters, with their ``tokens``."""
    return select_corpus(edits.filter(~is_delete()), tokenizer)


def screen_edits(edits: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Apply ``corpus.screen`` to edits, treating the text of delete events as missing."""
    return screen(
        edits.withColumn("text", F.when(~is_delete(), F.col("text"))), tokenizer
    )


def latest_edit_struct(*columns: str) -> Column:
    """Aggregate to a struct of the latest edit's ``edited_at``, ``edit_id`` and ``columns``.

    Unlike a ranking window, this aggregates map-side, so frequently edited pages do not cause skew.
    """
    return F.max(F.struct("edited_at", "edit_id", *columns))


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each page, including its ``edit_type`` and ``text``."""
    latest = edits.groupBy("article_id").agg(
        latest_edit_struct("edit_type", "text").alias("edit")
    )
    return latest.select("article_id", "edit.*")


def split_by_arrival(edits: DataFrame, parts: int) -> list[DataFrame]:
    """Split a backlog into batches of roughly equal size over consecutive ``received_at`` ranges."""
    probabilities = [i / parts for i in range(1, parts)]
    arrival_times = edits.select(F.unix_seconds("received_at").alias("second"))
    cutoffs = (
        arrival_times.approxQuantile("second", probabilities, 0.01)
        if probabilities
        else []
    )
    batches = []
    for cutoff in cutoffs:
        in_batch = F.col("received_at") <= F.timestamp_seconds(F.lit(int(cutoff)))
        batches.append(edits.filter(in_batch))
        edits = edits.filter(~in_batch)
    return [*batches, edits]
