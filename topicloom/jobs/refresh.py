"""Incrementally refresh tables derived from the page store, processing only changed pages.

A derived table uses the version number of the page store version it reflects. Each refresh is a
single commit at the new version, so a crash or replay can never apply a change twice. Each
tokenizer and model has its own table, so changing either forces a rebuild and never mixes results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.text import Tokenizer
from topicloom.jobs.pages import PageStore
from topicloom.jobs.scoring import score_documents
from topicloom.operators.corpus import screen, select_corpus
from topicloom.operators.inference import score
from topicloom.operators.vocabulary import (
    DOC_COUNT_TERM,
    inverse_document_frequency,
    term_frequencies,
    with_doc_count_term,
)
from topicloom.plans.layout import repartition_by_keys, ensure_scan_parallelism
from topicloom.plans.storage import materialize
from topicloom.sources.keyed_table import KeyedTable
from topicloom.sources.model_store import ModelBundle


class StoredTermStatistics:
    """Maintains ``tf`` and ``df`` for every term in a page store's corpus."""

    SCHEMA = "term string, tf bigint, df bigint"

    def __init__(self, pages: PageStore, tokenizer: Tokenizer, path: str) -> None:
        self._pages = pages
        self._tokenizer = tokenizer
        table_path = f"{path}/tokenizer-{tokenizer.digest()}"
        self._table = KeyedTable(pages.spark, table_path, self.SCHEMA, ["term"])

    def refresh(self, version: int | None = None) -> int:
        """Refresh to a page store version (default: latest) and return that version number.

        The first call counts terms in all pages; later calls process only changed pages.
        """
        stored = self._table.version()
        target = self._pages.version() if version is None else version
        if stored is None:
            all_pages = ensure_scan_parallelism(self._pages.pages(target)).withColumn(
                "sign", F.lit(1)
            )
            self._table.write_snapshot(target, self._count(all_pages))
        elif stored < target:
            old = self._pages.replaced(stored, target)
            new = self._pages.touched(stored, target)
            signed_pages = old.withColumn("sign", F.lit(-1)).union(
                new.withColumn("sign", F.lit(1))
            )
            term_counts = self._count(repartition_by_keys(signed_pages, "article_id"))
            deltas = materialize(term_counts.filter("tf != 0 OR df != 0"))
            totals = (
                deltas.union(self._table.lookup(deltas))
                .groupBy("term")
                .agg(F.sum("tf").alias("tf"), F.sum("df").alias("df"))
            )
            self._table.commit(target, totals, removed=F.col("df") == 0)
        return target

    def read(self, version: int | None = None) -> DataFrame:
        """Return ``term``, ``tf``, ``df`` and ``idf`` (null for terms below ``min_df``)."""
        stats = self._table.read(version)
        doc_count_row = stats.filter(F.col("term") == DOC_COUNT_TERM).first()
        idf = inverse_document_frequency(
            F.col("df"), doc_count_row.df if doc_count_row else 0
        )
        meets_min_df = F.col("df") >= self._tokenizer.config.min_df
        return stats.filter(F.col("term") != DOC_COUNT_TERM).withColumn(
            "idf", F.when(meets_min_df, idf)
        )

    def compare(self, before: int, after: int) -> DataFrame:
        """Join two versions' counts by term, with 0 for missing terms, and add the later IDF."""
        old_stats = self._table.read(before).filter(F.col("term") != DOC_COUNT_TERM)
        new_stats = self.read(after).toDF("term", "tf_after", "df_after", "idf_after")
        return (
            old_stats.toDF("term", "tf_before", "df_before")
            .join(new_stats, "term", "full")
            .fillna(0, ["tf_before", "df_before", "tf_after", "df_after"])
        )

    def _count(self, pages: DataFrame) -> DataFrame:
        """Sum term counts across pages, weighting each page by its ``sign``."""
        return (
            term_frequencies(
                with_doc_count_term(select_corpus(pages, self._tokenizer)), "sign"
            )
            .groupBy("term")
            .agg(
                F.sum(F.col("sign") * F.col("tf")).alias("tf"),
                F.sum("sign").alias("df"),
            )
        )


class StoredAssignments:
    """Maintains the dominant topic of every page in a page store's corpus, for one model."""

    SCHEMA = "article_id bigint, edit_id bigint, dominant_topic int, probability double"

    def __init__(self, pages: PageStore, bundle: ModelBundle, path: str) -> None:
        self._pages = pages
        self._bundle = bundle
        table_path = f"{path}/model-{bundle.model.digest()}/tokenizer-{bundle.tokenizer.digest()}"
        self._table = KeyedTable(pages.spark, table_path, self.SCHEMA, ["article_id"])

    def refresh(self, version: int | None = None) -> int:
        """Refresh to a page store version (default: latest) and return that version number.

        The first call scores all pages; later calls score only changed pages.
        """
        stored = self._table.version()
        target = self._pages.version() if version is None else version
        if stored is None:
            all_pages = ensure_scan_parallelism(self._pages.pages(target))
            self._table.write_snapshot(target, score_documents(all_pages, self._bundle))
        elif stored < target:
            changed_pages = repartition_by_keys(
                self._pages.touched(stored, target), "article_id"
            )
            scored = score(
                screen(changed_pages, self._bundle.tokenizer), self._bundle.model
            )
            self._table.commit(target, scored, removed=F.col("outcome") != "kept")
        return target

    def read(self, version: int | None = None) -> DataFrame:
        return self._table.read(version)

    def compare(self, before: int, after: int) -> DataFrame:
        """Return ``old_topic``, ``new_topic`` and ``change`` type per page in either version."""
        old, new = (
            self.read(version)
            .select("article_id", "edit_id", "dominant_topic")
            .toDF("article_id", f"{prefix}_edit", f"{prefix}_topic")
            for prefix, version in (("old", before), ("new", after))
        )
        change_type = (
            F.when(F.col("old_topic").isNull(), "added")
            .when(F.col("new_topic").isNull(), "removed")
            .when(F.col("old_edit").eqNullSafe(F.col("new_edit")), "untouched")
            .otherwise("rescored")
        )
        return old.join(new, "article_id", "full").select(
            "article_id", "old_topic", "new_topic", change_type.alias("change")
        )
