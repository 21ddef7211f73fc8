"""Keep the stored corpus up to date by merging the change feed into it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.operators.edits import is_delete, get_latest_edits
from topicloom.sources.keyed_table import KeyedTable

PAGE_SCHEMA = (
    "article_id long, updated_at timestamp, edit_id long, deleted boolean, text string"
)
SNAPSHOT_VERSION = 0


class PageStore:
    """A versioned table of each page's text and latest edit. Each merge commits a new version.

    A deleted page is retained as a tombstone with its deletion time, so a late-arriving older edit
    cannot restore it. The result is therefore independent of batch boundaries, duplicates and
    arrival order.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        self.spark = spark
        self._table = KeyedTable(spark, path, PAGE_SCHEMA, ["article_id"], buckets)

    def initialize(self, articles: DataFrame) -> PageStore:
        """Write a snapshot as the first version, unless the table already exists."""
        if self._table.version() is None:
            defaults = {"edit_id": F.lit(None).cast("long"), "deleted": F.lit(False)}
            self._table.write_snapshot(SNAPSHOT_VERSION, articles.withColumns(defaults))
        return self

    def version(self) -> int:
        """Return the latest committed version."""
        version = self._table.version()
        if version is None:
            raise RuntimeError("The page store has not been initialized")
        return version

    def merge(self, edits: DataFrame) -> None:
        """Upsert each page's latest edit in a batch, if it is newer than the stored row.

        Writes only the applied edits, and reads only keys and timestamps from the affected buckets.
        """
        stored = self._table.lookup(edits).select(
            "article_id", "updated_at", F.col("edit_id").alias("stored_edit_id")
        )
        # A snapshot row has a null edit_id, so an edit in the same second does not overwrite it.
        has_higher_edit_id = F.col("edit_id") > F.col("stored_edit_id")
        is_newer = (
            F.col("updated_at").isNull()
            | (F.col("edited_at") > F.col("updated_at"))
            | ((F.col("edited_at") == F.col("updated_at")) & has_higher_edit_id)
        )
        upserts = (
            get_latest_edits(edits).join(stored, "article_id", "left").filter(is_newer)
        )
        page_columns = {
            "updated_at": F.col("edited_at"),
            "deleted": is_delete(),
            "text": F.when(~is_delete(), F.col("text")),
        }
        self._table.commit(self.version() + 1, upserts.withColumns(page_columns))

    def pages(self, version: int | None = None) -> DataFrame:
        """Read ``article_id``, ``edit_id`` and ``text`` of live pages (default: latest version)."""
        return _drop_tombstones(self._table.read(version))

    def touched(self, after: int, until: int) -> DataFrame:
        """Return the pages changed in versions ``(after, until]``; deleted pages have null text."""
        return self._table.upserts(after, until).select("article_id", "edit_id", "text")

    def replaced(self, after: int, until: int) -> DataFrame:
        """Return the ``touched`` pages as of version ``after``, if they were live then."""
        return _drop_tombstones(
            self._table.lookup(self._table.changed_keys(after, until), after)
        )


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("deleted")).select("article_id", "edit_id", "text")
