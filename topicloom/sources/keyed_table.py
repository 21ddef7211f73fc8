"""Merge-on-read upserts and deletes on plain Parquet. Cost scales with change size, not table size.

A table is a snapshot plus versioned change sets, each a Parquet folder that is committed once its
``_SUCCESS`` file exists. Both use the same key bucketing, so lookups scan only the relevant buckets
and reads merge in the changes without shuffling the snapshot.
Committed folders are never rewritten or deleted, so readers and restarted jobs see complete
versions. Folders older than the latest snapshot can be cleaned up by a retention policy.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicloom.plans.bounds import broadcast_if_small
from topicloom.plans.buckets import BucketLayout
from topicloom.plans.storage import PAGE_ROWS
from topicloom.sources.files import SUCCESS_MARKER, Folder

BUCKET_COUNT = "buckets.json"
# Compact change sets into a new snapshot once they exceed this fraction of the current one's size.
COMPACTION_SHARE = 0.25
# Below this total size, compaction is only worthwhile if there are many change sets.
MIN_COMPACTION_BYTES = 32 << 20


class KeyedTable:
    """A versioned table with one row per key. Key columns must not be null.

    Args:
        schema: The table schema, as a DDL string or a StructType.
        buckets: Bucket count, fixed on first use. Defaults to the session's shuffle partitions.
        compact_every: Number of pending change sets that triggers compaction regardless of size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: Sequence[str],
        buckets: int | None = None,
        compact_every: int = 100,
    ) -> None:
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self._buckets = buckets
        self._compact_every = compact_every
        self._folder = Folder(spark, path)
        self._snapshots = self._folder / "snapshots"
        self._changes = self._folder / "changes"

    def version(self) -> int | None:
        """Return the latest committed version, or None if the table has never been written."""
        committed = self._snapshots.versions(SUCCESS_MARKER) + self._changes.versions(
            SUCCESS_MARKER
        )
        return max(committed, default=None)

    def write_snapshot(self, version: int, df: DataFrame) -> None:
        """Write a full snapshot for a version, overwriting any output of an interrupted attempt."""
        folder = self._snapshots / f"version={version}"
        self._layout.write(df.select(*self.schema.names), folder.path)
        folder.mark_finished()

    def commit(
        self, version: int, df: DataFrame, removed: Column | bool = False
    ) -> bool:
        """Commit a change set, unless the table already has this version or a later one.

        ``df`` must have one row per key. Rows are upserted, or deleted where ``removed`` is true.

        Returns:
            Whether the change set was written.
        """
        latest_version = self.version()
        if latest_version is not None and version <= latest_version:
            return False
        folder = self._changes / f"version={version}"
        metadata_cols = {
            "_removed": F.lit(removed).eqNullSafe(True),
            "_bucket": self._layout.bucket(),
        }
        changes = df.withColumns(metadata_cols).select(
            *self.schema.names, *metadata_cols
        )
        writer = changes.sortWithinPartitions("_bucket").write.mode("overwrite")
        writer.option("parquet.page.row.count.limit", PAGE_ROWS).parquet(folder.path)
        folder.mark_finished()
        if self._needs_compaction(version):
            self.write_snapshot(version, self.read(version))
        return True

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of a version, defaulting to the latest."""
        return self._overlay(version, None)

    def lookup(self, keys: DataFrame, version: int | None = None) -> DataFrame:
        """Return the rows for the given keys, scanning only their buckets."""
        bucket_counts = dict(keys.groupBy(self._layout.bucket()).count().collect())
        lookup_keys = broadcast_if_small(
            keys.select(*self.key).distinct(), sum(bucket_counts.values())
        )
        return self._overlay(version, list(bucket_counts)).join(
            lookup_keys, self.key, "left_semi"
        )

    def changed_keys(self, after: int, until: int) -> DataFrame:
        """Return keys upserted or deleted in versions ``(after, until]``, including duplicates."""
        return self._changes_between(after, until).select(*self.key)

    def upserts(self, after: int, until: int) -> DataFrame:
        """Return the latest row per key in versions ``(after, until]``, excluding deleted keys."""
        return self._latest_upserts(self._changes_between(after, until))

    @cached_property
    def _layout(self) -> BucketLayout:
        saved_count = self._folder.read_json(BUCKET_COUNT)
        layout = BucketLayout.of(self.spark, self.key, saved_count or self._buckets)
        if saved_count is None:
            self._folder.write_json(BUCKET_COUNT, layout.count)
        return layout

    def _overlay(self, version: int | None, buckets: list[int] | None) -> DataFrame:
        """Merge a version's snapshot and change sets, optionally pruned to the given buckets."""

        def in_selected_buckets(bucket: Column) -> Column:
            return F.lit(True) if buckets is None else bucket.isin(buckets)

        snapshot, pending_versions = self._parts(version)
        changes = self._scan_changes(pending_versions).filter(
            in_selected_buckets(F.col("_bucket"))
        )
        if snapshot is None:
            return self._latest_upserts(changes)
        snapshot_df = self._layout.read(
            self.spark, snapshot.path, self.schema.toNullable().toDDL()
        )
        snapshot_df = snapshot_df.filter(
            in_selected_buckets(BucketLayout.bucket_of_file())
        )
        if not pending_versions:
            return snapshot_df
        unchanged = snapshot_df.join(
            broadcast_if_small(changes.select(*self.key)), self.key, "left_anti"
        )
        return unchanged.select(*self.schema.names).unionByName(
            self._latest_upserts(changes)
        )

    def _needs_compaction(self, version: int) -> bool:
        snapshot, pending_versions = self._parts(version)
        pending_bytes = sum(
            (self._changes / f"version={v}").size() for v in pending_versions
        )
        threshold = max(
            MIN_COMPACTION_BYTES, COMPACTION_SHARE * snapshot.size() if snapshot else 0
        )
        return pending_bytes > threshold or len(pending_versions) >= self._compact_every

    def _changes_between(self, after: int, until: int) -> DataFrame:
        return self._scan_changes(
            [v for v in self._changes.versions(SUCCESS_MARKER) if after < v <= until]
        )

    def _latest_upserts(self, changes: DataFrame) -> DataFrame:
        values = F.struct(
            "_removed", *(name for name in self.schema.names if name not in self.key)
        )
        return (
            changes.groupBy(*self.key)
            .agg(F.max_by(values, "version").alias("latest"))
            .select(*self.key, "latest.*")
            .filter(~F.col("_removed"))
            .select(*self.schema.names)
        )

    def _parts(self, version: int | None) -> tuple[Folder | None, list[int]]:
        """Return a version's base snapshot, if any, and the change set versions to apply to it."""
        snapshot_versions, change_versions = (
            [
                v
                for v in folder.versions(SUCCESS_MARKER)
                if version is None or v <= version
            ]
            for folder in (self._snapshots, self._changes)
        )
        if not snapshot_versions:
            return None, change_versions
        latest = snapshot_versions[-1]
        return self._snapshots / f"version={latest}", [
            v for v in change_versions if v > latest
        ]

    def _scan_changes(self, versions: list[int]) -> DataFrame:
        metadata_schema = StructType.fromDDL(
            "_removed boolean, _bucket int, version long"
        )
        schema = StructType([*self.schema, *metadata_schema])
        paths = [(self._changes / f"version={version}").path for version in versions]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self._changes.path)
            .parquet(*paths)
        )
