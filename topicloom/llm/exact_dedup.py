"""Incremental exact deduplication of new batches against immutable snapshots of earlier batches.

Each batch is first deduplicated internally, using partial aggregation to handle hot keys. Its
distinct texts are committed as a snapshot, bucketed by digest, with a static binary fuse filter per
bucket. The batch's digests are then probed against the filters of earlier snapshots. Only filter
hits are joined to the candidate snapshot's buckets, where a byte comparison confirms the match.

Each text is shuffled once, at ingestion. All snapshots share the same bucketing, so stored texts
are never reshuffled and no filter is broadcast.
"""

from __future__ import annotations

import uuid
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from topicloom.llm.batches import byte_view
from topicloom.llm.fuse_filter import FuseFilter
from topicloom.llm.rows import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    encode_null_id,
    keyed_texts,
    decode_null_id,
)
from topicloom.plans.buckets import BucketLayout
from topicloom.plans.layout import prepare_for_skew_join
from topicloom.plans.storage import ScratchSpace, store
from topicloom.sources.files import Folder

# Skip single spaces, which need no replacement and would account for most regex matches.
UNNORMALIZED_WHITESPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
COMMIT_MARKER = "snapshot.json"
TEXTS_SCHEMA = (
    f"digest binary, text string, first struct<{ROW_KEY_SCHEMA}>, copies long"
)
FILTERS_SCHEMA = (
    "snapshot long, bucket long, seed long, segment_length long, `table` binary"
)
KNOWN_SCHEMA = f"digest binary, keeper struct<{ROW_KEY_SCHEMA}>"
ROWS_SCHEMA = f"{ROW_KEY_SCHEMA}, digest binary"


class SnapshotIndex:
    """A persistent index of all ingested texts, stored as a folder with one snapshot per batch.

    A snapshot is visible only once its commit marker is written, so a failed batch is safe to
    retry. Only one process may add batches at a time.

    Args:
        buckets: Number of buckets per snapshot. Defaults to the session's shuffle partition count
            and cannot change after the first snapshot.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int | None = None
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, folder)
        commits = [
            self._snapshot(version).read_json(COMMIT_MARKER)
            for version in self._folder.versions(COMMIT_MARKER)
        ]
        self._seals = [commit for commit in commits if commit]
        num_buckets = self._seals[0]["buckets"] if self._seals else buckets
        self._layout = BucketLayout.of(spark, ["digest"], num_buckets)

    def add(
        self,
        name: str,
        batch: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Deduplicate a batch and add it to the index. Reusing a name returns its original result.

        Among duplicates, the row with the smallest id in the earliest batch is kept.
        The output schema matches ``deduplicate``, without ``group_size``.
        """
        if name not in self.names():
            self._seal(name, keyed_texts(batch, id_column, text_column))
        version = self.names().index(name)
        canonical_keys = (
            self._texts(version)
            .join(self._table(version, "known", KNOWN_SCHEMA), "digest", "left")
            .select("digest", F.coalesce("keeper", "first").alias("keeper"))
        )
        rows = self._table(version, "rows", ROWS_SCHEMA).join(
            prepare_for_skew_join(canonical_keys), "digest"
        )
        return rows.select(
            decode_null_id().alias(id_column),
            decode_null_id("keeper.id").alias("keep_id"),
            (F.struct(*ROW_KEY) == F.col("keeper")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
            "text_hash",
        )

    def names(self) -> list[str]:
        """Return the batch names in commit order."""
        return [commit["name"] for commit in self._seals]

    def screen(self, digests: DataFrame) -> DataFrame:
        """Probe the snapshot filters and return candidate (``digest``, ``snapshot``) pairs."""
        paths = [self._path(version, "filters") for version in range(len(self._seals))]
        filters = (
            self._spark.read.schema(FILTERS_SCHEMA).parquet(*paths).groupBy("bucket")
        )
        grouped_digests = self._by_bucket(digests)
        return grouped_digests.cogroup(filters).applyInArrow(
            _probe_filters, "digest binary, snapshot long"
        )

    def _seal(self, name: str, rows: DataFrame) -> None:
        version = len(self._seals)
        attempt_id = uuid.uuid4().hex
        path = (self._snapshot(version) / attempt_id).path
        rows = rows.withColumn("text", normalize_whitespace(F.col("text")))
        rows = rows.withColumn("digest", F.unhex(F.sha2("text", 256)))
        store(rows.drop("text"), f"{path}/rows")
        self._layout.write(_distinct_texts(rows), f"{path}/texts", already_grouped=True)
        texts = self._layout.read(self._spark, f"{path}/texts", TEXTS_SCHEMA)

        def build_filter(bucket: pa.Table) -> pa.Table:
            filter_key = {"snapshot": version, "bucket": bucket["bucket"][0].as_py()}
            return pa.Table.from_pylist(
                [filter_key | FuseFilter.build(_digest_keys(bucket))._asdict()]
            )

        store(
            self._by_bucket(texts).applyInArrow(build_filter, FILTERS_SCHEMA),
            f"{path}/filters",
        )
        with ScratchSpace(self._spark) as scratch:
            store(self._known(texts, scratch), f"{path}/known")
        commit = {"name": name, "attempt": attempt_id, "buckets": self._layout.count}
        self._snapshot(version).write_json(COMMIT_MARKER, commit)
        self._seals.append(commit)

    def _known(self, texts: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Find exact matches in committed snapshots and return the earliest row key per digest."""
        matches = [texts.select("digest", F.lit(0).alias("snapshot"), "first").limit(0)]
        if self._seals:
            filter_hits = scratch.store(self.screen(texts))
            for (version,) in filter_hits.select("snapshot").distinct().collect():
                candidates = filter_hits.filter(F.col("snapshot") == version).hint(
                    "shuffle_hash"
                )
                incoming = texts.select("digest", F.col("text").alias("arrived"))
                joined = self._texts(version).join(
                    incoming.join(candidates, "digest"), "digest"
                )
                # A plain equality would add the text to the join key and defeat the bucketing.
                same_bytes = F.col("text").between(F.col("arrived"), F.col("arrived"))
                matches.append(
                    joined.filter(same_bytes).select("digest", "snapshot", "first")
                )
        canonical_key = F.min_by("first", "snapshot").alias("keeper")
        return reduce(DataFrame.union, matches).groupBy("digest").agg(canonical_key)

    def _by_bucket(self, df: DataFrame) -> GroupedData:
        bucket = self._layout.bucket().cast("long").alias("bucket")
        return df.select("digest", bucket).groupBy("bucket")

    def _snapshot(self, version: int) -> Folder:
        return self._folder / f"version={version}"

    def _path(self, version: int, table: str) -> str:
        return (self._snapshot(version) / self._seals[version]["attempt"] / table).path

    def _texts(self, version: int) -> DataFrame:
        return self._layout.read(
            self._spark, self._path(version, "texts"), TEXTS_SCHEMA
        )

    def _table(self, version: int, table: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(self._path(version, table))


def deduplicate(
    documents: DataFrame,
    batches: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find exact duplicates in a table by adding it to a new index in ascending id ranges.

    Texts are compared byte for byte after collapsing each run of ASCII whitespace to one space,
    without trimming or truncation. Null texts are treated as empty. The smallest id is kept, with
    nulls ordered last. Identical rows are all counted and get the same result;
    ``rows.filter_kept_documents`` keeps one of them. Other columns are ignored.

    Returns:
        One row per input row: its id, the ``keep_id`` of its duplicate group, ``group_size``,
        ``kept``, the ``text_sha256`` of the normalized text and the ``text_hash`` of the raw text.
    """
    spark = documents.sparkSession
    key = encode_null_id(id_column)
    quantiles = [i / batches for i in range(1, batches + 1)]
    split_points = sorted(
        set(documents.agg(F.percentile_approx(key, quantiles)).first()[0] or [])
    )[:-1]
    with ScratchSpace(spark) as scratch:
        index = SnapshotIndex(spark, scratch.path())
        batch_results = []
        for lower, upper in pairwise([None, *split_points, None]):
            batch = documents.filter(_in_range(F.col(id_column), lower, upper))
            batch_results.append(
                index.add(f"after {lower}", batch, id_column, text_column)
            )
        results = store(reduce(DataFrame.union, batch_results))
    group_sizes = results.groupBy("text_sha256").agg(F.count("*").alias("group_size"))
    return results.join(prepare_for_skew_join(group_sizes), "text_sha256").select(
        id_column, "keep_id", "group_size", "kept", "text_sha256", "text_hash"
    )


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space."""
    return F.regexp_replace(text, UNNORMALIZED_WHITESPACE, " ")


def _in_range(key: Column, lower: int | None, upper: int | None) -> Column:
    """Build a (lower, upper] predicate that can be pushed down. Null ids go in the last range."""
    above_lower = F.lit(True) if lower is None else key > lower
    return above_lower | key.isNull() if upper is None else above_lower & (key <= upper)


def _distinct_texts(rows: DataFrame) -> DataFrame:
    """Deduplicate a batch by digest, failing on a hash collision between different texts."""
    groups = rows.groupBy("digest").agg(
        F.collect_set("text").alias("texts"),
        F.min(F.struct(*ROW_KEY)).alias("first"),
        F.count("*").alias("copies"),
    )
    collision_error = F.raise_error(
        F.lit("Different texts have the same SHA-256 digest")
    )
    text = F.when(F.size("texts") == 1, F.col("texts")[0]).otherwise(collision_error)
    return groups.select("digest", text.alias("text"), "first", "copies")


def _probe_filters(digests: pa.Table, filters: pa.Table) -> pa.Table:
    keys = _digest_keys(digests)
    hit_mask = np.zeros((len(filters), len(keys)), dtype=bool)
    for hits, fields in zip(hit_mask, filters.select(FuseFilter._fields).to_pylist()):
        hits[:] = FuseFilter(**fields).may_contain(keys)
    filter_indices, digest_indices = np.nonzero(hit_mask)
    return pa.table(
        {
            "digest": digests["digest"].take(digest_indices),
            "snapshot": filters["snapshot"].take(filter_indices),
        }
    )


def _digest_keys(rows: pa.Table) -> np.ndarray:
    """Return the first 8 bytes of each 32-byte digest as a uint64 key."""
    data, _ = byte_view(rows["digest"].combine_chunks())
    return data.view("<u8")[::4]
