"""Bucketed Parquet directories that can be joined on the bucket key without a shuffle."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.plans.layout import (
    ADAPTIVE_PARTITIONS_SETTING,
    SHUFFLE_PARTITIONS_SETTING,
    get_shuffle_partitions,
)
from topicloom.plans.storage import freeing_shuffles
from topicloom.sources.files import resolve_hadoop_path


@dataclass(frozen=True)
class BucketLayout:
    """A layout of at most ``count`` files, hash-bucketed and sorted by the ``key`` columns.

    Spark reads bucketing metadata only from the catalog, so the directory is temporarily
    registered as an external table. The caller is responsible for persisting the bucket count.
    """

    key: Sequence[str]
    count: int

    @classmethod
    def of(
        cls, spark: SparkSession, key: Sequence[str], num_buckets: int | None = None
    ) -> BucketLayout:
        """Create a layout, defaulting the bucket count to the number of shuffle partitions."""
        return cls(key, num_buckets or get_shuffle_partitions(spark))

    def bucket(self) -> Column:
        """Compute each row's bucket ID from its key columns."""
        return F.pmod(F.hash(*self.key), F.lit(self.count))

    @staticmethod
    def bucket_of_file() -> Column:
        """Extract the bucket ID from the file name of each row loaded by ``read``.

        Filtering on this column prunes the files of other buckets.
        """
        return F.regexp_extract("_metadata.file_name", r"_(\d+)\.", 1).cast("int")

    def write(self, df: DataFrame, path: str, already_grouped: bool = False) -> None:
        """Write or overwrite a directory. Input just grouped by the key may skip the shuffle."""
        spark = df.sparkSession
        num_partitions = spark.conf.get(
            ADAPTIVE_PARTITIONS_SETTING, None
        ) or spark.conf.get(SHUFFLE_PARTITIONS_SETTING)
        if not already_grouped or self.count % int(num_partitions):
            df = df.repartition(self.count, *self.key)
        writer = (
            df.write.bucketBy(self.count, *self.key).sortBy(*self.key).mode("overwrite")
        )
        with _temp_table_name(spark) as table_name, freeing_shuffles(spark):
            writer.saveAsTable(
                table_name,
                "parquet",
                path=_qualify_path(spark, path),
                compression="zstd",
            )

    def read(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        location = _qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        key_sql = ", ".join(f"`{column}`" for column in self.key)
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema}) USING parquet CLUSTERED BY ({key_sql}) "
                f"SORTED BY ({key_sql}) INTO {self.count} BUCKETS LOCATION '{location}'"
            )
            return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. External tables keep their files."""
    table_name = f"bucketed_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Return the full URI, since the catalog resolves relative paths against the warehouse."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()
