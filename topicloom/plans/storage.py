"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from topicloom.sources.files import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
WAREHOUSE_SETTING = "spark.sql.warehouse.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Filters on a sorted column skip whole Parquet pages, so smaller pages improve data skipping.
PAGE_ROWS = 1_000


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    Only a local session may go without any checkpoint folder; it then works in its warehouse.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if configured is None and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(
            configured or f"{spark.conf.get(WAREHOUSE_SETTING)}/scratch"
        )
    return (configured or sc.getCheckpointDir()).rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a small DataFrame as a reliable checkpoint for reuse by multiple consumers."""
    get_checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def store(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a large DataFrame as compressed Parquet, allowing column pruning on read.

    ``path`` must not exist yet. It defaults to a new path under the checkpoint directory.
    """
    spark = frame.sparkSession
    path = path or new_temp_path(spark, "table")
    with freeing_shuffles(spark):
        frame.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as a write ends, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


class ScratchSpace:
    """A temporary directory for intermediate tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._own_folder = new_temp_path(spark, "temporary")

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        fs, path = resolve_hadoop_path(self._spark, self._own_folder)
        fs.delete(path, True)

    def path(self) -> str:
        """Return a unique path under the temporary directory."""
        return f"{self._own_folder}/{uuid.uuid4().hex}"

    def store(self, frame: DataFrame) -> DataFrame:
        return store(frame, self.path())


@contextmanager
def temporary_table(frame: DataFrame) -> Iterator[DataFrame]:
    """Stage pre-sorted rows as Parquet with small pages for data skipping, and delete on exit."""
    spark = frame.sparkSession
    with ScratchSpace(spark) as scratch:
        path = scratch.path()
        frame.write.option("parquet.page.row.count.limit", PAGE_ROWS).parquet(path)
        yield spark.read.schema(frame.schema).parquet(path)
