"""Exactly-once sinks. Each stores its table and its checkpoint under one folder.

By default a sink processes the available input and stops. Restarting it on the same folder,
after a clean stop or a crash, resumes without losing or duplicating rows. Pass a trigger
``interval`` such as "1 minute" to keep it running instead.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from topicloom.plans.layout import SHUFFLE_PARTITIONS_SETTING, get_shuffle_partitions
from topicloom.sources.keyed_table import KeyedTable

# Edit ids and running counts never expire, so store state on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class Sink(ABC):
    """Base class for sinks that write a stream to a folder."""

    def __init__(self, stream: DataFrame, folder: str) -> None:
        self.spark: SparkSession = stream.sparkSession
        self.stream = stream
        self.folder = folder

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return the stream writer, with no trigger or checkpoint location set."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, using ``STATE_SETTINGS`` as defaults for unset session configs."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer().option("checkpointLocation", f"{self.folder}/checkpoint")
        conf = self.spark.conf
        defaults = {
            **STATE_SETTINGS,
            SHUFFLE_PARTITIONS_SETTING: get_shuffle_partitions(self.spark),
        }
        unset_keys = [key for key in defaults if conf.get(key, None) is None]
        # The query copies the session config on start, so the defaults can be unset right after.
        for key in unset_keys:
            conf.set(key, defaults[key])
        try:
            return writer.trigger(**trigger).start()
        finally:
            for key in unset_keys:
                conf.unset(key)

    def catch_up(self) -> Self:
        """Process all input that is available now, and raise if the query fails."""
        self.start().awaitTermination()
        return self


class AppendSink(Sink):
    """Appends a stream's rows to a Parquet table, whose metadata log hides uncommitted batches."""

    def writer(self) -> DataStreamWriter:
        return self.stream.writeStream.format("parquet").option(
            "path", f"{self.folder}/table"
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.stream.schema).parquet(
            f"{self.folder}/table"
        )


class UpsertSink(Sink):
    """Upserts a streaming aggregate into a table. Each batch writes only the keys it changed."""

    def __init__(self, stream: DataFrame, folder: str, key: Sequence[str]) -> None:
        super().__init__(stream, folder)
        self._table = KeyedTable(self.spark, f"{folder}/table", stream.schema, key)

    def writer(self) -> DataStreamWriter:
        return self.stream.writeStream.outputMode("update").foreachBatch(self._commit)

    def read(self) -> DataFrame:
        return self._table.read()

    def _commit(self, batch: DataFrame, batch_id: int) -> None:
        if not self._table.commit(batch_id, batch):
            consume_batch(batch)


def consume_batch(batch: DataFrame) -> None:
    """Run a replayed, already committed batch with a no-op write so the state store advances."""
    batch.write.format("noop").mode("append").save()
