"""Ingest an archived CSV dump from rows of ``record_id``, ``file_name`` and ``raw_record``."""

from __future__ import annotations

from collections import defaultdict
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from topicloom.config import RunConfig
from topicloom.functions.csv_fields import field_count, is_single_record, parse_field
from topicloom.sources.csv_corpus import DUMP_SCHEMA, split_records
from topicloom.sources.files import SUCCESS_MARKER, Folder

LINEAGE_SCHEMA = (
    StructType().add("record_id", LongType()).add("file_name", StringType())
)
TABLE_SCHEMAS = {
    "corpus": StructType([*LINEAGE_SCHEMA, *DUMP_SCHEMA]),
    "quarantine": StructType([*LINEAGE_SCHEMA])
    .add("raw_record", "string")
    .add("status", "string"),
}


def validate_records(records: DataFrame, config: RunConfig) -> DataFrame:
    """Add the typed ``DUMP_SCHEMA`` fields and a ``status``: 'accepted' or the first failure."""
    raw = F.col("raw_record")
    typed = {
        field.name: parse_field(F.col(field.name), field.dataType)
        for field in DUMP_SCHEMA
    }
    status = (
        F.when(raw.isNull() | (raw == ""), "blank")
        .when(~is_single_record(raw), "bad_quoting")
        .when(F.col("n_fields") < len(DUMP_SCHEMA), "too_few_fields")
        .when(F.col("n_fields") > len(DUMP_SCHEMA), "too_many_fields")
        .when(F.col("id").isNull(), "bad_id")
        .when(F.col("text").isNull(), "no_text")
        .when(F.length("text") < config.min_text_length, "too_short")
        .when(F.length("text") > config.max_text_length, "too_long")
        .otherwise("accepted")
    )
    return (
        split_records(records, DUMP_SCHEMA.names)
        .withColumns({**typed, "n_fields": field_count(raw)})
        .withColumn("status", status)
    )


class DumpLoader:
    """Manages the ``corpus`` and ``quarantine`` tables in one folder, partitioned by source file.

    Each load is a single write to a versioned folder and becomes visible once it completes. Both
    tables expose only the latest load of each file, so reloading a file, including after a
    correction or an interrupted run, replaces all of its rows atomically. Superseded partitions
    can be left to a retention policy.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, folder)

    def load(self, records: DataFrame, config: RunConfig) -> None:
        """Validate the records of complete files and write each to the corpus or quarantine."""
        is_accepted = F.col("status") == "accepted"
        columns = {name: F.when(is_accepted, F.col(name)) for name in DUMP_SCHEMA.names}
        columns["raw_record"] = F.when(~is_accepted, F.col("raw_record"))
        columns["table"] = F.when(is_accepted, "corpus").otherwise("quarantine")
        # Partition by a hash, because not every file name is safe to use as a directory name.
        columns["file_key"] = F.md5("file_name")
        validated = (
            validate_records(records, config).withColumns(columns).drop("n_fields")
        )
        target = (
            self._folder
            / f"version={max(self._folder.versions(SUCCESS_MARKER), default=0) + 1}"
        )
        writer = validated.write.option("partitionOverwriteMode", "static")
        writer.parquet(target.path, mode="overwrite", partitionBy=["file_key", "table"])
        target.mark_finished()

    def read(self, table: str) -> DataFrame:
        """Read the 'corpus' or 'quarantine' table, using the latest load of each file."""
        latest_paths = {}
        for version in self._folder.versions(SUCCESS_MARKER):
            paths_by_file = defaultdict(list)
            for path in self._folder.glob(f"version={version}/file_key=*/table=*"):
                paths_by_file[path.split("/")[1]].append(f"{self._folder.path}/{path}")
            latest_paths |= paths_by_file
        paths = [
            path for path in chain(*latest_paths.values()) if path.endswith(f"={table}")
        ]
        return self._spark.read.schema(TABLE_SCHEMAS[table]).parquet(*paths)

    def report(self) -> DataFrame:
        """Return ``n_records`` and ``first_record_id`` per stored ``file_name`` and ``status``."""
        return (
            self.read("corpus")
            .withColumn("status", F.lit("accepted"))
            .unionByName(self.read("quarantine"), allowMissingColumns=True)
            .groupBy("file_name", "status")
            .agg(
                F.count("*").alias("n_records"),
                F.min("record_id").alias("first_record_id"),
            )
        )
