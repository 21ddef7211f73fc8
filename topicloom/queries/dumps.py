"""Read, profile, ingest and export CSV dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicloom.jobs.ingest import DumpLoader
from topicloom.queries.inputs import ARTICLE_KEY, EncyclopediaDataset
from topicloom.sources.csv_corpus import (
    DUMP_SCHEMA,
    read_csv_corpus,
    split_records,
    write_csv,
)
from topicloom.sources.csv_types import profile_types


def csv_corpus_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV dump as typed rows, preserving multi-line text and malformed records."""
    dump_path = EncyclopediaDataset(spark, folder).dump_files()
    return read_csv_corpus(spark, dump_path, DUMP_SCHEMA, check_quotes=False)


def csv_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each dump column's type from all records and count the values matching each type."""
    records = EncyclopediaDataset(spark, folder).texts("dump_records")
    return profile_types(
        split_records(records, DUMP_SCHEMA.names).select(*DUMP_SCHEMA.names)
    )


def csv_dump_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load valid dump records, quarantine the rest, and return counts by file and status."""
    dataset = EncyclopediaDataset(spark, folder, output=output)
    loader = DumpLoader(spark, dataset.output_path("ingest"))
    loader.load(dataset.table("dump_records"), dataset.config)
    return loader.report()


def csv_corpus_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the articles in the CSV input format of a topic run and read them back."""
    dataset = EncyclopediaDataset(spark, folder, output=output)
    articles = dataset.table("articles").select(
        ARTICLE_KEY, "title", "text", "lang", "category"
    )
    path = dataset.output_path("articles_csv")
    write_csv(articles, path)
    return read_csv_corpus(spark, path, articles.schema)
