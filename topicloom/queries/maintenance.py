"""Incrementally update the stored corpus, statistics, scores and model from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicloom.jobs.daily_update import apply_daily_updates
from topicloom.jobs.pages import SNAPSHOT_VERSION, PageStore
from topicloom.jobs.refresh import StoredAssignments, StoredTermStatistics
from topicloom.jobs.retrain import DriftPolicy, ModelService
from topicloom.operators.edits import split_by_arrival
from topicloom.operators.topics import explode_topic_masses
from topicloom.queries.inputs import EncyclopediaDataset
from topicloom.sources.model_store import ModelHistory, save_model


def edits_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store the articles, upsert the change feed in batches, and return the non-deleted pages."""
    dataset = EncyclopediaDataset(spark, folder, output=output)
    page_store = _store_articles(dataset)
    for batch in split_by_arrival(dataset.table("article_edits"), parts=2):
        page_store.merge(batch)
    return page_store.pages()


def term_stats_incremental(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update stored term statistics from edited pages only, and compare before and after."""
    dataset = EncyclopediaDataset(spark, folder, output=output)
    page_store = _store_articles(dataset)
    statistics = StoredTermStatistics(
        page_store, dataset.tokenizer, dataset.output_path("terms")
    )
    statistics.refresh(SNAPSHOT_VERSION)
    page_store.merge(dataset.table("article_edits"))
    return statistics.compare(SNAPSHOT_VERSION, statistics.refresh())


def topic_scores_refresh(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rescore edited pages only, and compare the stored topic assignments before and after."""
    dataset = EncyclopediaDataset(spark, folder, output=output)
    page_store = _store_articles(dataset)
    assignments = StoredAssignments(
        page_store, dataset.current, dataset.output_path("assignments")
    )
    assignments.refresh(SNAPSHOT_VERSION)
    page_store.merge(dataset.table("article_edits"))
    return assignments.compare(SNAPSHOT_VERSION, assignments.refresh())


def model_daily_update(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the current model's term masses after one online learning step per day of edits."""
    dataset = EncyclopediaDataset(spark, folder, output=output)
    history = ModelHistory(spark, dataset.output_path("models"))
    edits = dataset.texts("article_edits")
    updated_bundle = apply_daily_updates(
        edits, dataset.current, dataset.corpus_size(), history
    )
    save_model(spark, updated_bundle, dataset.output_path("model"))
    return explode_topic_masses(updated_bundle.model.to_frame(spark)).select(
        "topic_id", "term", "mass"
    )


def drift_triggered_retrain(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Retrain, promote and rescore if the feed has drifted. Return the active model's topics."""
    dataset = EncyclopediaDataset(spark, folder, output=output)
    page_store = _store_articles(dataset)
    page_store.merge(dataset.table("article_edits"))
    service = ModelService(page_store, dataset.output_path("service")).initialize(
        dataset.current
    )
    return service.report(service.check(dataset.table("article_edits"), DriftPolicy()))


def _store_articles(dataset: EncyclopediaDataset) -> PageStore:
    page_store = PageStore(dataset.spark, dataset.output_path("pages"))
    return page_store.initialize(dataset.texts())
