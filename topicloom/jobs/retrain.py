"""Retrain the serving model when the edit feed drifts from its vocabulary."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.dates import SECONDS_PER_DAY
from topicloom.jobs.pages import PageStore
from topicloom.jobs.refresh import StoredAssignments
from topicloom.model import TopicModel
from topicloom.operators.corpus import select_corpus
from topicloom.operators.edits import get_latest_edits, filter_valid_edits
from topicloom.operators.features import PreparedCorpus
from topicloom.operators.topic_matching import align_topic_ids, compute_topic_similarity
from topicloom.operators.topics import build_term_lists, top_terms
from topicloom.operators.training import train
from topicloom.operators.vocabulary import compute_term_statistics
from topicloom.plans.bounds import broadcast_if_small
from topicloom.plans.layout import ensure_scan_parallelism
from topicloom.plans.storage import materialize
from topicloom.sources.model_store import ModelBundle, ModelHistory

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DriftPolicy:
    """Thresholds for retraining a stale model and promoting its replacement.

    Attributes:
        window_days: Lookback window for measuring drift, ending at the latest received edit.
        max_drift: The model is stale if ``vocabulary_drift`` exceeds this threshold.
        min_improvement: Minimum relative drift reduction required to promote a retrained model.
    """

    window_days: int = 28
    max_drift: float = 0.01
    min_improvement: float = 0.25


@dataclass(frozen=True)
class DriftOutcome:
    """The result of a drift check. ``action`` is 'fresh', 'rejected' or 'promoted'."""

    action: str
    drift: float
    retrained_drift: float | None
    previous: ModelBundle
    serving: ModelBundle


class ModelService:
    """Manages a page store's serving model, version history and per-version topic assignments."""

    def __init__(self, pages: PageStore, base_path: str) -> None:
        self.history = ModelHistory(pages.spark, f"{base_path}/models")
        self._pages = pages
        self._folder = base_path

    def initialize(self, bundle: ModelBundle) -> ModelService:
        """Publish the initial model if no version exists yet."""
        if self.history.latest_version() is None:
            self.history.publish(bundle)
        return self

    def check(self, edits: DataFrame, policy: DriftPolicy) -> DriftOutcome:
        """Measure drift on recent edits, and retrain on the current pages if the model is stale."""
        serving = self.history.latest()
        term_stats = materialize(
            _recent_term_statistics(edits, serving, policy.window_days)
        )
        min_df = serving.tokenizer.config.min_df
        drift = vocabulary_drift(term_stats, serving.model, min_df)
        logger.info("Drift of the model in service: %.1f%%", 100 * drift)
        if drift <= policy.max_drift:
            return DriftOutcome("fresh", drift, None, serving, serving)

        candidate = self._retrain(serving)
        retrained_drift = vocabulary_drift(term_stats, candidate, min_df)
        if retrained_drift > (1 - policy.min_improvement) * drift:
            return DriftOutcome("rejected", drift, retrained_drift, serving, serving)
        notes = {"pages_version": self._pages.version(), "drift": retrained_drift}
        promoted = self.history.publish(replace(serving, model=candidate, notes=notes))
        return DriftOutcome("promoted", drift, retrained_drift, serving, promoted)

    def assignments(self) -> DataFrame:
        """Refresh and return the serving model's topic assignments for the current pages.

        Each model version has its own table, so a promotion rescores every page, even after a
        crash. Otherwise, only edited pages are scored.
        """
        path = f"{self._folder}/assignments"
        store = StoredAssignments(self._pages, self.history.latest(), path)
        return store.read(store.refresh())

    def report(self, outcome: DriftOutcome) -> DataFrame:
        """Return each topic's page count, top terms and similarity to its previous version."""
        spark = self._pages.spark
        top_n = outcome.serving.tokenizer.config.terms_per_topic
        terms = outcome.serving.model.to_frame(spark)
        similarities = compute_topic_similarity(
            terms, outcome.previous.model.to_frame(spark)
        )
        counts = (
            self.assignments()
            .groupBy(F.col("dominant_topic").alias("topic_id"))
            .count()
        )
        return (
            build_term_lists(top_terms(terms, top_n))
            .join(similarities.filter("topic_id = other_topic_id"), "topic_id", "left")
            .join(counts, "topic_id", "left")
            .select(
                "topic_id",
                F.lit(outcome.action).alias("action"),
                F.lit(self.history.latest_version()).alias("model_version"),
                F.lit(outcome.drift).alias("drift"),
                F.lit(outcome.retrained_drift).cast("double").alias("retrained_drift"),
                F.coalesce("similarity", F.lit(0.0)).alias("similarity_to_previous"),
                F.coalesce("count", F.lit(0)).alias("n_articles"),
                F.array_join("terms", " ").alias("terms"),
            )
        )

    def _retrain(self, serving: ModelBundle) -> TopicModel:
        config = serving.tokenizer.config
        tokens = select_corpus(
            ensure_scan_parallelism(self._pages.pages()), serving.tokenizer
        )
        model = train(
            PreparedCorpus.fit(tokens, config, "article_id"), config, base=serving.model
        )
        return align_topic_ids(self._pages.spark, model, serving.model)


def vocabulary_drift(term_stats: DataFrame, model: TopicModel, min_df: int) -> float:
    """Return the fraction of tokens that are out of vocabulary and in ``min_df`` or more documents.

    Rarer terms, such as most names, never enter a vocabulary, so they do not indicate staleness.
    """
    terms = term_stats.sparkSession.createDataFrame(
        pa.table({"known": model.vocabulary.terms})
    )
    vocabulary = broadcast_if_small(terms, len(model.vocabulary))
    oov_tf = F.when(F.col("known").isNull() & (F.col("df") >= min_df), F.col("tf"))
    joined = term_stats.join(vocabulary, F.col("term") == F.col("known"), "left")
    return joined.agg(F.try_divide(F.sum(oov_tf), F.sum("tf"))).first()[0] or 0.0


def _recent_term_statistics(
    edits: DataFrame, bundle: ModelBundle, window_days: int
) -> DataFrame:
    """Compute term statistics for recently edited pages, using only each page's latest edit."""
    latest_seconds = edits.agg(F.max(F.unix_seconds("received_at"))).first()[0] or 0
    window_start = F.timestamp_seconds(
        F.lit(latest_seconds - window_days * SECONDS_PER_DAY)
    )
    recent_edits = get_latest_edits(edits.filter(F.col("received_at") > window_start))
    return compute_term_statistics(filter_valid_edits(recent_edits, bundle.tokenizer))
