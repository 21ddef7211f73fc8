"""End-to-end pipeline from raw documents to a saved model, topic files, metrics and chart tables.

All outputs are written under one directory::

    stages/tokens, vocabulary, features, topics, assignments    Parquet, in this order
    model/                                                      see sources.model_store
    vocabulary.json, topics.json, metrics.json, topics_csv/     one file each
    charts/bars, cloud, dominance, heatmap                      Parquet
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicloom.functions.text import Tokenizer
from topicloom.jobs.reports import write_chart_tables
from topicloom.jobs.stages import Stage, ensure_stage
from topicloom.model import TopicModel, Vocabulary
from topicloom.operators.corpus import funnel_counts, number_duplicates, screen
from topicloom.operators.features import collect_vocabulary, encode, summarize_features
from topicloom.operators.inference import (
    fit_score_aggregates,
    infer_fit,
    with_dominant_topic,
)
from topicloom.operators.topics import nest_topics, top_terms
from topicloom.operators.training import TrainingTask, train_tasks
from topicloom.operators.vocabulary import fit_vocabulary
from topicloom.plans.actions import run_concurrently
from topicloom.plans.layout import ensure_scan_parallelism
from topicloom.sources.csv_corpus import read_csv_corpus
from topicloom.sources.exports import export_topics_csv
from topicloom.sources.files import Folder
from topicloom.sources.model_store import ModelBundle, load_model, save_model

STAGE_NAMES = ("tokens", "vocabulary", "features", "topics", "assignments")
CSV_KEY, CSV_CONTENT = "record_key", "record_hash"


@dataclass(frozen=True)
class RunInput:
    """Source metadata for a run's documents.

    Attributes:
        path: Input path, recorded with the results.
        version: Input version, which changes whenever the content changes.
        content_column: Content hash column, for inputs whose keys depend on partitioning.
    """

    path: str | None = None
    version: str | None = None
    content_column: str | None = None


class TopicRun:
    """A single pipeline run attempt. Accessing a stage materializes it and its upstream stages.

    Args:
        documents: Rows with ``text`` and the unique column ``key``. Other columns are preserved
            in the stored tokens and features.
        tokenizer: Provides the stop words and the run config.
        resume: Reuse stages completed with the same input version, config and stop words. If false,
            or if the input has no version, existing outputs are overwritten.
    """

    def __init__(
        self,
        documents: DataFrame,
        key: str,
        tokenizer: Tokenizer,
        output: str,
        run_input: RunInput = RunInput(),
        resume: bool = False,
    ) -> None:
        self.spark = documents.sparkSession
        self.output = Folder(self.spark, output)
        self.config = tokenizer.config
        self._documents = documents
        self._key = key
        self._tokenizer = tokenizer
        self._origin = run_input
        self._started = time.monotonic()
        self._resume = resume
        self._trained: ModelBundle | None = None

    @classmethod
    def from_csv(
        cls,
        source: Folder,
        tokenizer: Tokenizer,
        output: str,
        schema: StructType | None = None,
        multi_line: bool = True,
        resume: bool = False,
        check_quotes: bool = True,
    ) -> TopicRun:
        """Create a run with one document per CSV record, even if ids are duplicated or missing.

        Mini-batches are sampled by content hash, so the model does not depend on file layout or
        partitioning. With ``resume``, stages from a previous attempt are reused as long as the
        source files are unchanged.
        """
        records = read_csv_corpus(
            source.spark, source.path, schema, multi_line, check_quotes
        )
        hashed = records.select("*", F.xxhash64("*").alias(CSV_CONTENT))
        documents = ensure_scan_parallelism(
            hashed.withColumn(CSV_KEY, F.monotonically_increasing_id())
        )
        run_input = RunInput(
            source.path, f"{source.signature()}|{multi_line}", CSV_CONTENT
        )
        return cls(documents, CSV_KEY, tokenizer, output, run_input, resume)

    def complete(self) -> dict[str, Any]:
        """Run all stages, write all outputs and return the metrics."""
        topics = self.topics.rows
        assignments = self.assignments.rows
        charts_path = (self.output / "charts").path
        metrics, _ = run_concurrently(
            self.spark,
            self.export,
            lambda: write_chart_tables(topics, assignments, self._key, charts_path),
        )
        return metrics

    def export(self) -> dict[str, Any]:
        """Write the vocabulary, both topic files and the metrics file, and return the metrics."""
        assignments = self.assignments.rows
        scores, nested_topics, _ = run_concurrently(
            self.spark,
            assignments.agg(
                *fit_score_aggregates(F.struct("mixture", "bound", "mass"), self.model)
            ).first,
            nest_topics(self.topics.rows).first,
            lambda: export_topics_csv(
                self.topics.rows, (self.output / "topics_csv").path
            ),
        )
        paths = {"input_path": self._origin.path, "output_dir": self.output.path}
        metrics = {
            "num_docs": self.num_docs,
            "vocab_size": len(self.model.vocabulary),
            "stopwords_count": len(self._tokenizer.stop_words),
            "num_topics": self.config.num_topics,
            "max_iterations": self.config.max_iterations,
            "training_time": self.topics.facts["training_time"],
            "total_time": time.monotonic() - self._started,
            "feature_mass": scores.feature_mass,
            "log_likelihood": scores.log_likelihood,
            "log_perplexity": scores.log_perplexity,
            "row_counts": self.tokens.facts,
            "config": self.config.to_dict() | paths,
        }
        metadata = {"timestamp": datetime.now(timezone.utc).isoformat(), **metrics}
        self.output.write_json(
            "vocabulary.json", self.model.vocabulary.terms.to_pylist()
        )
        self.output.write_json(
            "topics.json", {"metadata": metadata, **nested_topics.asDict(True)}
        )
        self.output.write_json("metrics.json", metrics)
        return metrics

    @cached_property
    def tokens(self) -> Stage:
        """The tokenized corpus. ``facts`` holds row counts after loading and after each filter."""
        counts = Observation()

        def build() -> DataFrame:
            screened = screen(self._documents, self._tokenizer).observe(
                counts, *funnel_counts()
            )
            return screened.filter(F.col("outcome") == "kept").drop("outcome")

        folder = self.stage_folder("tokens")
        return ensure_stage(
            folder, self._fingerprint(), build, lambda: counts.get, self._resume
        )

    @cached_property
    def vocabulary(self) -> Stage:
        """The terms with their ids, frequencies and IDF weights."""

        def build() -> DataFrame:
            return fit_vocabulary(self.tokens.rows, self.config, self.num_docs)

        return ensure_stage(self.stage_folder("vocabulary"), self.tokens.stamp, build)

    @cached_property
    def features(self) -> Stage:
        """Every corpus document with ``n_tokens`` and its sparse ``features``."""

        def build() -> DataFrame:
            columns = {
                "n_tokens": F.size("tokens"),
                "features": encode(self.spark, self._terms),
            }
            return self.tokens.rows.withColumns(columns).drop("tokens")

        return ensure_stage(self.stage_folder("features"), self.vocabulary.stamp, build)

    @cached_property
    def topics(self) -> Stage:
        """The top terms of each topic. Building this stage trains and saves the model."""

        def build() -> DataFrame:
            task = TrainingTask.over(self._terms, self.config)
            start_time = time.monotonic()
            (model,) = train_tasks(self._training_features(), "draw_key", [task])
            notes = {"training_time": time.monotonic() - start_time}
            bundle = ModelBundle(model, self._tokenizer, notes)
            self._trained = save_model(self.spark, bundle, (self.output / "model").path)
            return top_terms(model.to_frame(self.spark), self.config.terms_per_topic)

        folder = self.stage_folder("topics")
        return ensure_stage(
            folder, self.features.stamp, build, lambda: self._trained.notes
        )

    @cached_property
    def assignments(self) -> Stage:
        """Each corpus document's topic mixture, dominant topic and likelihood contribution."""

        def build() -> DataFrame:
            fit = infer_fit(self.spark, self.model, "features").alias("fit")
            scored = self.features.rows.select(self._key, fit).select(
                self._key, "fit.*"
            )
            return with_dominant_topic(scored)

        return ensure_stage(self.stage_folder("assignments"), self.topics.stamp, build)

    @cached_property
    def model(self) -> TopicModel:
        """The trained model, as it was saved."""
        if self.topics.reused:
            return load_model(self.spark, (self.output / "model").path).model
        return self._trained.model

    @property
    def num_docs(self) -> int:
        return self.tokens.facts["tokens_ok"]

    def run_through(self, name: str) -> Stage:
        """Run the stages in ``STAGE_NAMES`` up to and including ``name``, and return that stage."""
        if name not in STAGE_NAMES:
            raise ValueError(f"There is no stage {name!r}, only {STAGE_NAMES}")
        return getattr(self, name)

    def stage_folder(self, name: str) -> Folder:
        return self.output / "stages" / name

    def feature_summary(self, *columns: str) -> DataFrame:
        """Return ``columns``, ``n_tokens``, ``n_terms`` and ``tfidf_sum`` per stored document."""
        return self.features.rows.select(
            *columns, "n_tokens", *summarize_features("features")
        )

    def stage_report(self) -> DataFrame:
        """Run all stages, and list each ``stage`` with its ``n_rows`` and ``reused`` flag."""
        stages = [self.run_through(name) for name in STAGE_NAMES]
        counts = run_concurrently(self.spark, *(stage.rows.count for stage in stages))
        rows = [
            (name, position, counts[position - 1], stages[position - 1].reused)
            for position, name in enumerate(STAGE_NAMES, start=1)
        ]
        return self.spark.createDataFrame(
            rows, "stage string, position int, n_rows bigint, reused boolean"
        )

    @cached_property
    def _terms(self) -> Vocabulary:
        return collect_vocabulary(self.vocabulary.rows, self.config)

    def _training_features(self) -> DataFrame:
        """Return the stored features with a deterministic sampling key, ``draw_key``."""
        df = self.features.rows
        hash_col = self._origin.content_column
        if hash_col is None:
            return df.select(F.col(self._key).alias("draw_key"), "features")
        numbered = number_duplicates(
            df.select(self._key, hash_col, "features"), self._key, hash_col
        )
        return numbered.select(
            F.xxhash64(hash_col, "copy").alias("draw_key"), "features"
        )

    def _fingerprint(self) -> str:
        hash_inputs = [
            self._origin.version or uuid.uuid4().hex,
            self._key,
            self._documents.schema.simpleString(),
            self.config.to_dict(),
            sorted(self._tokenizer.stop_words),
        ]
        return hashlib.sha256(json.dumps(hash_inputs).encode()).hexdigest()
