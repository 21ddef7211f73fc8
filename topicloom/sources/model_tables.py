"""Named topic models stored in three tables: priors, vocabularies and term masses."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.model import MAX_MODEL_CELLS, TopicModel
from topicloom.plans.bounds import collect_bounded, collect_bounded_arrow
from topicloom.sources.tables import read_table

MAX_MODELS = 1_000


@dataclass(frozen=True)
class ModelTables:
    """The ``saved_models``, ``saved_vocab`` and ``saved_weights`` tables."""

    models: DataFrame
    vocabularies: DataFrame
    weights: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> ModelTables:
        table_names = ("saved_models", "saved_vocab", "saved_weights")
        return cls(*(read_table(spark, folder, name) for name in table_names))

    def only(self, name: str) -> ModelTables:
        """Filter all three tables to the named model."""
        matches = F.col("model_name") == name
        return ModelTables(
            self.models.filter(matches),
            self.vocabularies.filter(matches),
            self.weights.filter(matches),
        )

    def terms(self) -> DataFrame:
        """Return ``term_id``, ``term``, ``idf`` and ``masses`` per ``model_name`` and term."""
        return self.weights.join(self.vocabularies, ["model_name", "term_id"])

    def metadata(self) -> DataFrame:
        """Return ``timestamp``, ``num_topics`` and ``vocab_size`` per ``model_name``."""
        vocab_sizes = self.vocabularies.groupBy("model_name").agg(
            F.count("*").alias("vocab_size")
        )
        return self.models.join(vocab_sizes, "model_name").select(
            "model_name",
            F.col("saved_at").alias("timestamp"),
            F.size("doc_prior").alias("num_topics"),
            "vocab_size",
        )

    def load(self, name: str) -> TopicModel:
        """Load one model for scoring or further training."""
        models = self.only(name).load_all()
        if name not in models:
            raise LookupError(f"There is no saved model named {name!r}")
        return models[name]

    def load_all(self) -> dict[str, TopicModel]:
        """Load all models, keyed by name, with a combined size limit of ``MAX_MODEL_CELLS``."""
        models = {}
        remaining_cells = MAX_MODEL_CELLS
        for row in collect_bounded(self.models, MAX_MODELS, "saved models"):
            terms = collect_bounded_arrow(
                self.only(row.model_name).terms().drop("model_name"),
                remaining_cells // len(row.doc_prior),
                f"terms in model {row.model_name!r}",
            )
            models[row.model_name] = TopicModel.from_arrow(
                terms, row.doc_prior, row.term_prior
            )
            remaining_cells -= models[row.model_name].masses.size
        return models
