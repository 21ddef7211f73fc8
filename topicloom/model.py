"""Array-backed vocabulary and topic model. Their sizes depend on the config, not the corpus size."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from topicloom.functions.variational import Topics, dirichlet_kl_divergence

# Every scoring or training task holds a dense terms-by-topics matrix: at most 256 MB of doubles.
MAX_MODEL_CELLS = 1 << 25
MAX_VOCABULARY_TERMS = 1 << 22
TERMS_SCHEMA = "term_id bigint, term string, idf double, masses array<double>"


class InvalidModelSizeError(ValueError):
    """A vocabulary is empty, or too large for a model of so many topics."""


def check_model_size(num_terms: int, num_topics: int) -> None:
    """Raise unless a model of this shape is non-empty and small enough to broadcast."""
    if num_terms == 0:
        raise InvalidModelSizeError(
            "The vocabulary is empty: lower min_df or loosen the text filters"
        )
    if num_terms * num_topics > MAX_MODEL_CELLS:
        raise InvalidModelSizeError(
            f"{num_terms:,} terms by {num_topics:,} topics exceed {MAX_MODEL_CELLS:,} model cells: "
            "lower vocab_size or num_topics"
        )


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Terms ordered by ID, with the IDF factors that convert term counts to feature weights."""

    terms: pa.Array
    idf: np.ndarray

    @classmethod
    def from_arrow(cls, table: pa.Table) -> Vocabulary:
        """Build from ``term_id``, ``term`` and ``idf`` columns, reindexing to contiguous IDs."""
        sorted_table = table.sort_by("term_id")
        return cls(
            sorted_table["term"].combine_chunks().cast(pa.string()),
            sorted_table["idf"].to_numpy(),
        )

    def __len__(self) -> int:
        return len(self.terms)


@dataclass(frozen=True, eq=False)
class TopicModel:
    """An LDA model.

    Attributes:
        vocabulary: The model's terms and their IDF factors.
        masses: Terms-by-topics matrix; each column holds the Dirichlet parameters of one topic.
        doc_prior: Dirichlet prior on the document-topic distribution, one value per topic.
        term_prior: Symmetric Dirichlet prior on the topic-term distribution.
    """

    vocabulary: Vocabulary
    masses: np.ndarray
    doc_prior: np.ndarray
    term_prior: float

    def __post_init__(self) -> None:
        check_model_size(len(self.vocabulary), self.num_topics)
        if self.masses.shape != (len(self.vocabulary), self.num_topics):
            raise ValueError("A model needs one mass per vocabulary term and topic")
        if not (
            self.masses.min() > 0 and self.doc_prior.min() > 0 and self.term_prior > 0
        ):
            raise ValueError("The masses and priors of a model must be positive")

    @classmethod
    def from_arrow(
        cls, table: pa.Table, doc_prior: list[float], term_prior: float
    ) -> TopicModel:
        """Build a model from ``term_id``, ``term``, ``idf`` and ``masses`` columns."""
        check_model_size(table.num_rows, len(doc_prior))
        masses = pc.list_flatten(table.sort_by("term_id")["masses"]).to_numpy()
        return cls(
            Vocabulary.from_arrow(table),
            masses.reshape(table.num_rows, -1),
            np.asarray(doc_prior, dtype=float),
            term_prior,
        )

    @property
    def num_topics(self) -> int:
        return len(self.doc_prior)

    def to_arrow(self) -> pa.Table:
        """Return a table with one row per term: ``term_id``, ``term``, ``idf`` and ``masses``."""
        offsets = np.arange(0, self.masses.size + 1, self.num_topics, dtype=np.int32)
        return pa.table(
            {
                "term_id": np.arange(len(self.vocabulary), dtype=np.int64),
                "term": self.vocabulary.terms,
                "idf": self.vocabulary.idf,
                "masses": pa.ListArray.from_arrays(offsets, self.masses.ravel()),
            }
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the ``to_arrow`` table as a DataFrame for use with the topic operators."""
        return spark.createDataFrame(self.to_arrow())

    def for_tasks(self) -> Topics:
        """Return the arrays that a Spark task needs to infer topic mixtures."""
        total_masses = self.masses.sum(axis=0)
        return Topics(
            masses=self.masses, total_masses=total_masses, doc_prior=self.doc_prior
        )

    def topic_divergence(self) -> float:
        """Return the topics' total KL divergence from their prior (the ELBO's model penalty)."""
        prior = np.full(len(self.vocabulary), self.term_prior)
        return float(dirichlet_kl_divergence(self.masses.T, prior).sum())

    def digest(self) -> str:
        """Return a SHA-256 checksum of all model state that affects scoring."""
        checksum = hashlib.sha256("\n".join(self.vocabulary.terms.to_pylist()).encode())
        for values in (
            self.vocabulary.idf,
            self.masses,
            self.doc_prior,
            self.term_prior,
        ):
            checksum.update(np.ascontiguousarray(values, dtype="<f8").tobytes())
        return checksum.hexdigest()


def union_models(
    spark: SparkSession, models: Mapping[int, TopicModel], label_col: str
) -> DataFrame:
    """Union the term tables of several models, storing each model's key in ``label_col``."""
    tables = [
        model.to_arrow().append_column(
            label_col, [np.full(len(model.vocabulary), model_key)]
        )
        for model_key, model in models.items()
    ]
    return spark.createDataFrame(pa.concat_tables(tables))
