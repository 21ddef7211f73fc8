"""Bag-of-words features, in long format for analysis and as sparse arrays for the model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.config import RunConfig
from topicloom.functions.bags import FEATURES_TYPE, encode_tokens, positions_by_value
from topicloom.functions.mixtures import array_sum
from topicloom.model import MAX_VOCABULARY_TERMS, Vocabulary
from topicloom.operators.vocabulary import fit_vocabulary, term_frequencies
from topicloom.plans.bounds import broadcast_if_small, collect_bounded_arrow
from topicloom.plans.layout import top_n_per_group
from topicloom.plans.storage import store


def compute_term_weights(
    corpus: DataFrame, vocabulary: DataFrame, key: str, max_terms: int | None = None
) -> DataFrame:
    """Return ``key``, ``term_id``, ``term``, ``tf`` and ``tfidf`` per document and vocabulary term.

    ``vocabulary`` has ``term_id``, ``term`` and ``idf`` columns, and ``max_terms`` is a known upper
    bound on its size. The corpus is not shuffled if the vocabulary is small enough to broadcast.
    """
    terms = broadcast_if_small(vocabulary.select("term_id", "term", "idf"), max_terms)
    return (
        term_frequencies(corpus, key)
        .join(terms, "term")
        .select(
            key, "term_id", "term", "tf", (F.col("tf") * F.col("idf")).alias("tfidf")
        )
    )


def fit_term_weights(corpus: DataFrame, config: RunConfig, key: str) -> DataFrame:
    """Fit a vocabulary on the corpus and apply ``compute_term_weights``, tokenizing only once."""
    corpus = store(corpus.select(key, "tokens"))
    vocabulary = fit_vocabulary(corpus, config, corpus.count())
    return compute_term_weights(corpus, vocabulary, key, config.vocabulary_cap)


def extract_keywords(weights: DataFrame, key: str, per_document: int) -> DataFrame:
    """Return each document's top terms by positive ``tfidf``, with their ``rank``."""
    # Round to nine decimals so floating-point error does not break ties between equal scores.
    order_by = [F.round("tfidf", 9).desc(), "term"]
    ranked = top_n_per_group(
        weights.filter(F.col("tfidf") > 0), [key], order_by, per_document
    )
    return ranked.select(key, "rank", "term", "tfidf")


def collect_vocabulary(vocabulary: DataFrame, config: RunConfig) -> Vocabulary:
    """Collect a vocabulary table to the driver as the arrays used by ``encode`` and the model."""
    terms = vocabulary.select(
        "term_id", "term", term_factor(F.col("idf"), config).alias("idf")
    )
    return Vocabulary.from_arrow(
        collect_bounded_arrow(terms, MAX_VOCABULARY_TERMS, "vocabulary terms")
    )


def term_factor(idf: Column, config: RunConfig) -> Column:
    """Return the multiplier for a term's count: its IDF, or 1 under "count" weighting."""
    return idf if config.weighting == "tfidf" else F.lit(1.0)


def encode(
    spark: SparkSession, vocabulary: Vocabulary, tokens: Column | str = "tokens"
) -> Column:
    """Encode tokens as sparse ``FEATURES_TYPE`` features, ignoring nulls and out-of-vocabulary tokens."""
    broadcast_vocab = spark.sparkContext.broadcast((vocabulary.terms, vocabulary.idf))

    @F.arrow_udf(FEATURES_TYPE)
    def to_features(batch: pa.Array) -> pa.Array:
        return encode_tokens(batch, *broadcast_vocab.value)

    return to_features(tokens)


def encode_by_slot(spark: SparkSession, vocabularies: Sequence[Vocabulary]) -> Column:
    """Like ``encode``, but use the vocabulary indexed by each document's ``slot`` column."""
    broadcast_vocabs = spark.sparkContext.broadcast(
        [(vocab.terms, vocab.idf) for vocab in vocabularies]
    )

    @F.arrow_udf(FEATURES_TYPE)
    def to_features(slots: pa.Array, tokens: pa.Array) -> pa.Array:
        slot_rows = dict(positions_by_value(slots.to_numpy()))
        chunks = [
            encode_tokens(tokens.take(rows), *broadcast_vocabs.value[slot])
            for slot, rows in slot_rows.items()
        ]
        return pa.concat_arrays(chunks).take(
            np.argsort(np.concatenate(list(slot_rows.values())))
        )

    return to_features("slot", "tokens")


def summarize_features(features_col: str) -> list[Column]:
    """Return the term count ``n_terms`` and weight sum ``tfidf_sum`` of a ``FEATURES_TYPE`` column."""
    weights = F.col(features_col)["weights"]
    return [F.size(weights).alias("n_terms"), array_sum(weights).alias("tfidf_sum")]


@dataclass(frozen=True)
class PreparedCorpus:
    """A tokenized corpus that is stored for repeated passes, with its size and vocabulary."""

    documents: DataFrame
    key: str
    num_docs: int
    vocabulary: Vocabulary

    @classmethod
    def fit(cls, corpus: DataFrame, config: RunConfig, key: str) -> PreparedCorpus:
        """Store the corpus's ``tokens`` and unique ``key`` column, then fit a vocabulary."""
        documents = store(corpus.select(key, "tokens"))
        return cls.fit_stored(documents, config, key)

    @classmethod
    def fit_stored(
        cls,
        documents: DataFrame,
        config: RunConfig,
        key: str,
        term_stats: DataFrame | None = None,
    ) -> PreparedCorpus:
        """Like ``fit``, but for tokens that are cheap to re-read. Reuses ``term_stats`` if given."""
        num_docs = documents.count()
        vocabulary = fit_vocabulary(documents, config, num_docs, term_stats)
        return cls(documents, key, num_docs, collect_vocabulary(vocabulary, config))

    def features(self) -> DataFrame:
        """Return the key and encoded ``features`` of every document."""
        features = encode(self.documents.sparkSession, self.vocabulary)
        return self.documents.select(self.key, features.alias("features"))
