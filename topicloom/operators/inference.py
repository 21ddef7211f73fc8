"""Score documents with a broadcast topic model in a single pass, without a shuffle.

MLlib can neither load a model from tables nor initialize its inference from fixed values, so the
per-document iteration runs in an Arrow UDF. Spark chains it with ``encode`` in one Python call.
"""

from __future__ import annotations

from collections.abc import Hashable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.bags import (
    SHORT_SLICE_ENTRIES,
    iter_bag_slices,
    matrix_to_lists,
    to_list_array,
)
from topicloom.functions.mixtures import dominant_topic
from topicloom.functions.variational import Posterior
from topicloom.model import TopicModel
from topicloom.operators.features import encode
from topicloom.plans.layout import with_pushdown_barrier


def infer_mixture(
    spark: SparkSession, model: TopicModel, tokens: Column | str = "tokens"
) -> Column:
    """Infer the topic probabilities of a token list; all zeros if no term has a positive weight."""
    topics_bc = spark.sparkContext.broadcast(model.for_tasks())

    @F.arrow_udf("array<double>")
    def to_mixture(batch: pa.Array) -> pa.Array:
        mixtures = [
            Posterior(bags, topics_bc.value).mixtures()
            for bags in iter_bag_slices(batch)
        ]
        return matrix_to_lists(np.concatenate(mixtures))

    return to_mixture(encode(spark, model.vocabulary, tokens))


def infer_fit(spark: SparkSession, model: TopicModel, features: Column | str) -> Column:
    """Infer a document's ``mixture``, likelihood ``bound`` contribution and feature ``mass``."""
    topics_bc = spark.sparkContext.broadcast(model.for_tasks())

    @F.arrow_udf("mixture array<double>, bound double, mass double")
    def to_fit(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _to_fit_array(Posterior(bags, topics_bc.value))
                for bags in iter_bag_slices(batch)
            ]
        )

    return to_fit(features)


def with_dominant_topic(mixtures: DataFrame) -> DataFrame:
    """Add ``dominant_topic``, its ``probability`` and ``has_signal``, derived from ``mixture``."""
    max_probability = F.array_max("mixture")
    return mixtures.withColumns(
        {
            "dominant_topic": dominant_topic("mixture"),
            "probability": max_probability,
            "has_signal": max_probability > 0,
        }
    )


def score(corpus: DataFrame, model: TopicModel) -> DataFrame:
    """Replace ``tokens`` with ``mixture`` and the columns added by ``with_dominant_topic``."""
    mixtures = with_pushdown_barrier(
        corpus, "mixture", infer_mixture(corpus.sparkSession, model)
    )
    return with_dominant_topic(mixtures.drop("tokens"))


def assign_terms(corpus: DataFrame, model: TopicModel, key: str) -> DataFrame:
    """Return ``tf`` and the highest-responsibility topic for each model term in each document.

    Documents without signal are excluded.
    """
    spark = corpus.sparkSession
    model_bc = spark.sparkContext.broadcast((model.for_tasks(), model.vocabulary.terms))

    @F.arrow_udf(
        "array<struct<term:string,tf:bigint,topic_id:int,responsibility:double>>"
    )
    def to_assignments(batch: pa.Array) -> pa.Array:
        topics, terms = model_bc.value
        slices = iter_bag_slices(batch, SHORT_SLICE_ENTRIES)
        return pa.concat_arrays(
            [_to_assignment_array(Posterior(bags, topics), terms) for bags in slices]
        )

    return corpus.select(key, F.inline(to_assignments(encode(spark, model.vocabulary))))


def compute_document_fit(corpus: DataFrame, model: TopicModel, key: str) -> DataFrame:
    """Compute ``feature_mass``, ``log_likelihood`` and ``log_perplexity`` for each document.

    The likelihood excludes the topic divergence term, which applies to the corpus as a whole. For
    a document without signal, the likelihood is 0 and the perplexity is null.
    """
    spark = corpus.sparkSession
    fit = infer_fit(spark, model, encode(spark, model.vocabulary))
    return corpus.withColumn("fit", fit).select(
        key,
        F.col("fit.mass").alias("feature_mass"),
        F.col("fit.bound").alias("log_likelihood"),
        F.try_divide(-F.col("fit.bound"), "fit.mass").alias("log_perplexity"),
    )


def evaluate(
    corpus: DataFrame, models: Mapping[Hashable, TopicModel], label: str
) -> DataFrame:
    """Score several models in one pass over a corpus, each with its own vocabulary.

    Returns:
        One row per model, with its key in ``models`` as the column ``label``, and the fields of
        ``fit_score_aggregates``.
    """
    spark = corpus.sparkSession
    fit_columns, score_structs = [], []
    for index, (name, model) in enumerate(models.items()):
        column = f"fit_{index}"
        fit_columns.append(
            infer_fit(spark, model, encode(spark, model.vocabulary)).alias(column)
        )
        score_structs.append(
            F.struct(
                F.lit(name).alias(label), *fit_score_aggregates(F.col(column), model)
            )
        )
    return (
        corpus.select(*fit_columns)
        .agg(F.array(*score_structs).alias("models"))
        .select(F.inline("models"))
    )


def fit_score_aggregates(fit: Column, model: TopicModel) -> list[Column]:
    """Build the aggregate expressions that score a model from an ``infer_fit`` column.

    These are ``n_docs`` (documents with signal), ``feature_mass``, ``log_likelihood`` (variational
    lower bound), ``log_perplexity`` (per unit of mass) and ``n_live_topics`` (topics dominant in at
    least one document). Scores are comparable only between models with the same features.
    """
    has_signal = fit["mass"] > 0
    mass = F.coalesce(F.sum(fit["mass"]), F.lit(0.0))
    likelihood = F.coalesce(F.sum(fit["bound"]), F.lit(0.0)) - model.topic_divergence()
    live_topics = F.collect_set(dominant_topic(fit["mixture"]))
    return [
        F.count_if(has_signal).alias("n_docs"),
        mass.alias("feature_mass"),
        likelihood.alias("log_likelihood"),
        F.try_divide(-likelihood, mass).alias("log_perplexity"),
        F.size(live_topics).alias("n_live_topics"),
    ]


def _to_fit_array(posterior: Posterior) -> pa.Array:
    mass = posterior.bags.sum_by_document(posterior.bags.weights)
    columns = [matrix_to_lists(posterior.mixtures()), posterior.bounds(), mass]
    return pa.StructArray.from_arrays(columns, ["mixture", "bound", "mass"])


def _to_assignment_array(posterior: Posterior, terms: pa.Array) -> pa.Array:
    bags = posterior.bags
    responsibilities = posterior.responsibilities()
    columns = {
        "term": terms.take(bags.terms[bags.places]),
        "tf": bags.counts.astype(np.int64),
        "topic_id": responsibilities.argmax(axis=1).astype(np.int32),
        "responsibility": responsibilities.max(axis=1),
    }
    entries = pa.StructArray.from_arrays(columns.values(), list(columns))
    entries_with_signal = entries.filter(np.repeat(posterior.has_signal, bags.lengths))
    return to_list_array(bags.lengths * posterior.has_signal, entries_with_signal)
