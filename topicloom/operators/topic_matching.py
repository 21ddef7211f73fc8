"""Match topics across models by their terms, independent of term ids and topic ids."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicloom.model import TopicModel
from topicloom.operators.topics import build_term_lists, top_terms, sum_topic_masses
from topicloom.plans.bounds import collect_bounded
from topicloom.plans.layout import top_n_per_group
from topicloom.plans.storage import materialize


def compute_topic_similarity(
    left: DataFrame, right: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the Bhattacharyya coefficient of each left ``topic_id`` and right ``other_topic_id``.

    The coefficient sums ``sqrt(left_weight * right_weight)`` over shared terms and ranges from 0
    to 1. Both inputs are term tables. The ``by`` columns identify the models in ``right``; any that
    also appear in ``left`` are used as join keys. Models with no terms in common produce no rows.
    """
    shared_keys = [name for name in by if name in left.columns]
    overlap = (
        left.select(*shared_keys, "term", "masses")
        .join(
            right.select(*by, "term", F.col("masses").alias("others")),
            [*shared_keys, "term"],
        )
        .select(*by, "others", F.posexplode("masses").alias("topic_id", "mass"))
        .select("*", F.posexplode("others").alias("other_topic_id", "other_mass"))
        .groupBy(*by, "topic_id", "other_topic_id")
        .agg(F.sum(F.sqrt(F.col("mass") * F.col("other_mass"))).alias("overlap"))
    )
    other_totals = sum_topic_masses(right, by).toDF(
        *by, "other_topic_id", "other_total"
    )
    similarity = F.col("overlap") / F.sqrt(F.col("total") * F.col("other_total"))
    return (
        overlap.join(sum_topic_masses(left, shared_keys), [*shared_keys, "topic_id"])
        .join(other_totals, [*by, "other_topic_id"])
        .withColumn("similarity", F.least(similarity, F.lit(1.0)))
        .select(*by, "topic_id", "other_topic_id", "similarity")
    )


def find_nearest_topics(terms: DataFrame, model_name: str, per_topic: int) -> DataFrame:
    """For each topic of ``model_name``, find the most similar other topic in every model.

    ``n_shared_terms`` counts the terms in the top ``per_topic`` of both topics. If a model has no
    terms in common, all its topics tie at similarity 0 and the match defaults to topic 0.
    """
    is_selected_model = F.col("model_name") == model_name
    term_lists = materialize(
        build_term_lists(top_terms(terms, per_topic, ["model_name"]), ["model_name"])
    )
    pairs = compute_topic_similarity(
        terms.filter(is_selected_model).drop("model_name"), terms, ["model_name"]
    )
    candidates = pairs.filter(
        ~is_selected_model | (F.col("topic_id") != F.col("other_topic_id"))
    )
    # Round to 12 decimals so identical topics tie regardless of floating-point summation order.
    order = [F.round("similarity", 12).desc(), "other_topic_id"]
    nearest = top_n_per_group(candidates, ["model_name", "topic_id"], order, 1)

    selected_lists = term_lists.filter(is_selected_model).drop("model_name")
    other_lists = term_lists.toDF("model_name", "other_topic_id", "others")
    max_topic_id = selected_lists.agg(F.max("topic_id")).scalar()
    return (
        term_lists.filter(F.col("topic_id") == 0)
        .select("model_name", F.sequence(F.lit(0), max_topic_id).alias("topics"))
        .select("model_name", F.explode("topics").alias("topic_id"))
        .join(nearest, ["model_name", "topic_id"], "left")
        .fillna(0, ["other_topic_id", "similarity"])
        .join(selected_lists, "topic_id")
        .join(other_lists, ["model_name", "other_topic_id"])
        .select(
            "topic_id",
            F.col("model_name").alias("other_model"),
            "other_topic_id",
            "similarity",
            F.size(F.array_intersect("terms", "others")).alias("n_shared_terms"),
        )
    )


def align_topic_ids(
    spark: SparkSession, new: TopicModel, old: TopicModel
) -> TopicModel:
    """Renumber the topics of ``new`` to match ``old``, pairing them greedily by similarity."""
    if new.num_topics != old.num_topics:
        raise ValueError(
            "Topic numbers carry over only between models with equally many topics"
        )
    pairs = compute_topic_similarity(old.to_frame(spark), new.to_frame(spark))
    rows = collect_bounded(pairs, old.num_topics**2, "pairs of topics")
    old_to_new: dict[int, int] = {}
    unmatched = set(range(new.num_topics))
    for row in sorted(
        rows, key=lambda row: (-row.similarity, row.topic_id, row.other_topic_id)
    ):
        if row.topic_id not in old_to_new and row.other_topic_id in unmatched:
            old_to_new[row.topic_id] = row.other_topic_id
            unmatched.remove(row.other_topic_id)
    order = [old_to_new.get(topic, topic) for topic in range(old.num_topics)]
    return replace(new, masses=new.masses[:, order], doc_prior=new.doc_prior[order])


def build_topic_lineage(
    terms: DataFrame,
    period_col: str,
    per_topic: int,
    min_share_ratio: float = 0.25,
    min_similarity: float = 0.4,
) -> DataFrame:
    """Link the topics of models trained on consecutive values of the integer column ``period_col``.

    Each topic is linked to its most similar topic in the previous and next periods, provided the
    similarity is at least ``min_similarity``. Each link is a row whose ``event`` is 'continuation',
    'split' (the earlier topic has multiple links), 'merge' (the later one does) or 'reshuffle'
    (both do). A topic with no predecessor is a 'birth', or 'initial' in the first period. A topic
    with no successor is a 'death' in the next period.

    Every topic appears in the output. A topic is flagged ``is_faint`` if its ``share`` of the
    model's mass is below ``min_share_ratio`` times the mean share. A faint topic can only link to a
    non-faint topic, and must have at least ``min_share_ratio`` times that topic's share. A faint
    topic with no predecessor is 'dormant'.
    """
    period_window = Window.partitionBy(period_col)
    current_topics = materialize(
        sum_topic_masses(terms, [period_col])
        .withColumn("share", F.col("total") / F.sum("total").over(period_window))
        .withColumn(
            "is_faint",
            F.col("total") < min_share_ratio * F.avg("total").over(period_window),
        )
        .join(
            build_term_lists(top_terms(terms, per_topic, [period_col]), [period_col]),
            [period_col, "topic_id"],
        )
        .select(
            period_col,
            "topic_id",
            "share",
            "is_faint",
            F.array_join("terms", " ").alias("terms"),
        )
    )
    first_period, last_period = current_topics.agg(
        F.min(period_col), F.max(period_col)
    ).first()
    next_period = F.col(period_col) + 1
    previous_topics = (
        current_topics.withColumn(period_col, next_period)
        .filter(F.col(period_col) <= F.lit(last_period))
        .toDF(
            period_col,
            "previous_topic_id",
            "previous_share",
            "was_faint",
            "previous_terms",
        )
    )
    share_cols = "share", "previous_share"
    can_link = F.when(
        F.col("is_faint") != F.col("was_faint"),
        F.least(*share_cols) >= min_share_ratio * F.greatest(*share_cols),
    ).otherwise(~F.col("is_faint"))
    topic_windows = [
        Window.partitionBy(period_col, id_col)
        for id_col in ("topic_id", "previous_topic_id")
    ]
    links = (
        compute_topic_similarity(
            terms, terms.withColumn(period_col, next_period), [period_col]
        )
        .withColumnRenamed("other_topic_id", "previous_topic_id")
        .join(current_topics, [period_col, "topic_id"])
        .join(previous_topics, [period_col, "previous_topic_id"])
        .filter(can_link)
        .withColumn(
            "needed",
            F.least(*(F.max("similarity").over(window) for window in topic_windows)),
        )
        .filter(F.col("similarity") >= F.greatest("needed", F.lit(min_similarity)))
        .select(period_col, "topic_id", "previous_topic_id", "similarity")
    )
    is_merge, is_split = (F.count("*").over(window) > 1 for window in topic_windows)
    event = (
        F.when(F.col("is_faint") & F.col("previous_topic_id").isNull(), "dormant")
        .when(F.col(period_col) == F.lit(first_period), "initial")
        .when(F.col("previous_topic_id").isNull(), "birth")
        .when(F.col("topic_id").isNull(), "death")
        .when(is_merge & is_split, "reshuffle")
        .when(is_merge, "merge")
        .when(is_split, "split")
        .otherwise("continuation")
    )
    return (
        current_topics.join(links, [period_col, "topic_id"], "left")
        .join(previous_topics, [period_col, "previous_topic_id"], "full")
        .filter("topic_id IS NOT NULL OR NOT was_faint")
        .withColumn("event", event)
        .select(
            period_col,
            "event",
            "similarity",
            *current_topics.columns[1:],
            *previous_topics.columns[1:],
        )
    )
