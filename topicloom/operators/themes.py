"""Merge the topics of each period's model into themes that describe its documents.

Raw topics are unreliable for tracking change over time. Two subjects that have merged remain two
topics that always co-occur, and one subject may be split across two near-duplicate topics. A theme
is therefore defined by all terms in the documents that share a dominant topic, and themes with
nearly identical term distributions are merged.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.bags import lists_to_matrix, matrix_to_lists
from topicloom.functions.mixtures import sum_by_topic
from topicloom.operators.topic_matching import compute_topic_similarity
from topicloom.plans.bounds import MAX_BROADCAST_ROWS, collect_bounded
from topicloom.plans.storage import store

# Residual mass per term for a topic that represents no theme, since masses must stay positive.
UNUSED_TOPIC_MASS = 1e-12


def merge_topics_into_themes(
    terms: DataFrame,
    scored: DataFrame,
    period: str,
    num_topics: int,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return a term table of themes. Each theme takes its lowest topic id; other ids are unused.

    Args:
        terms: The models' term table, keyed by the integer column ``period``.
        scored: The documents with their ``period``, scored using the same topic ids.
    """
    max_rows = MAX_BROADCAST_ROWS // num_topics
    mixture_sums = scored.groupBy(period, "dominant_topic").agg(
        sum_by_topic("mixture", num_topics)
    )
    usage = defaultdict(lambda: UNUSED_TOPIC_MASS * np.eye(num_topics))
    for period_id, dominant_id, sums in collect_bounded(
        mixture_sums, max_rows, "topics of all periods"
    ):
        usage[period_id][:, dominant_id] += sums
    weights = {
        period_id: sums / sums.sum(axis=1, keepdims=True)
        for period_id, sums in usage.items()
    }
    profiles = _redistribute_masses(terms, period, weights)

    similar_pairs = compute_topic_similarity(profiles, profiles, [period]).filter(
        F.col("similarity") >= min_similarity
    )
    theme_ids = {period_id: np.arange(num_topics) for period_id in weights}
    for period_id, *pair, _ in collect_bounded(
        similar_pairs, MAX_BROADCAST_ROWS, "pairs of similar topics"
    ):
        if usage[period_id][:, pair].sum(axis=0).min() > UNUSED_TOPIC_MASS:
            target_id, source_id = sorted(theme_ids[period_id][pair])
            theme_ids[period_id][theme_ids[period_id] == source_id] = target_id
    return _redistribute_masses(
        profiles,
        period,
        {period_id: np.eye(num_topics)[ids] for period_id, ids in theme_ids.items()},
    )


def _redistribute_masses(
    terms: DataFrame, period: str, weights: Mapping[int, np.ndarray]
) -> DataFrame:
    """Redistribute each topic's masses across topics using its row of the period's weight matrix."""
    weights_bc = terms.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("array<double>")
    def redistribute(periods: pa.Array, masses: pa.Array) -> pa.Array:
        period_ids = periods.to_numpy()
        matrix = lists_to_matrix(masses, len(masses[0])).copy()
        for period_id in np.unique(period_ids):
            matrix[period_ids == period_id] @= weights_bc.value[period_id]
        return matrix_to_lists(matrix + UNUSED_TOPIC_MASS)

    return store(terms.withColumn("masses", redistribute(period, "masses")))
