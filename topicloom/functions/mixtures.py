"""Column expressions for topic mixtures: arrays of probabilities indexed by topic_id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dominant_topic(mixture: Column | str) -> Column:
    """Return the most probable topic. Ties go to the lowest ID, so all zeros give topic 0."""
    return (F.array_position(mixture, F.array_max(mixture)) - 1).cast("int")


def array_sum(values: Column | str) -> Column:
    """Sum an array of doubles, returning 0 for an empty array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def entropy(mixture: Column | str) -> Column:
    """Compute the Shannon entropy in nats."""
    return array_sum(
        F.transform(mixture, lambda p: F.when(p > 0, -p * F.log(p)).otherwise(0.0))
    )


def sum_by_topic(column: str, num_topics: int) -> Column:
    """Sum an array column element-wise across rows, using fixed-width partial sums."""
    sums = ", ".join(f"sum(get(`{column}`, {topic}))" for topic in range(num_topics))
    return F.expr(f"array({sums})")
