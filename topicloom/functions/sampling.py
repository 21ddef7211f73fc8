"""Deterministic hash-based sampling that is unaffected by partitioning and task retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SAMPLE_HASH_RANGE = 1 << 40


def is_sampled(fraction: Column | float, *keys: Column | str) -> Column:
    """Return true with probability ``fraction``, based on a hash of the keys."""
    return (
        F.pmod(F.xxhash64(*keys), SAMPLE_HASH_RANGE)
        < F.lit(fraction) * SAMPLE_HASH_RANGE
    )
