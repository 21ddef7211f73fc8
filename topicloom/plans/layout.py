"""Helpers for controlling partitioning and avoiding repeated expression evaluation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SALT_BUCKETS = 64
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
ADAPTIVE_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)


def ensure_scan_parallelism(scan_df: DataFrame) -> DataFrame:
    """Repartition a file scan that has fewer input splits than the cluster has cores.

    Tokenizing costs far more than shuffling the text, so a few large files justify one shuffle.
    A scan with enough splits, as with any large table, is returned unchanged.
    """
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(num_cores)
        if scan_df.rdd.getNumPartitions() < num_cores
        else scan_df
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows before CPU-intensive work, such as inference.

    The partition count is explicit because adaptive query execution (AQE) coalesces partitions by
    size alone, which would leave cores idle.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that AQE will not coalesce.

    Uses the session setting, with a minimum of one partition per core. A local session with no
    explicit setting gets one per core instead of Spark's default of 200.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(ADAPTIVE_PARTITIONS_SETTING, None) or spark.conf.get(
        SHUFFLE_PARTITIONS_SETTING, None
    )
    if configured is None and sc.master.startswith("local"):
        return sc.defaultParallelism
    return max(
        int(configured or spark.conf.get(SHUFFLE_PARTITIONS_SETTING)),
        sc.defaultParallelism,
    )


def partitions_per_slice(scan_df: DataFrame, num_slices: int) -> int:
    """Return the partition count for one of several equal slices that each span all scanned files.

    A slice reads only a fraction of each split, so splits are coalesced as far as possible without
    leaving cores idle.
    """
    num_splits = scan_df.rdd.getNumPartitions()
    target_parallelism = 2 * scan_df.sparkSession.sparkContext.defaultParallelism
    return max(1, min(num_splits, target_parallelism), num_splits // max(num_slices, 1))


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance a per-key aggregate before joining it back to rows with a skewed join key.

    AQE splits a skewed partition only if both sides come directly from a shuffle introduced for
    the join, so the aggregate's existing partitioning by the key must be discarded.
    """
    return aggregated_df.hint("rebalance")


def with_pushdown_barrier(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so that filters do not recompute it.

    Catalyst pushes a filter through a projection by inlining the projected expression.
    It cannot do so through a generator, so the expression is wrapped in a single-element explode.
    """
    return df.withColumn(col_name, F.explode(F.array(expr)))


def row_index_in_partition() -> Column:
    """Return the 0-based row index per partition (low 33 bits of ``monotonically_increasing_id``)."""
    return F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with a 1-based ``rank``, given a total ordering.

    No task sorts an entire group. Without grouping columns this is a distributed top-k, and the
    window processes only ``n`` rows. For small ``n``, Spark limits each group on the map side.
    For large ``n``, groups are salted and each salt bucket is limited first.
    """
    if not group_by:
        df = df.orderBy(*order_by).limit(n)
    elif n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = F.pmod(F.xxhash64(*df.columns), SALT_BUCKETS)
        df = _rank_and_limit(df, [*group_by, salt], order_by, n)
    return _rank_and_limit(df, group_by, order_by, n)


def _rank_and_limit(
    df: DataFrame,
    group_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)
