"""One-pass estimates from mergeable sketches, whose state does not grow with the corpus."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2 ** 14 HyperLogLog registers give a standard error of about 0.8%.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# Frequent-items sketches are large, so pre-aggregate into this many groups before the final merge.
MERGE_GROUPS = 256


def estimate_distinct_terms(corpus: DataFrame, group: str) -> DataFrame:
    """Count documents and tokens exactly and estimate distinct terms, per group and overall.

    ``scope`` is the name of the group column, or 'all' on the row for the whole corpus, which
    merges the groups' sketches.
    """
    group_stats = (
        corpus.select(group, F.posexplode_outer("tokens").alias("place", "term"))
        .groupBy(group)
        .agg(
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("n_articles"),
            F.count("term").alias("n_tokens"),
            F.hll_sketch_agg("term", HLL_PRECISION).alias("sketch"),
        )
    )
    scopes = F.array(
        F.struct(F.lit(group).alias("scope"), F.col(group)),
        F.struct(F.lit("all").alias("scope"), F.lit(None).alias(group)),
    )
    # Ensure the overall row is present even if the corpus is empty.
    zero_totals = corpus.sparkSession.sql(
        "SELECT 'all' AS scope, 0L AS n_articles, 0L AS n_tokens"
    )
    return (
        group_stats.select(F.inline(scopes), "n_articles", "n_tokens", "sketch")
        .unionByName(zero_totals, allowMissingColumns=True)
        .groupBy("scope", group)
        .agg(
            F.sum("n_articles").alias("n_articles"),
            F.sum("n_tokens").alias("n_tokens"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_terms"),
        )
    )


def estimate_length_quantiles(
    tokenized: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Estimate length percentiles of ``text`` (measure 'chars') and ``tokens`` (measure 'tokens')."""
    fractions = [percent / 100 for percent in percents]
    return (
        tokenized.filter(F.col("text").isNotNull())
        .select(F.length("text").alias("chars"), F.size("tokens").alias("tokens"))
        .unpivot([], ["chars", "tokens"], "measure", "length")
        .groupBy("measure")
        .agg(
            F.percentile_approx("length", fractions, QUANTILE_ACCURACY).alias("values"),
            F.count("*").alias("n_articles"),
        )
        .select("*", F.posexplode("values").alias("place", "value"))
        .select(
            "measure",
            F.get(F.lit(list(percents)), F.col("place")).alias("percent"),
            F.col("value").cast("long"),
            "n_articles",
        )
    )


def estimate_frequent_terms(corpus: DataFrame, min_share: float) -> DataFrame:
    """Return every term with at least ``min_share`` of all tokens, and none below half that share.

    A frequent-items sketch with ``16 / min_share`` counters has an error below ``min_share / 4``,
    so filtering its estimates at ``0.75 * min_share`` satisfies both guarantees.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(16 / min_share)
    return (
        corpus.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .select("merge_group", F.explode("tokens").alias("term"))
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(term, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("n_tokens"),
        )
        # Unlike a global aggregate, grouping by a constant skips the merge when there are no tokens.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
            F.sum("n_tokens").alias("total_tokens"),
        )
        .withColumn("top", F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
        .select(F.inline("top").alias("term", "approx_tf"), "total_tokens")
        .filter(F.col("approx_tf") >= 0.75 * min_share * F.col("total_tokens"))
    )
