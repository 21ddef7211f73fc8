"""Topic usage by document and group, computed from the output of ``inference.score``.

Mixtures are summed element-wise before any shuffle, so even a heavily skewed group shuffles only
one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicloom.functions.dates import month_label, utc_month_number
from topicloom.functions.mixtures import dominant_topic, entropy, sum_by_topic
from topicloom.functions.sampling import is_sampled
from topicloom.model import TopicModel
from topicloom.operators.charts import generate_topic_ids
from topicloom.operators.inference import infer_mixture
from topicloom.plans.layout import top_n_per_group
from topicloom.plans.storage import materialize


def select_exemplars(scored: DataFrame, key: str, per_topic: int) -> DataFrame:
    """Return the highest-probability documents for each ``dominant_topic``, with their ``rank``."""
    # Round to five decimals: smaller differences only reflect when inference stopped iterating.
    candidates = (
        scored.filter("has_signal")
        .drop("mixture")
        .withColumn("compared", F.round("probability", 5))
    )
    order = [F.desc("compared"), key]
    return top_n_per_group(candidates, ["dominant_topic"], order, per_topic).drop(
        "compared"
    )


def compute_topic_shares(scored: DataFrame, group_col: str) -> DataFrame:
    """Compute document count, mean probability and dominant count per group and ``topic_id``."""
    return (
        scored.filter("has_signal")
        .select(
            group_col,
            "dominant_topic",
            F.posexplode("mixture").alias("topic_id", "share"),
        )
        .groupBy(group_col, "topic_id")
        .agg(
            F.count("*").alias("n_articles"),
            F.avg("share").alias("mean_probability"),
            F.count_if(F.col("dominant_topic") == F.col("topic_id")).alias(
                "n_dominant"
            ),
        )
    )


def compute_monthly_trend(
    scored: DataFrame, time_col: str, trailing_months: int = 3
) -> DataFrame:
    """Compute each topic's mean probability per UTC ``month`` and over trailing calendar months."""
    dated = scored.filter(F.col(time_col).isNotNull()).withColumn(
        "month", utc_month_number(time_col)
    )
    trailing_window = (
        Window.partitionBy("topic_id")
        .orderBy("month")
        .rangeBetween(1 - trailing_months, 0)
    )
    trailing_mass = F.sum(F.col("mean_probability") * F.col("n_articles")).over(
        trailing_window
    )
    return compute_topic_shares(dated, "month").select(
        month_label(F.col("month")).alias("month"),
        "topic_id",
        "n_articles",
        F.col("mean_probability").alias("share"),
        (trailing_mass / F.sum("n_articles").over(trailing_window)).alias(
            "trailing_share"
        ),
    )


def build_group_profiles(
    scored: DataFrame, group_col: str, num_topics: int
) -> DataFrame:
    """Summarize each group's mean mixture by its main topic, that topic's share and its entropy.

    ``topic_ownership`` is the fraction of the main topic's corpus-wide mass contributed by the
    group, which helps identify topics driven by a single author.
    """
    group_sums = materialize(
        scored.filter("has_signal")
        .groupBy(group_col)
        .agg(
            F.count("*").alias("n_articles"),
            sum_by_topic("mixture", num_topics).alias("sums"),
        )
    )
    totals = group_sums.agg(sum_by_topic("sums", num_topics)).scalar()
    main_topic = dominant_topic("sums")
    main_mass = F.array_max("sums")
    return group_sums.select(
        group_col,
        "n_articles",
        main_topic.alias("main_topic"),
        (main_mass / F.col("n_articles")).alias("main_share"),
        entropy(F.transform("sums", lambda mass: mass / F.col("n_articles"))).alias(
            "entropy"
        ),
        (main_mass / F.get(totals, main_topic)).alias("topic_ownership"),
    )


def compute_cooccurrence(scored: DataFrame, min_probability: float = 0.1) -> DataFrame:
    """Count pairs of topics that co-occur in documents and compute their ``lift``.

    A document contains at most ``1 / min_probability`` topics, and documents with the same set of
    topics are aggregated before pairs are generated.
    """
    present_topics = F.transform(
        "mixture", lambda share, topic: F.when(share >= min_probability, topic)
    )
    topic_set_counts = materialize(
        scored.filter("has_signal")
        .groupBy(F.array_compact(present_topics).alias("topics"))
        .count()
    )
    pairs = (
        topic_set_counts.withColumn("topic_a", F.explode("topics"))
        .withColumn("topic_b", F.explode("topics"))
        .groupBy("topic_a", "topic_b")
        .agg(F.sum("count").alias("n_both"))
    )
    # No pair is more frequent than a topic's self-pair, so the maximum is its document count.
    marginal_counts = {
        f"n_{side}": F.max("n_both").over(Window.partitionBy(f"topic_{side}"))
        for side in "ab"
    }
    total = topic_set_counts.agg(F.sum("count")).scalar()
    return (
        pairs.withColumns(marginal_counts)
        .filter(F.col("topic_a") < F.col("topic_b"))
        .withColumn("lift", F.col("n_both") / F.col("n_a") * total / F.col("n_b"))
    )


def count_topic_transitions(
    corpus: DataFrame, previous: TopicModel, current: TopicModel
) -> DataFrame:
    """Count documents by their dominant topics under two models, using -1 for no signal."""
    spark = corpus.sparkSession
    mixtures = corpus.select(
        infer_mixture(spark, previous).alias("previous"),
        infer_mixture(spark, current).alias("current"),
    )
    topic_cols = [
        F.when(F.array_max(name) > 0, dominant_topic(name))
        .otherwise(-1)
        .alias(f"{name}_topic")
        for name in mixtures.columns
    ]
    previous_topic_total = F.sum("n_articles").over(
        Window.partitionBy("previous_topic")
    )
    return (
        mixtures.groupBy(*topic_cols)
        .agg(F.count("*").alias("n_articles"))
        .withColumn("share", F.col("n_articles") / previous_topic_total)
    )


def estimate_dominance(
    corpus: DataFrame, model: TopicModel, key: str, fraction: float, seed: int
) -> DataFrame:
    """Estimate each topic's dominance from a deterministic sample based on a hash of the key.

    Unsampled documents are kept with null tokens, so a single pass counts the whole corpus while
    running inference only on the sample.
    """
    in_sample = is_sampled(fraction, F.col(key), F.lit(seed))
    mixture = infer_mixture(
        corpus.sparkSession, model, F.when(in_sample, F.col("tokens"))
    )
    counts = (
        corpus.select(F.when(in_sample, dominant_topic(mixture)).alias("topic_id"))
        .groupBy("topic_id")
        .agg(F.count("*").alias("n_dominant"))
        .join(
            generate_topic_ids(corpus.sparkSession, model.num_topics),
            "topic_id",
            "full",
        )
        .fillna(0, "n_dominant")
    )
    has_topic = F.col("topic_id").isNotNull()
    global_window = Window.partitionBy()
    sample_size = F.sum(F.when(has_topic, F.col("n_dominant"))).over(global_window)
    return counts.select(
        "topic_id",
        F.sum("n_dominant").over(global_window).alias("n_corpus"),
        sample_size.alias("n_sampled"),
        "n_dominant",
        F.coalesce(F.try_divide("n_dominant", sample_size), F.lit(0.0)).alias("share"),
    ).filter(has_topic)
