"""Evaluate topics against a corpus: coherence, term relevance and label agreement."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicloom.functions.mixtures import dominant_topic
from topicloom.model import TopicModel
from topicloom.operators.inference import infer_mixture
from topicloom.operators.topics import top_terms, explode_topic_masses, with_weights
from topicloom.plans.bounds import broadcast_if_small
from topicloom.plans.layout import top_n_per_group
from topicloom.plans.storage import materialize

# Each rank uses one bit of a 64-bit mask.
MAX_COHERENCE_TERMS = 62


def compute_coherence(
    corpus: DataFrame,
    terms: DataFrame,
    key: str,
    per_topic: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the mean UMass coherence (Mimno et al., 2011) of each topic's top terms.

    Higher is better. The score averages ``ln((D(a, b) + 1) / D(a))`` over the ``n_pairs`` pairs
    whose higher-ranked term ``a`` occurs in the corpus, where D is the document count. ``n_absent``
    counts top terms that never occur. Each document is reduced to one bitmask of ranks per topic,
    and identical masks are aggregated before pairs are generated, so the number of pairs does not
    grow with the corpus.
    """
    if per_topic > MAX_COHERENCE_TERMS:
        raise ValueError(
            f"Coherence takes at most {MAX_COHERENCE_TERMS} terms per topic"
        )
    topic_keys = [*by, "topic_id"]
    ranked_terms = materialize(
        top_terms(terms, per_topic, by).select(*topic_keys, "rank", "term")
    )
    ranks = F.filter(
        F.lit(list(range(1, per_topic + 1))), lambda rank: F.getbit("bits", rank) == 1
    )
    cooccurrences = (
        corpus.select(key, F.explode("tokens").alias("term"))
        .join(broadcast_if_small(ranked_terms), "term")
        .groupBy(key, *topic_keys)
        .agg(F.bit_or(F.expr("shiftleft(1L, rank)")).alias("bits"))
        .groupBy(*topic_keys, "bits")
        .count()
        .withColumn("a", F.explode(ranks))
        .withColumn("b", F.explode(ranks))
        .filter(F.col("a") <= F.col("b"))
        .groupBy(*topic_keys, "a", "b")
        .agg(F.sum("count").alias("documents"))
    )
    # Row (a, a) holds D(a). A pair that never co-occurs adds ln(0 + 1) = 0, so it needs no row.
    is_diagonal = F.col("a") == F.col("b")
    pair_count = F.when(is_diagonal, F.col("n_terms") - F.col("a")).otherwise(0)
    log_sum = F.when(is_diagonal, -pair_count * F.log("documents")).otherwise(
        F.log1p("documents")
    )
    return (
        ranked_terms.groupBy(*topic_keys)
        .agg(F.count("*").alias("n_terms"))
        .join(cooccurrences, topic_keys, "left")
        .groupBy(*topic_keys)
        .agg(
            F.sum(pair_count).cast("int").alias("n_pairs"),
            F.try_divide(F.sum(log_sum), F.sum(pair_count)).alias("coherence"),
            (F.max("n_terms") - F.count_if(is_diagonal)).cast("int").alias("n_absent"),
        )
    )


def rank_terms_by_relevance(
    corpus: DataFrame, terms: DataFrame, per_topic: int, relevance_lambda: float = 0.6
) -> DataFrame:
    """Rank one model's terms by relevance (Sievert and Shirley, 2014).

    ``lift`` is a term's weight in the topic divided by its share of all corpus tokens, and
    ``relevance`` is a weighted average of ``ln(weight)`` and ``ln(lift)``. Terms missing from the
    corpus are excluded.
    """
    vocabulary = broadcast_if_small(terms.select("term", "term_id"))
    # Out-of-vocabulary tokens are grouped under a null term_id, so they only count toward the total.
    shares = (
        corpus.select(F.explode("tokens").alias("term"))
        .join(vocabulary, "term", "left")
        .groupBy("term_id")
        .count()
        .withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy()))
    )
    scored = (
        with_weights(explode_topic_masses(terms), terms)
        .join(shares, "term_id")
        .withColumn("lift", F.col("weight") / F.col("share"))
        .withColumn(
            "relevance",
            relevance_lambda * F.log("weight") + (1 - relevance_lambda) * F.log("lift"),
        )
        .withColumn("compared", F.round("relevance", 9))
    )
    ranked = top_n_per_group(
        scored, ["topic_id"], [F.desc("compared"), "term"], per_topic
    )
    return ranked.select("topic_id", "rank", "term", "weight", "lift", "relevance")


def compute_label_agreement(
    corpus: DataFrame, models: Mapping[str, TopicModel], label_col: str
) -> DataFrame:
    """Compute the ``purity`` and ``nmi`` of dominant topics against labels, per ``model_name``.

    Only labeled documents with signal are included and counted in ``n_articles``; a model with none
    produces no row. ``nmi`` is mutual information normalized by the mean of the two entropies.
    """
    spark = corpus.sparkSession
    mixtures = [
        F.struct(
            F.lit(name).alias("model_name"),
            infer_mixture(spark, model).alias("mixture"),
        )
        for name, model in models.items()
    ]
    contingency_table = (
        corpus.filter(F.col(label_col).isNotNull())
        .select(F.col(label_col).alias("label"), F.inline(F.array(*mixtures)))
        .filter(F.array_max("mixture") > 0)
        .groupBy("model_name", dominant_topic("mixture").alias("topic"), "label")
        .count()
    )
    return compute_contingency_scores(contingency_table, "model_name")


def compute_contingency_scores(contingency_table: DataFrame, by: str) -> DataFrame:
    """Compute ``purity`` and ``nmi`` from counts of non-null ``topic`` and ``label`` pairs."""
    grouping_sets = [(by, "topic", "label"), (by, "topic"), (by, "label")]
    counts = contingency_table.groupingSets(grouping_sets, by, "topic", "label").agg(
        F.sum("count").alias("n"), F.max("count").alias("commonest")
    )
    is_topic_marginal = F.col("label").isNull()
    is_label_marginal = F.col("topic").isNull()
    total = F.sum(F.when(is_topic_marginal, F.col("n")))

    def entropy(condition: Column) -> Column:
        return F.log(total) - F.sum(F.when(condition, F.col("n") * F.log("n"))) / total

    entropy_sum = entropy(is_topic_marginal) + entropy(is_label_marginal)
    nmi = (
        2
        * (entropy_sum - entropy(~is_topic_marginal & ~is_label_marginal))
        / entropy_sum
    )
    is_nmi_defined = F.count_if(is_topic_marginal | is_label_marginal) > 2
    return counts.groupBy(by).agg(
        total.alias("n_articles"),
        (F.sum(F.when(is_topic_marginal, F.col("commonest"))) / total).alias("purity"),
        F.when(is_nmi_defined, F.least(F.greatest(nmi, F.lit(0.0)), F.lit(1.0))).alias(
            "nmi"
        ),
    )
