"""Vocabulary coverage metrics for candidate settings and saved models."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.operators.vocabulary import term_frequencies, compute_term_statistics
from topicloom.plans.bounds import broadcast_if_small, collect_bounded
from topicloom.plans.layout import top_n_per_group
from topicloom.plans.storage import materialize, store
from topicloom.sources.model_tables import MAX_MODELS

# Each setting in a sweep uses one bit of a signed 64-bit mask.
MAX_SETTINGS = 63


def sweep_vocabulary_settings(
    corpus: DataFrame, key: str, min_dfs: Sequence[int], caps: Sequence[int]
) -> DataFrame:
    """Compute coverage metrics for each combination of ``min_df`` and ``vocab_cap``.

    Reports token coverage and the number of terms, document-term entries and empty documents.
    Each term gets a bitmask of the settings that include it, so a single join with the corpus
    finds the documents containing a vocabulary term for all settings at once.
    """
    settings = list(product(min_dfs, caps))
    if len(settings) > MAX_SETTINGS:
        raise ValueError(f"A sweep takes at most {MAX_SETTINGS} settings")
    corpus = store(corpus.select(key, "tokens"))
    num_docs, num_tokens = corpus.agg(F.count("*"), F.sum(F.size("tokens"))).first()

    candidates = (
        compute_term_statistics(corpus)
        .withColumn("min_df", F.explode(F.lit(sorted(set(min_dfs)))))
        .filter(F.col("df") >= F.col("min_df"))
    )
    bitmask = sum(
        F.when(
            (F.col("min_df") == min_df) & (F.col("rank") <= cap), 1 << bit
        ).otherwise(0)
        for bit, (min_df, cap) in enumerate(settings)
    )
    terms = materialize(
        top_n_per_group(candidates, ["min_df"], [F.desc("tf"), "term"], max(caps))
        .groupBy("term", "tf", "df")
        .agg(F.bit_or(bitmask.cast("long")).alias("bits"))
    )
    covered_documents = (
        corpus.select(key, F.explode("tokens").alias("term"))
        .join(broadcast_if_small(terms, len(min_dfs) * max(caps)), "term")
        .groupBy(key)
        .agg(F.bit_or("bits").alias("bits"))
    )

    def summarize_setting(bit: int, min_df: int, cap: int) -> Column:
        def mask_column(column: str) -> Column:
            return F.when(F.getbit("bits", F.lit(bit)) == 1, F.col(column))

        return F.struct(
            F.lit(min_df).alias("min_df"),
            F.lit(cap).alias("vocab_cap"),
            F.count(mask_column("term")).alias("n_terms"),
            F.coalesce(F.sum(mask_column("df")), F.lit(0)).alias("n_entries"),
            F.coalesce(F.sum(mask_column("tf")) / (num_tokens or 1), F.lit(0.0)).alias(
                "token_coverage"
            ),
            (num_docs - F.count(mask_column(key))).alias("n_empty"),
        )

    summaries = [
        summarize_setting(bit, *setting) for bit, setting in enumerate(settings)
    ]
    return (
        terms.unionByName(covered_documents, allowMissingColumns=True)
        .agg(F.array(*summaries).alias("settings"))
        .select(F.inline("settings"))
    )


def count_unknown_terms_by_group(
    corpus: DataFrame, vocabularies: DataFrame, key: str, group_col: str
) -> DataFrame:
    """Compute out-of-vocabulary (OOV) metrics per group for each ``model_name`` in ``vocabularies``.

    Reports OOV tokens (``n_unknown``), distinct OOV terms (``n_unknown_terms``), the OOV token rate
    (``unknown_share``) and documents with no in-vocabulary terms (``n_blind``). In-vocabulary counts
    are subtracted from group totals, so the long tail of OOV terms is counted once, not per model.
    """
    vocab_sizes = collect_bounded(
        vocabularies.groupBy("model_name").count(), MAX_MODELS, "saved models"
    )
    model_names = F.lit([row.model_name for row in vocab_sizes]).cast("array<string>")
    model_terms = broadcast_if_small(
        vocabularies.select("model_name", "term"),
        sum(row["count"] for row in vocab_sizes),
    )
    # Wrap the group column in a struct to make the join key null-safe.
    corpus = store(corpus.select(F.struct(group_col).alias("cell"), key, "tokens"))
    term_stats = store(compute_term_statistics(corpus, ["cell"]))

    totals = (
        corpus.groupBy("cell")
        .agg(
            F.count("*").alias("n_articles"), F.sum(F.size("tokens")).alias("n_tokens")
        )
        .join(
            term_stats.groupBy("cell").agg(F.count("*").alias("n_terms")),
            "cell",
            "left",
        )
        .withColumn("model_name", F.explode(model_names))
    )
    in_vocab_counts = (
        term_stats.join(model_terms, "term")
        .groupBy("model_name", "cell")
        .agg(F.sum("tf").alias("known_tokens"), F.count("*").alias("known_terms"))
    )
    covered_doc_counts = (
        term_frequencies(corpus, "cell", key)
        .join(model_terms, "term")
        .groupBy("model_name", "cell")
        .agg(F.count_distinct(key).alias("seen"))
    )
    oov_count = F.col("n_tokens") - F.col("known_tokens")
    return (
        totals.join(in_vocab_counts, ["model_name", "cell"], "left")
        .join(covered_doc_counts, ["model_name", "cell"], "left")
        .fillna(0)
        .select(
            "model_name",
            "cell.*",
            "n_articles",
            "n_tokens",
            oov_count.alias("n_unknown"),
            (F.col("n_terms") - F.col("known_terms")).alias("n_unknown_terms"),
            F.try_divide(oov_count, "n_tokens").alias("unknown_share"),
            (F.col("n_articles") - F.col("seen")).alias("n_blind"),
        )
    )
