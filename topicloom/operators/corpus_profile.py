"""Profile the effects of cleaning and filtering on a corpus to help tune their settings."""

from __future__ import annotations

from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.config import OPEN_VOCABULARY_CAP, OPTIONAL_SETTINGS, SETTING_MINIMUMS
from topicloom.functions.text import CLEANING_STEPS, Tokenizer, words
from topicloom.operators.corpus import (
    filter_by_length,
    funnel_counts,
    screen,
    with_tokens,
)
from topicloom.operators.vocabulary import choose_vocabulary, compute_term_statistics
from topicloom.plans.bounds import broadcast_if_small, collect_bounded
from topicloom.plans.layout import with_pushdown_barrier
from topicloom.plans.storage import store

FUNNEL_STAGES = ("loaded", "length_ok", "tokens_ok", "has_terms")
FILTER_SETTINGS = ["min_text_length", "max_text_length", "min_tokens"]
MAX_FILTER_VARIANTS = 10_000


def compute_filter_funnel(
    documents: DataFrame, tokenizer: Tokenizer, key: str
) -> DataFrame:
    """Return the remaining count, dropped count and percent retained for each of ``FUNNEL_STAGES``."""
    config = tokenizer.config
    screened = store(screen(documents.select(key, "text"), tokenizer))
    vocabulary = choose_vocabulary(
        compute_term_statistics(screened), config, _count_valid_documents(screened)
    )
    covered_count = (
        screened.select(key, F.explode("tokens").alias("term"))
        .join(
            broadcast_if_small(vocabulary, config.vocabulary_cap), "term", "left_semi"
        )
        .agg(F.count_distinct(key))
    )
    counts = screened.agg(*funnel_counts()).withColumn(
        "has_terms", covered_count.scalar()
    )
    stage_rows = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.lit(position).alias("position"),
            F.col(stage).alias("n_rows"),
            (F.col(prev_stage) - F.col(stage)).alias("n_dropped"),
            percent(F.col(stage), F.col("loaded")).alias("retention_pct"),
        )
        for position, (prev_stage, stage) in enumerate(
            pairwise(("loaded", *FUNNEL_STAGES)), start=1
        )
    ]
    return counts.select(F.inline(F.array(*stage_rows)))


def compute_retention_by_group(
    documents: DataFrame, tokenizer: Tokenizer, group_col: str
) -> DataFrame:
    """Count each group's documents by filter outcome and compute the percentage of valid length."""
    outcomes = {
        "n_null": "missing",
        "n_short": "too_short",
        "n_long": "too_long",
        "n_few_tokens": "few_tokens",
        "n_kept": "kept",
    }
    counts = [
        F.count_if(F.col("outcome") == value).alias(name)
        for name, value in outcomes.items()
    ]
    valid_length_count = F.col("n_few_tokens") + F.col("n_kept")
    return (
        screen(documents, tokenizer)
        .groupBy(group_col)
        .agg(F.count("*").alias("n_articles"), *counts)
        .withColumn("retention_pct", percent(valid_length_count, F.col("n_articles")))
    )


def measure_cleaning_effects(documents: DataFrame) -> DataFrame:
    """Count the texts changed by each cleaning step and the characters before and after it."""
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text_0"))
    step_metrics = []
    for position, step in enumerate(CLEANING_STEPS, start=1):
        before = F.col(f"text_{position - 1}")
        after = F.col(f"text_{position}")
        texts = texts.withColumn(f"text_{position}", step(before))
        step_metrics.append(
            F.struct(
                F.lit(step.__name__).alias("step"),
                F.lit(position).alias("position"),
                F.count_if(before != after).alias("n_changed"),
                F.coalesce(F.sum(F.length(before)), F.lit(0)).alias("chars_before"),
                F.coalesce(F.sum(F.length(after)), F.lit(0)).alias("chars_after"),
            )
        )
    return texts.agg(F.array(*step_metrics).alias("steps")).select(F.inline("steps"))


def count_stop_word_hits(
    documents: DataFrame, tokenizer: Tokenizer, stop_words: DataFrame
) -> DataFrame:
    """Add counts of removed occurrences and affected documents to each ``word`` in ``stop_words``."""
    length_filtered = filter_by_length(documents, tokenizer.config)
    removed_tokens = with_pushdown_barrier(
        length_filtered, "tokens", tokenizer.stopped_words("text")
    )
    hits = compute_term_statistics(removed_tokens).toDF(
        "word", "n_removed", "n_articles"
    )
    return stop_words.join(hits, "word", "left").fillna(0, ["n_removed", "n_articles"])


def summarize_stop_lists(
    documents: DataFrame, tokenizer: Tokenizer, stop_words: DataFrame
) -> DataFrame:
    """Summarize the size and usage of each stop word list. A null ``lang`` denotes their union."""
    line_counts = stop_words.groupingSets(
        [("lang", "word"), ("word",)], "lang", "word"
    ).count()
    return (
        count_stop_word_hits(documents, tokenizer, line_counts)
        .groupBy("lang")
        .agg(
            F.sum("count").alias("n_lines"),
            F.count("*").alias("n_words"),
            F.count_if(F.col("n_removed") == 0).alias("n_unused"),
            F.sum("n_removed").alias("n_removed"),
        )
    )


def word_outcomes(
    documents: DataFrame, tokenizer: Tokenizer, group_col: str
) -> DataFrame:
    """Count words, distinct words and documents by group and ``Tokenizer.word_outcomes`` outcome.

    The first word with each outcome in a document is flagged. Summing the flags counts documents
    without shuffling their keys.
    """
    length_filtered = filter_by_length(documents, tokenizer.config)
    return (
        with_pushdown_barrier(length_filtered, "words", words("text"))
        .withColumn("outcomes", tokenizer.word_outcomes("words"))
        .withColumn("firsts", F.transform(F.array_distinct("outcomes"), _first_place))
        .select("*", F.posexplode_outer("outcomes").alias("place", "outcome"))
        .filter(F.col("place").isNotNull())
        .groupBy(group_col, "outcome", F.get("words", F.col("place")))
        .agg(
            F.count("*").alias("pieces"),
            F.count_if(F.array_contains("firsts", F.col("place"))).alias("marks"),
        )
        .groupBy(group_col, "outcome")
        .agg(
            F.sum("pieces").alias("n_pieces"),
            F.count("*").alias("n_distinct"),
            F.sum("marks").alias("n_articles"),
        )
    )


def preview_runs(
    configs: DataFrame, documents: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Validate a table of run configs and compute corpus and vocabulary sizes for each valid one.

    Texts are tokenized once for all configs. Each document is tagged with the filter variants it
    passes, and terms are aggregated by tag before the counts are exploded to one row per variant.
    """
    flagged_configs = configs.withColumn("valid", _is_valid_config(configs))
    valid_configs = flagged_configs.filter("valid")
    variants = collect_bounded(
        valid_configs.select(*FILTER_SETTINGS).distinct(),
        MAX_FILTER_VARIANTS,
        "different text filters",
    )
    variant_array = F.expr(
        f"array({', '.join(f'struct{tuple(row)}' for row in variants)})"
    ).cast(f"array<struct<{', '.join(f'{name}:int' for name in FILTER_SETTINGS)}>>")
    runs = valid_configs.withColumn(
        "variant", F.array_position(variant_array, F.struct(*FILTER_SETTINGS)) - 1
    )

    def passes_filters(variant: Column) -> Column:
        is_valid_length = F.col("chars").between(
            variant.min_text_length, variant.max_text_length
        )
        return is_valid_length & (F.size("tokens") >= variant.min_tokens)

    texts = documents.filter(F.col("text").isNotNull()).withColumn(
        "chars", F.length("text")
    )
    tag = F.array_join(
        F.transform(
            variant_array, lambda v: F.when(passes_filters(v), "1").otherwise("0")
        ),
        "",
    )
    tagged = store(with_tokens(texts, tokenizer).select(tag.alias("tag"), "tokens"))

    corpus_sizes = (
        tagged.groupBy("tag")
        .agg(F.count("*").alias("docs"), F.sum(F.size("tokens")).alias("tokens"))
        .transform(_fan_out)
        .groupBy("variant")
        .agg(F.sum("docs").alias("num_docs"), F.sum("tokens").alias("num_tokens"))
    )
    candidate_counts = (
        _fan_out(compute_term_statistics(tagged, ["tag"]))
        .groupBy("variant", "term")
        .agg(F.sum("df").alias("df"))
        .groupBy("variant", "df")
        .count()
        .join(runs, "variant")
        .filter(F.col("df") >= F.col("min_df"))
        .groupBy("config_name")
        .agg(F.sum("count").alias("candidates"))
    )
    vocabulary_cap = F.coalesce("vocab_size", F.lit(OPEN_VOCABULARY_CAP))
    run_sizes = (
        runs.join(corpus_sizes, "variant", "left")
        .join(candidate_counts, "config_name", "left")
        .fillna(0, ["num_docs", "num_tokens", "candidates"])
        .withColumn("num_terms", F.least("candidates", vocabulary_cap))
        .select(
            "config_name", "valid", "num_docs", "num_tokens", "num_terms", "num_topics"
        )
    )
    invalid_configs = flagged_configs.filter(~F.col("valid")).select(
        "config_name", "valid"
    )
    return run_sizes.unionByName(invalid_configs, allowMissingColumns=True)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator``, or 0 for a zero denominator or null input."""
    return F.coalesce(F.try_divide(100.0 * numerator, denominator), F.lit(0.0))


def _count_valid_documents(screened: DataFrame) -> Column:
    return screened.agg(F.count("tokens")).scalar()


def _first_place(outcome: Column) -> Column:
    return F.array_position("outcomes", outcome) - 1


def _fan_out(tagged: DataFrame) -> DataFrame:
    """Return one row for each ``variant`` whose flag in the ``tag`` string is '1'."""
    flags = tagged.select(
        "*", F.posexplode(F.split("tag", "")).alias("variant", "flag")
    )
    return flags.filter(F.col("flag") == "1")


def _is_valid_config(configs: DataFrame) -> Column:
    """Build a predicate that applies ``RunConfig`` validation to a config table's size settings."""
    required_cols = [name for name in configs.columns if name not in OPTIONAL_SETTINGS]
    rules = [
        *(F.col(name).isNotNull() for name in required_cols),
        *(
            F.col(name).isNull() | (F.col(name) >= minimum)
            for name, minimum in SETTING_MINIMUMS.items()
        ),
        F.col("min_text_length") <= F.col("max_text_length"),
    ]
    return reduce(and_, rules)
