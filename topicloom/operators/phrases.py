"""Detect collocations: bigrams that occur far more often than expected by chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions.text import Tokenizer, words
from topicloom.operators.corpus import filter_by_length
from topicloom.operators.vocabulary import compute_term_statistics
from topicloom.plans.layout import prepare_for_skew_join, with_pushdown_barrier
from topicloom.plans.storage import store


def find_frequent_phrases(
    documents: DataFrame, tokenizer: Tokenizer, min_npmi: float = 0.5
) -> DataFrame:
    """Return each ``phrase`` that meets both the ``min_df`` and ``min_npmi`` thresholds.

    ``npmi`` is normalized pointwise mutual information (Bouma, 2009): 0 for independent words, and
    1 for words that only occur together. ``tf`` and ``df`` are computed as for single terms.
    """
    counts = store(compute_term_statistics(_extract_bigrams(documents, tokenizer)))
    phrases = counts.filter(F.col("df") >= tokenizer.config.min_df)
    for word_col, index in (("first", 1), ("second", -1)):
        word = F.substring_index("term", " ", index)
        totals = counts.groupBy(word.alias(word_col)).agg(
            F.sum("tf").cast("double").alias(f"n_{word_col}")
        )
        phrases = phrases.withColumn(word_col, word).join(
            prepare_for_skew_join(totals), word_col
        )
    npmi = F.expr(
        "if(tf = pairs, 1, ln(tf * pairs / (n_first * n_second)) / ln(pairs / tf))"
    )
    return (
        phrases.withColumn(
            "pairs", counts.agg(F.sum("tf").cast("double")).scalar()
        ).select(F.col("term").alias("phrase"), "tf", "df", npmi.alias("npmi"))
        # Round to nine decimals so floating-point error does not drop values at the threshold.
        .filter(F.round("npmi", 9) >= min_npmi)
    )


def _extract_bigrams(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return the corpus with bigrams as its ``tokens``. Bigrams never span a dropped word."""

    def mask_dropped_words(cleaned: Column) -> Column:
        outcomes = tokenizer.word_outcomes(cleaned)
        return F.zip_with(
            cleaned, outcomes, lambda word, outcome: F.when(outcome == "kept", word)
        )

    texts = filter_by_length(documents, tokenizer.config).select(
        words("text").alias("cleaned")
    )
    bigrams = F.transform(
        "kept", lambda word, i: F.concat(word, F.lit(" "), F.get("kept", i + 1))
    )
    corpus = with_pushdown_barrier(texts, "kept", mask_dropped_words(F.col("cleaned")))
    corpus = corpus.filter(
        F.size(F.array_compact("kept")) >= tokenizer.config.min_tokens
    )
    return with_pushdown_barrier(corpus, "tokens", F.array_compact(bigrams))
