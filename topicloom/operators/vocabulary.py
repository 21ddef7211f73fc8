"""Compute term statistics and build a vocabulary that is independent of input partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.config import RunConfig
from topicloom.plans.layout import top_n_per_group
from topicloom.plans.storage import store

# Sentinel term added once per document, so its df is the corpus size. Real tokens are never empty.
DOC_COUNT_TERM = ""


def term_frequencies(corpus: DataFrame, *keep: str) -> DataFrame:
    """Return one row per document and distinct token: ``keep`` columns, ``term`` and count ``tf``.

    Counts are the run lengths of the sorted ``tokens``, so no document key or shuffle is needed.
    Grouping by document and term instead would shuffle nearly the whole corpus.
    """
    sorted_tokens = F.col("ordered")
    run_ends = F.filter(
        F.sequence(F.lit(1), F.size(sorted_tokens)),
        lambda end: ~F.get(sorted_tokens, end - 1).eqNullSafe(
            F.get(sorted_tokens, end)
        ),
    )
    run_start = F.coalesce(F.get("run_ends", F.col("run") - 1), F.lit(0))
    return (
        corpus.filter(F.size("tokens") > 0)
        .select(*keep, F.sort_array("tokens").alias("ordered"))
        .withColumn("run_ends", run_ends)
        # posexplode_outer stops Catalyst from adding a filter that would compute run_ends twice.
        .select("*", F.posexplode_outer("run_ends").alias("run", "run_end"))
        .select(
            *keep,
            F.get(sorted_tokens, F.col("run_end") - 1).alias("term"),
            (F.col("run_end") - run_start).cast("long").alias("tf"),
        )
    )


def compute_term_statistics(corpus: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each term's total frequency ``tf`` and document frequency ``df``.

    Partial aggregation runs before the single shuffle, so even a term found in every document
    shuffles only one row per task.
    """
    return (
        term_frequencies(corpus, *by)
        .groupBy(*by, "term")
        .agg(F.sum("tf").alias("tf"), F.count("*").alias("df"))
    )


def merge_term_statistics(statistics: DataFrame) -> DataFrame:
    """Merge per-group ``compute_term_statistics`` output into corpus-wide statistics."""
    return statistics.groupBy("term").agg(
        F.sum("tf").alias("tf"), F.sum("df").alias("df")
    )


def with_doc_count_term(corpus: DataFrame) -> DataFrame:
    """Append ``DOC_COUNT_TERM`` to ``tokens`` so that counting terms also counts documents."""
    return corpus.withColumn(
        "tokens", F.concat("tokens", F.array(F.lit(DOC_COUNT_TERM)))
    )


def compute_term_statistics_and_doc_count(
    corpus: DataFrame, min_df: int
) -> tuple[DataFrame, int]:
    """Compute statistics for terms with ``df >= min_df`` and the document count in one pass."""
    is_doc_count = F.col("term") == DOC_COUNT_TERM
    counts = store(
        compute_term_statistics(with_doc_count_term(corpus)).filter(
            is_doc_count | (F.col("df") >= min_df)
        )
    )
    return counts.filter(~is_doc_count), sum(
        row.df for row in counts.filter(is_doc_count).collect()
    )


def choose_vocabulary(
    statistics: DataFrame,
    config: RunConfig,
    num_docs: Column | int | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Select the most frequent terms within the ``df`` bounds and assign each a ``term_id``.

    Ties are broken by term in ascending order. In MLlib's CountVectorizer, tie-breaking depends on
    partitioning, which affects both the ids and which terms fit under the vocabulary cap.
    ``num_docs`` is required only for ``max_df``.
    """
    candidates = statistics.filter(F.col("df") >= config.min_df)
    if config.apply_max_df:
        if num_docs is None:
            raise ValueError("Applying max_df needs the number of documents")
        # Compare df / num_docs: unlike max_df * num_docs, it matches exactly at the threshold.
        candidates = candidates.filter(
            F.try_divide("df", F.lit(num_docs)) <= config.max_df
        )
    ranked = top_n_per_group(
        candidates, by, [F.desc("tf"), "term"], config.vocabulary_cap
    )
    return ranked.select((F.col("rank") - 1).alias("term_id"), *statistics.columns)


def inverse_document_frequency(doc_freq: Column, num_docs: Column | int) -> Column:
    """Return the smoothed IDF, ``ln((N + 1) / (df + 1))``, which is 0 for a term in every document."""
    return F.log((F.lit(num_docs) + 1.0) / (doc_freq + 1.0))


def fit_vocabulary(
    corpus: DataFrame,
    config: RunConfig,
    num_docs: int,
    statistics: DataFrame | None = None,
) -> DataFrame:
    """Build a corpus vocabulary with columns ``term_id``, ``term``, ``tf``, ``df`` and ``idf``.

    Pass ``statistics`` to reuse precomputed output from ``compute_term_statistics``.
    """
    statistics = compute_term_statistics(corpus) if statistics is None else statistics
    vocabulary = choose_vocabulary(statistics, config, num_docs)
    return vocabulary.withColumn(
        "idf", inverse_document_frequency(F.col("df"), num_docs)
    )
