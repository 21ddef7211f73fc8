"""Term statistics, vocabularies and TF-IDF features of the article corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.config import RunConfig
from topicloom.functions.dates import month_label, utc_month_number
from topicloom.operators import coverage, sketches
from topicloom.operators.features import (
    fit_term_weights,
    extract_keywords,
    compute_term_weights,
)
from topicloom.operators.phrases import find_frequent_phrases
from topicloom.operators.vocabulary import (
    choose_vocabulary,
    compute_term_statistics_and_doc_count,
    inverse_document_frequency,
    compute_term_statistics,
)
from topicloom.queries.inputs import ARTICLE_KEY, CURRENT_MODEL, EncyclopediaDataset
from topicloom.sources.exports import export_vocabulary


def term_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the corpus frequency and document frequency of every term, including rare ones."""
    return compute_term_statistics(EncyclopediaDataset(spark, folder).corpus())


def vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Select the most frequent terms that meet ``min_df``, indexed by frequency."""
    return choose_vocabulary(term_stats(spark, folder), RunConfig())


def vocabulary_max_df(spark: SparkSession, folder: str) -> DataFrame:
    """Build the vocabulary with a maximum document frequency to exclude boilerplate terms."""
    dataset = EncyclopediaDataset(spark, folder, RunConfig(apply_max_df=True))
    statistics, num_docs = compute_term_statistics_and_doc_count(
        dataset.corpus(), dataset.config.min_df
    )
    vocab = choose_vocabulary(statistics, dataset.config, num_docs)
    return vocab.withColumn("df_share", F.col("df") / num_docs)


def vocabulary_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the vocabulary with ``vocab_size`` unset, export it as JSON and read it back."""
    dataset = EncyclopediaDataset(spark, folder, RunConfig(vocab_size=None), output)
    vocab = choose_vocabulary(compute_term_statistics(dataset.corpus()), dataset.config)
    return export_vocabulary(vocab, dataset.output_path("vocabulary_json"))


def idf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the inverse document frequency of each vocabulary term."""
    dataset = EncyclopediaDataset(spark, folder)
    statistics, num_docs = compute_term_statistics_and_doc_count(
        dataset.corpus(), dataset.config.min_df
    )
    vocab = choose_vocabulary(statistics, dataset.config).drop("tf")
    return vocab.withColumn("idf", inverse_document_frequency(F.col("df"), num_docs))


def term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each article's bag of words over the vocabulary, one row per term."""
    return _fit_article_term_weights(spark, folder).drop("tfidf")


def tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the per-article TF-IDF weights used to train the model."""
    return _fit_article_term_weights(spark, folder).select(ARTICLE_KEY, "term", "tfidf")


def article_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the top five keywords of each article."""
    return extract_keywords(
        _fit_article_term_weights(spark, folder), ARTICLE_KEY, per_document=5
    )


def corpus_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent bigrams that are candidates for merging into single terms."""
    dataset = EncyclopediaDataset(spark, folder)
    return find_frequent_phrases(dataset.texts(), dataset.tokenizer)


def saved_model_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute features from the current model's vocabulary and IDF weights, without refitting."""
    dataset = EncyclopediaDataset(spark, folder)
    saved_vocab = dataset.models.only(CURRENT_MODEL).vocabularies
    return compute_term_weights(dataset.corpus(), saved_vocab, ARTICLE_KEY).drop("term")


def vocabulary_settings_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare token coverage and empty article counts across nine vocabulary settings."""
    corpus = EncyclopediaDataset(spark, folder).corpus()
    return coverage.sweep_vocabulary_settings(
        corpus, ARTICLE_KEY, min_dfs=(2, 5, 20), caps=(1_000, 5_000, 25_000)
    )


def vocabulary_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each saved model's out-of-vocabulary rate by article creation month."""
    dataset = EncyclopediaDataset(spark, folder)
    corpus = dataset.corpus().withColumn(
        "month", month_label(utc_month_number("created_at"))
    )
    return coverage.count_unknown_terms_by_group(
        corpus, dataset.models.vocabularies, ARTICLE_KEY, "month"
    )


def approx_distinct_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct terms per language and overall, for sizing a vocabulary."""
    return sketches.estimate_distinct_terms(
        EncyclopediaDataset(spark, folder).corpus(), "lang"
    )


def approx_frequent_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which terms make up at least 0.1% of all tokens, as stop word candidates."""
    return sketches.estimate_frequent_terms(
        EncyclopediaDataset(spark, folder).corpus(), min_share=0.001
    )


def _fit_article_term_weights(spark: SparkSession, folder: str) -> DataFrame:
    dataset = EncyclopediaDataset(spark, folder)
    return fit_term_weights(dataset.corpus(), dataset.config, ARTICLE_KEY)
