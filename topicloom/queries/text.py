"""Text cleaning, tokenization and filtering, with reports on what each step removes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions import text
from topicloom.operators import corpus_profile, sketches
from topicloom.operators.corpus import filter_by_length, with_tokens
from topicloom.queries.inputs import ARTICLE_KEY, EncyclopediaDataset
from topicloom.sources.stop_words import select_configured_entries, merge_stop_lists

REPORTED_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def length_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the articles whose raw text is non-null and within the configured length bounds."""
    dataset = EncyclopediaDataset(spark, folder)
    valid_articles = filter_by_length(dataset.table("articles"), dataset.config)
    return valid_articles.select(
        ARTICLE_KEY, "title", F.length("text").alias("n_chars")
    )


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Lowercase each article and strip URLs, tags, punctuation, digits and extra whitespace."""
    articles = EncyclopediaDataset(spark, folder).texts()
    return articles.select(ARTICLE_KEY, text.clean("text").alias("cleaned"))


def cleaning_step_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Count the articles changed and characters removed by each cleaning step."""
    return corpus_profile.measure_cleaning_effects(
        EncyclopediaDataset(spark, folder).texts()
    )


def strip_urls_and_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Lowercase raw web pages, strip URLs and tags, and count how many of each were removed."""
    return (
        EncyclopediaDataset(spark, folder)
        .texts("pages")
        .withColumn("lowered", text.lower_case("html"))
        .withColumn("unlinked", text.strip_urls("lowered"))
        .select(
            "page_id",
            text.strip_tags("unlinked").alias("stripped"),
            text.count_urls("lowered").alias("n_urls"),
            text.count_tags("unlinked").alias("n_tags"),
        )
    )


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Return each article's tokens in order, space-separated, without the article length filter."""
    dataset = EncyclopediaDataset(spark, folder)
    return with_tokens(dataset.texts(), dataset.tokenizer).select(
        ARTICLE_KEY,
        F.array_join("tokens", " ").alias("tokens"),
        F.size("tokens").alias("n_tokens"),
    )


def min_token_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return token counts for the articles that pass the length and minimum token filters."""
    corpus = EncyclopediaDataset(spark, folder).corpus()
    return corpus.select(
        ARTICLE_KEY,
        F.size("tokens").alias("n_tokens"),
        F.size(F.array_distinct("tokens")).alias("n_distinct"),
    )


def stopword_union(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct words in the configured stop lists, with their lines in each list."""
    dataset = EncyclopediaDataset(spark, folder)
    return merge_stop_lists(dataset.table("stop_words"), dataset.config.stop_languages)


def stopword_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Count each stop word's matches in the articles, with zeros for words that never match."""
    dataset = EncyclopediaDataset(spark, folder)
    stop_words = stopword_union(spark, folder).select("word")
    return corpus_profile.count_stop_word_hits(
        dataset.texts(), dataset.tokenizer, stop_words
    )


def stopword_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Report the size and removal counts of each stop list and of their union (null ``lang``)."""
    dataset = EncyclopediaDataset(spark, folder)
    entries = select_configured_entries(
        dataset.table("stop_words"), dataset.config.stop_languages
    )
    return corpus_profile.summarize_stop_lists(
        dataset.texts(), dataset.tokenizer, entries
    )


def token_length_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Break down words by language and filter outcome: too short, too long, stop word or kept."""
    dataset = EncyclopediaDataset(spark, folder)
    return corpus_profile.word_outcomes(dataset.texts(), dataset.tokenizer, "lang")


def corpus_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count articles after loading, after each filter, and with at least one vocabulary term."""
    dataset = EncyclopediaDataset(spark, folder)
    return corpus_profile.compute_filter_funnel(
        dataset.texts(), dataset.tokenizer, ARTICLE_KEY
    )


def retention_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count the articles dropped by the filters, by creator and reason."""
    dataset = EncyclopediaDataset(spark, folder)
    return corpus_profile.compute_retention_by_group(
        dataset.texts(), dataset.tokenizer, "creator_id"
    )


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each stored config and report the data sizes its run would have, without training."""
    dataset = EncyclopediaDataset(spark, folder)
    return corpus_profile.preview_runs(
        dataset.table("run_configs"), dataset.texts(), dataset.tokenizer
    )


def approx_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of text length and token count, for choosing the filter bounds."""
    dataset = EncyclopediaDataset(spark, folder)
    tokenized = with_tokens(dataset.texts(), dataset.tokenizer)
    return sketches.estimate_length_quantiles(tokenized, REPORTED_PERCENTILES)
