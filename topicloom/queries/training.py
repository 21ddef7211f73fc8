"""Topic model training and model selection on the article corpus."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.config import RunConfig
from topicloom.functions.dates import utc_date
from topicloom.jobs.scoring import compare_with_saved
from topicloom.operators import model_selection
from topicloom.operators.features import PreparedCorpus
from topicloom.operators.grouped_training import train_by_group
from topicloom.operators.inference import score
from topicloom.operators.themes import merge_topics_into_themes
from topicloom.operators.topic_matching import build_topic_lineage
from topicloom.operators.topics import top_terms
from topicloom.operators.training import train
from topicloom.operators.vocabulary import (
    merge_term_statistics,
    compute_term_statistics,
)
from topicloom.plans.storage import store
from topicloom.queries.inputs import ARTICLE_KEY, EncyclopediaDataset, is_held_out
from topicloom.sources.model_store import ModelBundle, save_model

# Corpus slices can be small, so all slices use larger mini-batches and a higher learning rate.
SLICE_CONFIG = RunConfig(subsampling_rate=0.2, learning_offset=1.0, terms_per_topic=10)


def lda_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Train a 20-topic model on TF-IDF weights and return each topic's top terms."""
    return _train_topics(EncyclopediaDataset(spark, folder))


def lda_topics_on_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Train on raw term counts, the standard LDA input, and return each topic's top terms."""
    return _train_topics(
        EncyclopediaDataset(spark, folder, RunConfig(weighting="count"))
    )


def lda_doc_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model and return each article's topic probabilities, flagging the dominant topic."""
    dataset = EncyclopediaDataset(spark, folder)
    corpus = dataset.prepared_corpus()
    return (
        score(corpus.documents, train(corpus, dataset.config))
        .drop("probability")
        .select("*", F.posexplode("mixture").alias("topic_id", "probability"))
        .withColumn("is_dominant", F.col("topic_id") == F.col("dominant_topic"))
        .select(ARTICLE_KEY, "topic_id", "probability", "is_dominant", "has_signal")
    )


def model_roundtrip(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train, save and reload a model, then compare its scores on raw text with the original's."""
    dataset = EncyclopediaDataset(spark, folder, output=output)
    corpus = dataset.prepared_corpus()
    model = train(corpus, dataset.config)
    loaded = save_model(
        spark, ModelBundle(model, dataset.tokenizer), dataset.output_path("model")
    )
    return compare_with_saved(
        score(corpus.documents, model), dataset.texts(), loaded, ARTICLE_KEY
    )


def heldout_topic_count_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare models with 10, 20 and 40 topics by likelihood on a 20% holdout set."""
    dataset = EncyclopediaDataset(spark, folder)
    return model_selection.sweep_topic_counts(
        dataset.corpus(), dataset.config, ARTICLE_KEY, (10, 20, 40), is_held_out()
    )


def lda_best_of_restarts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train with three seeds, save the highest-likelihood model and report topic stability."""
    dataset = EncyclopediaDataset(spark, folder, output=output)
    seeds = range(dataset.config.seed, dataset.config.seed + 3)
    best_seed, best_model, report = model_selection.train_best_of_restarts(
        dataset.prepared_corpus(), dataset.config, seeds
    )
    tokenizer = replace(
        dataset.tokenizer, config=replace(dataset.config, seed=best_seed)
    )
    save_model(spark, ModelBundle(best_model, tokenizer), dataset.output_path("model"))
    return report


def lda_convergence_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Report model fit at 5, 10, 25 and 50 iterations to check whether the default 25 suffice."""
    dataset = EncyclopediaDataset(spark, folder)
    return model_selection.trace_convergence(
        dataset.prepared_corpus(), dataset.config, (5, 10, 25, 50)
    )


def lda_subtopics_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Train a separate four-topic model per category and return each subtopic's top terms."""
    config = replace(SLICE_CONFIG, num_topics=4)
    corpus = (
        EncyclopediaDataset(spark, folder)
        .corpus()
        .filter(F.col("category").isNotNull())
    )
    documents = store(corpus.select(ARTICLE_KEY, "category", "tokens"))
    terms = train_by_group(documents, config, ARTICLE_KEY, "category")
    ranked = top_terms(
        terms, config.terms_per_topic, ["category", "num_docs", "vocab_size"]
    )
    return ranked.select(
        "category", "topic_id", "rank", "term", "weight", "num_docs", "vocab_size"
    )


def topic_evolution_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Train topics per article creation year and track their births, merges, splits and deaths.

    Each year is warm-started from a global model, so topic changes reflect changes in the text.
    """
    year = F.year(utc_date("created_at")).alias("year")
    documents = store(
        EncyclopediaDataset(spark, folder).corpus().select(ARTICLE_KEY, year, "tokens")
    )
    yearly_stats = store(compute_term_statistics(documents, ["year"]))
    corpus = PreparedCorpus.fit_stored(
        documents, SLICE_CONFIG, ARTICLE_KEY, merge_term_statistics(yearly_stats)
    )
    global_model = train(corpus, SLICE_CONFIG)
    terms = train_by_group(
        documents,
        SLICE_CONFIG,
        ARTICLE_KEY,
        "year",
        base=global_model,
        statistics=yearly_stats,
    )
    themes = merge_topics_into_themes(
        terms, score(documents, global_model), "year", global_model.num_topics
    )
    return build_topic_lineage(themes, "year", SLICE_CONFIG.terms_per_topic)


def _train_topics(dataset: EncyclopediaDataset) -> DataFrame:
    model = train(dataset.prepared_corpus(), dataset.config)
    return top_terms(
        model.to_frame(dataset.spark), dataset.config.terms_per_topic
    ).drop("term_id")
