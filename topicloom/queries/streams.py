"""Streaming jobs that process all available input and return their output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.config import RunConfig
from topicloom.operators.corpus import select_corpus
from topicloom.operators.features import collect_vocabulary
from topicloom.operators.topics import top_terms
from topicloom.operators.training import initialize_model
from topicloom.queries.inputs import ARTICLE_KEY, CURRENT_MODEL, EncyclopediaDataset
from topicloom.sources.csv_corpus import DUMP_SCHEMA, land_dump_files, stream_csv_corpus
from topicloom.sources.files import Folder
from topicloom.sources.model_store import ModelBundle
from topicloom.streaming import feed
from topicloom.streaming.sinks import AppendSink, UpsertSink
from topicloom.streaming.training import TrainingSink


def stream_dump_tokenize(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Clean and tokenize CSV dump files as they land, appending to a token table."""
    dataset = EncyclopediaDataset(spark, folder, output=output)
    landing_dir = Folder(spark, dataset.output_path("landing"))
    dump_path = land_dump_files(
        dataset.texts("dump_records"), landing_dir, DUMP_SCHEMA.names
    )
    records = stream_csv_corpus(spark, dump_path, DUMP_SCHEMA)
    tokens = select_corpus(records, dataset.tokenizer).select(
        "id",
        "revision",
        F.array_join("tokens", " ").alias("tokens"),
        F.size("tokens").alias("n_tokens"),
    )
    return AppendSink(tokens, dataset.output_path("tokens")).catch_up().read()


def stream_edit_funnel(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count edits, late arrivals, deletes and edits that pass each filter, per day."""
    dataset = EncyclopediaDataset(spark, folder, output=output)
    daily_counts = feed.daily_funnel(dataset.feed(), dataset.tokenizer)
    return (
        UpsertSink(daily_counts, dataset.output_path("funnel"), ["day"])
        .catch_up()
        .read()
    )


def stream_new_terms(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Find the current model's out-of-vocabulary terms that meet the ``min_df`` threshold."""
    dataset = EncyclopediaDataset(spark, folder, output=output)
    vocabulary = dataset.models.only(CURRENT_MODEL).vocabularies
    counts = feed.unknown_term_counts(dataset.feed(), dataset.tokenizer, vocabulary)
    stored_counts = (
        UpsertSink(counts, dataset.output_path("new_terms"), ["term"]).catch_up().read()
    )
    return stored_counts.filter(F.col("df") >= dataset.config.min_df)


def stream_topic_scoring(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Assign a dominant topic to each valid edit using the current model."""
    dataset = EncyclopediaDataset(spark, folder, output=output)
    scores = feed.score_edits(dataset.feed(), dataset.current).select(
        "edit_id", ARTICLE_KEY, "dominant_topic", "probability", "has_signal"
    )
    return AppendSink(scores, dataset.output_path("scores")).catch_up().read()


def stream_topic_windows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Aggregate edits by topic over sliding seven-day event-time windows."""
    dataset = EncyclopediaDataset(spark, folder, output=output)
    windows = feed.topic_windows(dataset.feed(), dataset.current)
    sink = UpsertSink(
        windows, dataset.output_path("windows"), ["window_start", "topic_id"]
    )
    return sink.catch_up().read()


def stream_latest_topic(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert each edited page's latest state and topic, handling late and duplicate edits."""
    dataset = EncyclopediaDataset(spark, folder, output=output)
    pages = feed.latest_page_topics(dataset.feed(), dataset.current)
    return (
        UpsertSink(pages, dataset.output_path("page_topics"), [ARTICLE_KEY])
        .catch_up()
        .read()
    )


def stream_online_training(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train a new model on the feed with the current vocabulary and return its latest top terms."""
    # Each edit is processed only once, so use a low offset for a high initial learning rate.
    dataset = EncyclopediaDataset(spark, folder, RunConfig(learning_offset=1.0), output)
    vocabulary = collect_vocabulary(
        dataset.models.only(CURRENT_MODEL).vocabularies, dataset.config
    )
    initial_bundle = ModelBundle(
        initialize_model(vocabulary, dataset.config), dataset.tokenizer
    )
    sink = TrainingSink(dataset.feed(), dataset.output_path("training"), initial_bundle)
    latest_bundle = sink.catch_up().current()
    return top_terms(
        latest_bundle.model.to_frame(spark), dataset.config.terms_per_topic
    ).select(
        F.lit(sink.history.latest_version() or 0).alias("model_version"),
        F.lit(latest_bundle.notes["steps"]).alias("n_steps"),
        F.lit(latest_bundle.notes["edits"]).cast("long").alias("n_edits"),
        "topic_id",
        "rank",
        "term",
        "weight",
    )
