"""Score the article corpus with the saved models and report on the topic mixtures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.jobs.scoring import write_partitioned_by_topic
from topicloom.operators import charts, inference, topic_usage
from topicloom.operators.classification import predict_labels
from topicloom.operators.corpus import select_corpus
from topicloom.operators.edits import filter_valid_edits
from topicloom.operators.neighbours import find_nearest_documents
from topicloom.operators.topic_quality import compute_label_agreement
from topicloom.operators.topic_shift import detect_topic_shifts
from topicloom.plans.bounds import broadcast_if_small
from topicloom.queries.inputs import ARTICLE_KEY, EncyclopediaDataset, is_held_out


def saved_model_mixtures(spark: SparkSession, folder: str) -> DataFrame:
    """Return each article's topic probabilities under the current model, one row per topic."""
    scored = EncyclopediaDataset(spark, folder).scored()
    return scored.select(
        ARTICLE_KEY, F.posexplode("mixture").alias("topic_id", "probability")
    )


def saved_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each saved model's log likelihood and log perplexity on the current corpus."""
    dataset = EncyclopediaDataset(spark, folder)
    scores = inference.evaluate(
        dataset.corpus(), dataset.models.load_all(), "model_name"
    )
    return scores.drop("n_live_topics")


def article_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the current model's fit per article, to find outliers that match no topic."""
    dataset = EncyclopediaDataset(spark, folder)
    return inference.compute_document_fit(
        dataset.corpus(), dataset.current.model, ARTICLE_KEY
    )


def dominant_topic(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each article's dominant topic, partitioned by topic, and read the result back."""
    dataset = EncyclopediaDataset(spark, folder, output=output)
    assignments = dataset.scored().select(
        ARTICLE_KEY, "dominant_topic", "probability", "has_signal"
    )
    return write_partitioned_by_topic(assignments, dataset.output_path("assignments"))


def topic_dominance(spark: SparkSession, folder: str) -> DataFrame:
    """Count articles by dominant topic, omitting topics with no articles."""
    return charts.count_dominant_topics(EncyclopediaDataset(spark, folder).scored())


def topic_dominance_series(spark: SparkSession, folder: str) -> DataFrame:
    """Count articles by dominant topic, including zero counts for unused topics."""
    dataset = EncyclopediaDataset(spark, folder)
    return charts.count_dominant_topics(
        dataset.scored(), dataset.current.model.num_topics
    )


def sampled_topic_dominance(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate topic dominance by scoring a deterministic 5% sample."""
    dataset = EncyclopediaDataset(spark, folder)
    return topic_usage.estimate_dominance(
        dataset.corpus(),
        dataset.current.model,
        ARTICLE_KEY,
        fraction=0.05,
        seed=dataset.config.seed,
    )


def doc_topic_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the document-topic heat map, scoring only the 20 articles with the lowest IDs."""
    dataset = EncyclopediaDataset(spark, folder)
    sample = charts.select_heat_map_sample(dataset.corpus(), ARTICLE_KEY)
    model = dataset.current.model
    return charts.build_heat_map_matrix(
        inference.score(sample, model), ARTICLE_KEY, model.num_topics
    )


def topic_exemplars(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most representative articles per topic, to help with labelling topics."""
    exemplars = topic_usage.select_exemplars(
        EncyclopediaDataset(spark, folder).scored(), ARTICLE_KEY, per_topic=10
    )
    topic_id = F.col("dominant_topic").alias("topic_id")
    return exemplars.select(topic_id, "rank", ARTICLE_KEY, "title", "probability")


def term_topic_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each term in each article to a topic, to explain the article's topic mixture."""
    dataset = EncyclopediaDataset(spark, folder)
    return inference.assign_terms(dataset.corpus(), dataset.current.model, ARTICLE_KEY)


def topic_share_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the average topic mixture of each editorial category."""
    return topic_usage.compute_topic_shares(
        EncyclopediaDataset(spark, folder).scored(), "category"
    )


def topic_trend_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each topic's monthly share of new articles, with a three-month trailing mean."""
    return topic_usage.compute_monthly_trend(
        EncyclopediaDataset(spark, folder).scored(), "created_at"
    )


def topic_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the topic pairs that co-occur in articles, with their lift over chance."""
    return topic_usage.compute_cooccurrence(EncyclopediaDataset(spark, folder).scored())


def topic_category_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure agreement between each saved model's dominant topics and the editorial categories."""
    dataset = EncyclopediaDataset(spark, folder)
    agreement = compute_label_agreement(
        dataset.corpus(), dataset.models.load_all(), "category"
    )
    model_names = dataset.models.models.select("model_name")
    return model_names.join(agreement, "model_name", "left").fillna(0, "n_articles")


def creator_topic_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each creator's topic profile and their share of the topic's content."""
    dataset = EncyclopediaDataset(spark, folder)
    return topic_usage.build_group_profiles(
        dataset.scored(), "creator_id", dataset.current.model.num_topics
    )


def model_topic_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Count article transitions from the previous model's topics to the current model's."""
    dataset = EncyclopediaDataset(spark, folder)
    return topic_usage.count_topic_transitions(
        dataset.corpus(), dataset.models.load("previous"), dataset.current.model
    )


def edit_topic_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each edit's topics with the previous page version to flag topic shifts."""
    dataset = EncyclopediaDataset(spark, folder)
    edited_ids = broadcast_if_small(
        dataset.table("article_edits").select(ARTICLE_KEY).distinct()
    )
    pages = select_corpus(
        dataset.texts().join(edited_ids, ARTICLE_KEY, "left_semi"), dataset.tokenizer
    )
    edits = filter_valid_edits(dataset.texts("article_edits"), dataset.tokenizer)
    return detect_topic_shifts(
        *(inference.score(df, dataset.current.model) for df in (pages, edits))
    )


def category_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each article's category from its mixture, training on labelled non-holdout rows."""
    role = (
        F.when(F.col("category").isNull(), "unlabelled")
        .when(is_held_out(), "test")
        .otherwise("train")
    )
    scored = EncyclopediaDataset(spark, folder).scored()
    articles = scored.select(ARTICLE_KEY, "category", "mixture", role.alias("role"))
    predictions = predict_labels(articles, "category", trains=F.col("role") == "train")
    return predictions.select(ARTICLE_KEY, "role", "predicted", "confidence")


def related_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Find each article's five approximate nearest neighbours by topic mixture."""
    dataset = EncyclopediaDataset(spark, folder)
    return find_nearest_documents(
        dataset.scored(), ARTICLE_KEY, dataset.current.model.num_topics
    )
