"""Score raw documents with a saved model, and write the assignments partitioned by topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.operators.corpus import select_corpus
from topicloom.operators.features import encode, summarize_features
from topicloom.operators.inference import score
from topicloom.sources.model_store import ModelBundle

MIXTURE_TOLERANCE = 1e-6


def score_documents(documents: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Filter, tokenize and score raw ``text`` using only the saved model bundle."""
    return score(select_corpus(documents, bundle.tokenizer), bundle.model)


def write_partitioned_by_topic(scored: DataFrame, path: str) -> DataFrame:
    """Overwrite all of ``path`` with Parquet partitioned by ``dominant_topic``, and read it back.

    Adaptive rebalancing splits large topics across many files and coalesces small ones into few.
    """
    (
        scored.hint("rebalance", "dominant_topic")
        .write.option("partitionOverwriteMode", "static")
        .parquet(path, mode="overwrite", partitionBy="dominant_topic")
    )
    stored = scored.sparkSession.read.schema(scored.schema).parquet(path)
    return stored.select(*(f"`{name}`" for name in scored.columns))


def compare_with_saved(
    scored: DataFrame, documents: DataFrame, bundle: ModelBundle, key: str
) -> DataFrame:
    """Score raw documents with a reloaded model and compare with its scores before saving.

    Returns one row per document with ``n_terms`` and ``tfidf_sum`` from the reloaded model,
    ``topic_before``, ``topic_after`` and ``same_mixture`` (false if missing from either side).
    """
    features = encode(documents.sparkSession, bundle.model.vocabulary)
    corpus = select_corpus(documents, bundle.tokenizer).withColumn("features", features)
    after = score(corpus, bundle.model).select(
        key,
        *summarize_features("features"),
        F.col("dominant_topic").alias("topic_after"),
        "mixture",
    )
    before = scored.select(
        key,
        F.col("dominant_topic").alias("topic_before"),
        F.col("mixture").alias("earlier"),
    )
    max_diff = F.array_max(
        F.zip_with("earlier", "mixture", lambda old, new: F.abs(old - new))
    )
    is_close = F.coalesce(max_diff <= MIXTURE_TOLERANCE, F.lit(False))
    return before.join(after, key, "full").select(
        key,
        "n_terms",
        "tfidf_sum",
        "topic_before",
        "topic_after",
        is_close.alias("same_mixture"),
    )
