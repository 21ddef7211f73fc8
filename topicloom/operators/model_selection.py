"""Model selection over the number of topics, the seed and the number of iterations.

The candidates in each comparison are trained and scored together, so the corpus is tokenized once
and every step is one Spark job, regardless of the number of candidates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicloom.config import RunConfig
from topicloom.model import TopicModel, union_models
from topicloom.operators.features import PreparedCorpus
from topicloom.operators.inference import evaluate
from topicloom.operators.topics import build_term_lists, top_terms
from topicloom.operators.training import TrainingTask, train_snapshots, train_variants
from topicloom.plans.storage import materialize, store


def sweep_topic_counts(
    corpus: DataFrame,
    config: RunConfig,
    key: str,
    topic_counts: Sequence[int],
    held_out: Column,
) -> DataFrame:
    """Train one model per topic count and score it on the documents where ``held_out`` is true.

    Held-out documents are excluded from the vocabulary, the IDF weights and training.
    """
    stored = store(corpus.select(key, "tokens", held_out.alias("held_out")))
    train_corpus = PreparedCorpus.fit_stored(
        stored.filter(~F.col("held_out")), config, key
    )
    test_docs = stored.filter("held_out")
    models = train_variants(
        train_corpus, [replace(config, num_topics=k) for k in topic_counts]
    )
    return evaluate(
        test_docs, dict(zip(topic_counts, models, strict=True)), "num_topics"
    ).select(
        "num_topics",
        F.lit(train_corpus.num_docs).cast("long").alias("n_train"),
        F.lit(test_docs.count()).cast("long").alias("n_heldout"),
        F.lit(len(train_corpus.vocabulary)).cast("long").alias("vocab_size"),
        F.col("feature_mass").alias("heldout_mass"),
        "log_likelihood",
        "log_perplexity",
        _has_max_likelihood("num_topics").alias("is_best"),
    )


def train_best_of_restarts(
    corpus: PreparedCorpus, config: RunConfig, seeds: Sequence[int]
) -> tuple[int, TopicModel, DataFrame]:
    """Train once per seed; return the highest-likelihood seed, its model, and scores per ``seed``.

    ``stability`` compares each topic's top terms with those of the best model's topics, takes the
    maximum Jaccard similarity, and averages it over the model's topics.
    """
    trained = train_variants(corpus, [replace(config, seed=seed) for seed in seeds])
    models = dict(zip(seeds, trained, strict=True))
    scores = materialize(
        evaluate(corpus.documents, models, "seed").withColumn(
            "is_best", _has_max_likelihood("seed")
        )
    )
    best_seed = scores.filter("is_best").first().seed
    stability = _compute_stability(
        scores.sparkSession, models, best_seed, config.terms_per_topic
    )
    report = scores.join(stability, "seed").select(
        "seed",
        F.lit(corpus.num_docs).cast("long").alias("num_docs"),
        "feature_mass",
        "log_likelihood",
        "log_perplexity",
        "is_best",
        "stability",
    )
    return best_seed, models[best_seed], report


def trace_convergence(
    corpus: PreparedCorpus, config: RunConfig, steps: Sequence[int]
) -> DataFrame:
    """Train once and score a model snapshot at each number of ``iterations`` in ``steps``."""
    run_config = replace(config, max_iterations=max(steps))
    task = TrainingTask.over(corpus.vocabulary, run_config)
    snapshots = train_snapshots(corpus.features(), corpus.key, [task], steps)
    models = {step: model for step, (model,) in snapshots.items()}
    return evaluate(corpus.documents, models, "iterations").drop("n_docs")


def _has_max_likelihood(tie_break: str) -> Column:
    """Flag the row with the highest log likelihood in a table with one row per candidate."""
    return F.row_number().over(Window.orderBy(F.desc("log_likelihood"), tie_break)) == 1


def _compute_stability(
    spark: SparkSession,
    models: Mapping[int, TopicModel],
    best_seed: int,
    terms_per_topic: int,
) -> DataFrame:
    ranked_terms = top_terms(
        union_models(spark, models, "seed"), terms_per_topic, ["seed"]
    )
    term_lists = materialize(build_term_lists(ranked_terms, ["seed"]))
    best_lists = (
        term_lists.filter(F.col("seed") == best_seed)
        .agg(F.collect_list("terms"))
        .scalar()
    )

    def jaccard(other: Column) -> Column:
        return F.size(F.array_intersect("terms", other)) / F.size(
            F.array_union("terms", other)
        )

    return (
        term_lists.withColumn("best_lists", best_lists)
        .groupBy("seed")
        .agg(F.avg(F.array_max(F.transform("best_lists", jaccard))).alias("stability"))
    )
