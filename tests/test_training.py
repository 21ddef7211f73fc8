"""Tests for training: synthetic topic recovery, reproducibility, MLlib parity and grouped models."""

import math
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import plain_lda
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.odd_tables import THEMES
from topicloom import RunConfig
from topicloom.operators import grouped_training, mllib, model_selection, training
from topicloom.operators.features import PreparedCorpus
from topicloom.operators.inference import evaluate, score
from topicloom.operators.topics import build_term_lists, top_terms
from topicloom.operators.vocabulary import (
    merge_term_statistics,
    compute_term_statistics,
)

FAST_RUN_CONFIG = RunConfig(
    num_topics=3,
    max_iterations=4,
    subsampling_rate=0.5,
    learning_offset=1.0,
    terms_per_topic=8,
)


@pytest.fixture(scope="module")
def planted(spark):
    """Build a synthetic corpus of 300 documents, each drawn from one of three known topics."""
    themes = list(THEMES.values())
    rows = [
        (i, [themes[i % 3][(i + j * j) % 8] for j in range(20)]) for i in range(300)
    ]
    documents = spark.createDataFrame(rows, "doc_id long, tokens array<string>")
    return PreparedCorpus.fit(documents, FAST_RUN_CONFIG, "doc_id")


@pytest.fixture(scope="module")
def trained_sample(sample):
    corpus = sample.prepared_corpus()
    return corpus, training.train(corpus, sample.config)


@pytest.fixture(scope="module")
def wide(spark):
    """Build a corpus of 64 documents in eight partitions, with all 10,000 terms per partition."""
    tokens_expr = (
        "transform(sequence(0, 1249), i -> string(id % 8 * 1250 + i)) AS tokens"
    )
    documents = spark.range(64, numPartitions=8).selectExpr("id", tokens_expr)
    return PreparedCorpus.fit_stored(documents, FAST_RUN_CONFIG, "id")


@pytest.fixture
def fetched_bytes(spark, monkeypatch):
    """Record the size in bytes of each Arrow table collected to the driver during a test."""
    dataframe_cls, sizes = type(spark.range(0)), []
    original_to_arrow = dataframe_cls.toArrow

    def to_arrow_spy(df):
        table = original_to_arrow(df)
        sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", to_arrow_spy)
    return sizes


def topic_terms(spark, model, top_n):
    return [
        row.terms
        for row in build_term_lists(top_terms(model.to_frame(spark), top_n)).collect()
    ]


def test_best_restart_recovers_synthetic_topics(spark, planted):
    config = replace(FAST_RUN_CONFIG, max_iterations=8)
    seed, model, report = model_selection.train_best_of_restarts(
        planted, config, range(8)
    )
    assert sorted(map(sorted, topic_terms(spark, model, 8))) == sorted(
        map(sorted, THEMES.values())
    )
    rows = sorted(report.collect(), key=lambda row: -row.log_likelihood)
    assert [row.is_best for row in rows] == [True] + [False] * 7
    assert (rows[0].seed, rows[0].stability) == (seed, 1.0)
    assert all(0 < row.stability <= 1 for row in rows)


def test_model_is_independent_of_partitioning_and_other_variants(planted, monkeypatch):
    standalone = training.train(planted, FAST_RUN_CONFIG)
    monkeypatch.setattr(training, "MAX_FETCHED_CELLS", 0)
    shuffled = replace(planted, documents=planted.documents.repartition(7))
    _, variant = training.train_variants(
        shuffled, [replace(FAST_RUN_CONFIG, num_topics=5, seed=1), FAST_RUN_CONFIG]
    )
    np.testing.assert_allclose(variant.masses, standalone.masses, rtol=1e-7)
    np.testing.assert_allclose(variant.doc_prior, standalone.doc_prior, rtol=1e-7)


def test_step_collects_one_aggregate_across_all_partitions(
    wide, fetched_bytes, monkeypatch
):
    config = RunConfig(num_topics=40, max_iterations=2, subsampling_rate=1.0)
    model = training.train(wide, config)
    assert sum(fetched_bytes) < 1.1 * config.max_iterations * model.masses.nbytes

    monkeypatch.setattr(training, "MAX_FETCHED_CELLS", 1 << 30)
    driver_aggregated = training.train(wide, config)
    np.testing.assert_allclose(model.masses, driver_aggregated.masses, rtol=1e-7)
    np.testing.assert_allclose(model.doc_prior, driver_aggregated.doc_prior, rtol=1e-7)


def test_large_models_are_collected_only_for_snapshots(
    wide, fetched_bytes, monkeypatch
):
    configs = [
        replace(FAST_RUN_CONFIG, num_topics=70),
        replace(FAST_RUN_CONFIG, num_topics=40, max_iterations=3, seed=1),
    ]
    tasks = [training.TrainingTask.over(wide.vocabulary, config) for config in configs]
    snapshots = training.train_snapshots(wide.features(), wide.key, tasks, [2, 4])
    assert sum(fetched_bytes) < 2.1 * sum(task.start.masses.nbytes for task in tasks)

    monkeypatch.setattr(training, "MAX_FETCHED_CELLS", 1 << 30)
    for step, models in training.train_snapshots(
        wide.features(), wide.key, tasks, [2, 4]
    ).items():
        for stored, broadcast in zip(snapshots[step], models, strict=True):
            np.testing.assert_allclose(stored.masses, broadcast.masses, rtol=1e-7)
            np.testing.assert_allclose(stored.doc_prior, broadcast.doc_prior, rtol=1e-7)


def test_empty_mini_batches_leave_large_model_unchanged(wide):
    config = replace(
        FAST_RUN_CONFIG, num_topics=110, subsampling_rate=1e-12, max_iterations=2
    )
    initial = training.initialize_model(wide.vocabulary, config)
    assert training.train(wide, config).digest() == initial.digest()


def test_first_step_runs_inference_to_convergence_for_slow_documents(spark, sample):
    documents = sample.corpus().orderBy("article_id").limit(6)
    config = RunConfig(min_df=1, max_iterations=1, subsampling_rate=1.0)
    corpus = PreparedCorpus.fit(documents, config, "article_id")
    initial = training.initialize_model(corpus.vocabulary, config)
    rows = corpus.documents.collect()

    def run_reference_step(max_passes):
        counts = sum(
            plain_lda.infer(row.tokens, initial, max_passes)[1] for row in rows
        )
        return initial.masses + config.step_size(1) * (
            initial.term_prior + counts - initial.masses
        )

    masses = training.train(corpus, config).masses
    np.testing.assert_allclose(masses, run_reference_step(None), rtol=1e-7)
    assert not np.allclose(masses, run_reference_step(100), rtol=1e-3)


def test_convergence_trace_matches_scores_of_shorter_run(planted):
    trace = model_selection.trace_convergence(planted, FAST_RUN_CONFIG, [2, 6])
    early, late = trace.orderBy("iterations").collect()
    short_run_model = training.train(
        planted, replace(FAST_RUN_CONFIG, max_iterations=2)
    )
    expected = evaluate(planted.documents, {2: short_run_model}, "iterations").first()
    assert early.log_likelihood == pytest.approx(expected.log_likelihood)
    assert late.log_perplexity < early.log_perplexity


def test_held_out_text_does_not_leak_into_training(planted):
    held_out = F.col("doc_id") % 5 == 0
    extra_tokens = F.when(held_out, F.array_repeat(F.lit("asing"), 9)).otherwise(
        F.array()
    )
    modified_df = planted.documents.withColumn(
        "tokens", F.concat("tokens", extra_tokens)
    )
    expected, actual = (
        model_selection.sweep_topic_counts(
            documents, FAST_RUN_CONFIG, "doc_id", [2, 4], held_out
        ).collect()
        for documents in (planted.documents, modified_df)
    )
    assert_same_rows(actual, expected, 1e-7)
    assert {(row.n_train, row.n_heldout, row.vocab_size) for row in expected} == {
        (240, 60, 24)
    }
    assert [row for row in expected if row.is_best] == [
        max(expected, key=lambda r: r.log_likelihood)
    ]


def test_empty_vocabulary_raises(planted):
    config = replace(FAST_RUN_CONFIG, min_df=1_000)
    with pytest.raises(ValueError, match="vocabulary is empty"):
        training.train(PreparedCorpus.fit(planted.documents, config, "doc_id"), config)


def test_empty_mini_batches_leave_model_unchanged(planted):
    config = replace(FAST_RUN_CONFIG, subsampling_rate=1e-12, max_iterations=2)
    initial = training.initialize_model(planted.vocabulary, config)
    assert training.train(planted, config).digest() == initial.digest()


def test_doc_prior_converges_to_true_dirichlet_prior(planted):
    true_prior = np.array([0.1, 0.4, 0.9])
    log_mixtures = np.log(np.random.default_rng(0).dirichlet(true_prior, 50_000))
    model = training.initialize_model(planted.vocabulary, FAST_RUN_CONFIG)
    stats = training.BatchStatistics(
        model.masses, log_mixtures.sum(axis=0), len(log_mixtures)
    )
    for step in range(1, 60):
        model = training.apply_online_update(model, stats, 1.0, FAST_RUN_CONFIG, step)
    assert model.doc_prior == pytest.approx(true_prior, rel=0.03)


def test_scores_match_mllib_for_converted_model(planted):
    lda = mllib.fit_mllib(planted, FAST_RUN_CONFIG)
    vectors = mllib.to_feature_vectors(planted)
    converted = mllib.from_mllib(
        lda, planted.vocabulary.terms.to_pylist(), planted.vocabulary.idf
    )
    metrics = evaluate(planted.documents, {"mllib": converted}, "model").first()
    assert metrics.log_likelihood == pytest.approx(lda.logLikelihood(vectors), rel=1e-3)
    assert metrics.log_perplexity == pytest.approx(lda.logPerplexity(vectors), rel=1e-3)


def test_default_config_finds_diverse_and_coherent_topics(spark, trained_sample):
    corpus, model = trained_sample
    postings = defaultdict(set)
    for doc_id, tokens in corpus.documents.collect():
        for token in tokens:
            postings[token].add(doc_id)
    topics = topic_terms(spark, model, 15)
    above_chance = [
        len(postings[a] & postings[b]) * corpus.num_docs
        > len(postings[a]) * len(postings[b])
        for terms in topics
        for a, b in combinations(terms, 2)
    ]
    assert len({term for terms in topics for term in terms}) >= 120
    assert np.mean(above_chance) > 0.55
    metrics = evaluate(corpus.documents, {"new": model}, "model").first()
    assert 0 < metrics.log_perplexity < math.log(len(model.vocabulary))


def test_topics_predict_categories_better_than_majority_baseline(
    sample, trained_sample
):
    labelled = score(sample.corpus().filter("category IS NOT NULL"), trained_sample[1])
    pairs = to_sorted_rows(labelled.select("dominant_topic", "category"))
    counts_by_topic = defaultdict(Counter)
    for topic, category in pairs:
        counts_by_topic[topic][category] += 1
    topic_correct = sum(max(counts.values()) for counts in counts_by_topic.values())
    baseline_correct = max(Counter(category for _, category in pairs).values())
    assert (topic_correct - baseline_correct) / len(pairs) >= 0.15


def test_grouped_training_matches_standalone_training(spark, planted, monkeypatch):
    monkeypatch.setattr(grouped_training, "MAX_GROUPS_PER_WAVE", 2)
    group = """CASE WHEN doc_id < 150 THEN 'hot'
                    WHEN doc_id < 200 THEN ''
                    WHEN doc_id < 250 THEN 'c'
                    WHEN doc_id < 253 THEN 'too small' END"""
    documents = planted.documents.withColumn("part", F.expr(group))
    models = grouped_training.train_by_group(
        documents, FAST_RUN_CONFIG, "doc_id", "part"
    )
    group_sizes = models.select("part", "num_docs").distinct()
    assert to_sorted_rows(group_sizes) == [("", 50), ("c", 50), ("hot", 150)]

    hot_key_corpus = PreparedCorpus.fit(
        documents.filter("part = 'hot'"), FAST_RUN_CONFIG, "doc_id"
    )
    standalone = training.train(hot_key_corpus, FAST_RUN_CONFIG).to_frame(spark)
    assert_same_rows(
        models.filter("part = 'hot'").select(*standalone.columns), standalone, 1e-7
    )


def test_grouped_feature_extraction_does_not_shuffle_documents(
    planted, monkeypatch, capsys
):
    def explain_and_train(features, key, tasks):
        features.explain()
        return training.train_tasks(features, key, tasks)

    monkeypatch.setattr(grouped_training, "train_tasks", explain_and_train)
    documents = planted.documents.withColumn("part", F.col("doc_id") % 3)
    config = replace(FAST_RUN_CONFIG, max_iterations=1)
    models = grouped_training.train_by_group(documents, config, "doc_id", "part")
    plan = capsys.readouterr().out
    assert (
        "FileScan" in plan and "hashpartitioning" not in plan and "Generate" not in plan
    )
    assert all(row.term in list(THEMES.values())[row.part] for row in models.collect())


def test_grouped_term_statistics_are_reusable_for_groups_and_full_corpus(planted):
    documents = planted.documents.withColumn("part", F.expr("nullif(doc_id % 4, 0)"))
    config = replace(FAST_RUN_CONFIG, max_iterations=1)
    stats = compute_term_statistics(documents, ["part"])
    full_corpus = PreparedCorpus.fit_stored(
        documents, config, "doc_id", merge_term_statistics(stats)
    )
    assert full_corpus.vocabulary.terms == planted.vocabulary.terms
    assert full_corpus.vocabulary.idf.tolist() == planted.vocabulary.idf.tolist()
    assert_same_rows(
        grouped_training.train_by_group(
            documents, config, "doc_id", "part", statistics=stats
        ),
        grouped_training.train_by_group(documents, config, "doc_id", "part"),
        1e-7,
    )


def test_all_null_group_keys_produce_no_models(planted):
    documents = planted.documents.withColumn("part", F.lit(None).cast("string"))
    assert grouped_training.train_by_group(
        documents, FAST_RUN_CONFIG, "doc_id", "part"
    ).isEmpty()
