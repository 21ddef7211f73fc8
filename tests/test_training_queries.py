"""Tests for the built-in training queries: invariants that hold regardless of the learned topics."""

import math
import random
from collections import defaultdict
from dataclasses import replace
from itertools import combinations
from statistics import median
from unittest.mock import Mock

import pytest

from tests.comparing import assert_same_rows, run_duckdb_query
from tests.odd_tables import NEW_YEAR, make_edge_case_rows, write_tables
from topicloom.operators import vocabulary
from topicloom.operators.edits import filter_valid_edits
from topicloom.operators.inference import compute_document_fit, evaluate
from topicloom.operators.topics import top_terms
from topicloom.operators.training import initialize_model
from topicloom.queries import maintenance, streams, training
from topicloom.queries.inputs import EncyclopediaDataset
from topicloom.sources.model_store import ModelHistory, load_model


@pytest.fixture(scope="module")
def feature_sums(odd_tables):
    """Return the count and sum of TF-IDF values per corpus article, from the reference SQL."""
    article_ids = run_duckdb_query("min_token_filter", odd_tables)[
        "article_id"
    ].to_pylist()
    values = {article_id: [] for article_id in article_ids}
    for row in run_duckdb_query("tfidf", odd_tables).to_pylist():
        values[row["article_id"]].append(row["tfidf"])
    return {
        article_id: (len(tfidf), math.fsum(tfidf))
        for article_id, tfidf in values.items()
    }


@pytest.fixture(scope="module")
def weights(sample_tables):
    """Return the TF-IDF rows of the sample dataset, from the reference SQL."""
    return run_duckdb_query("tfidf", sample_tables).to_pylist()


def get_topic_term_masses(model):
    terms = model.vocabulary.terms.to_pylist()
    by_term = zip(terms, model.masses.tolist(), strict=True)
    return [
        (topic, term, mass)
        for term, masses in by_term
        for topic, mass in enumerate(masses)
    ]


def fits_edits_better(dataset, candidate, baseline):
    edits = filter_valid_edits(dataset.texts("article_edits"), dataset.tokenizer)
    fits = (
        compute_document_fit(edits, model, "edit_id") for model in (candidate, baseline)
    )
    candidate_ll, baseline_ll = (
        fit.groupBy().sum("log_likelihood").first()[0] for fit in fits
    )
    return candidate_ll > baseline_ll


def assert_scores(rows, total_weight):
    assert all(
        0 < row.log_perplexity == pytest.approx(-row.log_likelihood / total_weight)
        for row in rows
    )


def assert_ranked(rows, num_topics, terms_per_topic):
    rows_by_topic = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.rank):
        rows_by_topic[row.topic_id].append(row)
    assert sorted(rows_by_topic) == list(range(num_topics))
    for terms in rows_by_topic.values():
        weights = [row.weight for row in terms]
        assert [row.rank for row in terms] == list(range(1, terms_per_topic + 1))
        assert len({row.term for row in terms}) == terms_per_topic
        assert (
            weights == sorted(weights, reverse=True)
            and 0 < weights[-1]
            and sum(weights) <= 1
        )


def test_training_on_counts_returns_ranked_topics(spark, odd_tables):
    assert_ranked(training.lda_topics_on_counts(spark, odd_tables).collect(), 20, 15)


def test_every_article_has_topic_mixture_and_one_dominant_topic(
    spark, odd_tables, feature_sums
):
    rows_by_article = defaultdict(list)
    for row in training.lda_doc_topics(spark, odd_tables).orderBy("topic_id").collect():
        rows_by_article[row.article_id].append(row)
    assert rows_by_article.keys() == feature_sums.keys()
    for article_id, rows in rows_by_article.items():
        has_signal = feature_sums[article_id][1] > 0
        assert [row.has_signal for row in rows] == [has_signal] * 20
        assert sum(row.probability for row in rows) == pytest.approx(float(has_signal))
        assert [row for row in rows if row.is_dominant] == [
            max(rows, key=lambda r: r.probability)
        ]


def test_model_roundtrip_preserves_features_and_topics(spark, odd_tables, feature_sums):
    rows = training.model_roundtrip(spark, odd_tables).collect()
    expected = [(article_id, *sums) for article_id, sums in feature_sums.items()]
    assert_same_rows(
        [(row.article_id, row.n_terms, row.tfidf_sum) for row in rows], expected
    )
    assert all(row.same_mixture and row.topic_before == row.topic_after for row in rows)


def test_each_category_with_nonempty_vocabulary_has_subtopics(spark, odd_tables):
    rows_by_category = defaultdict(list)
    for row in training.lda_subtopics_by_category(spark, odd_tables).collect():
        rows_by_category[row.category].append(row)
    assert rows_by_category.keys() == {"sport", "nature", "music"}
    for rows in rows_by_category.values():
        assert_ranked(rows, 4, min(10, rows[0].vocab_size))


def test_every_initial_topic_has_evolution_event_in_next_year(spark, odd_tables):
    rows = training.topic_evolution_by_year(spark, odd_tables).collect()
    initial_ids = {
        row.topic_id for row in rows if row.year == 2023 and row.event == "initial"
    }
    tracked_ids = {
        row.previous_topic_id
        for row in rows
        if row.year == 2024 and row.was_faint is False
    }
    assert initial_ids and initial_ids == tracked_ids


def test_yearly_and_pooled_models_compute_term_frequencies_once(
    spark, odd_tables, monkeypatch
):
    term_frequencies_spy = Mock(wraps=vocabulary.term_frequencies)
    monkeypatch.setattr(vocabulary, "term_frequencies", term_frequencies_spy)
    monkeypatch.setattr(
        training, "SLICE_CONFIG", replace(training.SLICE_CONFIG, max_iterations=1)
    )
    assert not training.topic_evolution_by_year(spark, odd_tables).isEmpty()
    assert term_frequencies_spy.call_count == 1


def test_detects_topic_evolution_events_in_synthetic_corpus(spark, tmp_path):
    """Each letter represents ten synthetic words. Topics M and N merge, and topic PQ splits."""
    rng, articles = random.Random(0), []
    for year, themes in {2023: "s d m n pq", 2024: "s b mn p q"}.items():
        for theme in themes.split() * 50:
            words = [letter * 3 + suffix for letter in theme for suffix in "abcdefghij"]
            text = " ".join(rng.choices(words, k=30))
            timestamp = NEW_YEAR.replace(year=year)
            articles.append(
                (
                    len(articles),
                    None,
                    None,
                    text,
                    None,
                    None,
                    None,
                    timestamp,
                    timestamp,
                )
            )
    folder = write_tables(tmp_path, make_edge_case_rows() | {"articles": articles})

    def to_theme(terms):
        return "".join(sorted({term[0] for term in (terms or "").split()}))

    rows = (
        training.topic_evolution_by_year(spark, folder).filter("year = 2024").collect()
    )
    events = [
        (r.event, to_theme(r.previous_terms), to_theme(r.terms))
        for r in rows
        if not r.is_faint
    ]
    assert sorted(events) == [
        ("birth", "", "b"),
        ("continuation", "s", "s"),
        ("death", "d", ""),
        ("merge", "m", "mn"),
        ("merge", "n", "mn"),
        ("split", "pq", "p"),
        ("split", "pq", "q"),
    ]


def test_sample_topics_are_diverse_and_coherent(spark, sample_tables, weights):
    rows = training.lda_topics(spark, sample_tables).collect()
    assert_ranked(rows, 20, 15)
    postings = defaultdict(set)
    num_docs = run_duckdb_query("min_token_filter", sample_tables).num_rows
    for entry in weights:
        postings[entry["term"]].add(entry["article_id"])
    pairs = [
        (a.term, b.term) for a, b in combinations(rows, 2) if a.topic_id == b.topic_id
    ]
    above_chance = sum(
        len(postings[a] & postings[b]) * num_docs > len(postings[a]) * len(postings[b])
        for a, b in pairs
    )
    assert len({row.term for row in rows}) >= 120 and above_chance > 0.55 * len(pairs)


def test_sweep_evaluates_three_topic_counts_on_held_out_split(spark, sample_tables):
    rows = training.heldout_topic_count_sweep(spark, sample_tables).collect()
    ids = run_duckdb_query("min_token_filter", sample_tables)["article_id"].to_pylist()
    n_heldout = sum(article_id % 5 == 0 for article_id in ids)
    assert sorted(row[:3] for row in rows) == [
        (k, len(ids) - n_heldout, n_heldout) for k in (10, 20, 40)
    ]
    assert len({(row.vocab_size, row.heldout_mass) for row in rows}) == 1
    assert_scores(rows, rows[0].heldout_mass)
    assert [row for row in rows if row.is_best] == [
        max(rows, key=lambda row: row.log_likelihood)
    ]


def test_saves_model_from_best_restart(spark, sample, weights, tmp_path):
    rows = training.lda_best_of_restarts(spark, sample.folder, str(tmp_path)).collect()
    assert sorted(row.seed for row in rows) == [42, 43, 44]
    assert_scores(rows, sum(entry["tfidf"] for entry in weights))
    best = max(rows, key=lambda row: row.log_likelihood)
    assert all(row.is_best == (row is best) == (row.stability == 1) for row in rows)
    saved = load_model(spark, str(tmp_path / "model"))
    rescored = evaluate(sample.corpus(), {"saved": saved.model}, "model").first()
    assert saved.tokenizer.config.seed == best.seed
    assert rescored.log_likelihood == pytest.approx(best.log_likelihood)
    assert all(
        row.log_perplexity < math.log(len(saved.model.vocabulary)) for row in rows
    )


def test_perplexity_decreases_over_convergence_trace(spark, sample_tables, weights):
    rows = sorted(training.lda_convergence_trace(spark, sample_tables).collect())
    assert [row.iterations for row in rows] == [5, 10, 25, 50]
    assert_scores(rows, sum(entry["tfidf"] for entry in weights))
    assert rows[-1].log_perplexity < rows[0].log_perplexity
    assert all(1 <= row.n_live_topics <= 20 for row in rows)


def test_daily_update_improves_fit_on_edits_and_saves_model(spark, sample, tmp_path):
    masses = maintenance.model_daily_update(spark, sample.folder, str(tmp_path))
    updated = load_model(spark, str(tmp_path / "model")).model
    assert_same_rows(masses, get_topic_term_masses(updated))
    assert fits_edits_better(sample, updated, sample.current.model)
    assert updated.vocabulary.terms == sample.current.model.vocabulary.terms


def test_drift_triggers_retraining_and_rescores_all_articles(spark, sample_tables):
    rows = maintenance.drift_triggered_retrain(spark, sample_tables).collect()
    assert sorted(row[:3] for row in rows) == [
        (topic, "promoted", 2) for topic in range(20)
    ]
    assert rows[0].retrained_drift < rows[0].drift
    assert median(row.similarity_to_previous for row in rows) > 0.8
    new_topics = run_duckdb_query("topic_scores_refresh", sample_tables)["new_topic"]
    assert (
        sum(row.n_articles for row in rows) == len(new_topics) - new_topics.null_count
    )


def test_online_training_publishes_improved_model(spark, sample, tmp_path):
    rows = streams.stream_online_training(spark, sample.folder, str(tmp_path)).collect()
    assert_ranked(rows, 20, 15)
    num_valid_edits = run_duckdb_query("stream_topic_scoring", sample.folder).num_rows
    assert {row[:3] for row in rows} == {(1, 16, num_valid_edits)}
    trained = ModelHistory(spark, str(tmp_path / "training" / "models")).latest().model
    assert fits_edits_better(
        sample, trained, initialize_model(trained.vocabulary, sample.config)
    )
    assert_same_rows(
        streams.stream_online_training(spark, sample.folder, str(tmp_path)), rows
    )


def test_model_is_unchanged_without_edits(spark, empty_tables):
    dataset = EncyclopediaDataset(spark, empty_tables)
    model = dataset.current.model
    assert_same_rows(
        maintenance.model_daily_update(spark, empty_tables),
        get_topic_term_masses(model),
    )

    report = maintenance.drift_triggered_retrain(spark, empty_tables)
    unchanged = [(topic, "fresh", 1.0) for topic in range(20)]
    assert_same_rows(
        report.select("topic_id", "action", "similarity_to_previous"), unchanged
    )

    initial_terms = top_terms(
        initialize_model(model.vocabulary, dataset.config).to_frame(spark), 15
    )
    untrained = [(0, 0, 0, *row) for row in initial_terms.drop("term_id").collect()]
    assert_same_rows(streams.stream_online_training(spark, empty_tables), untrained)
