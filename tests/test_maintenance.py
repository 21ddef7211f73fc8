"""Tests that incremental jobs reach the same state regardless of batching, order or replays."""

from collections import defaultdict
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests import plain_lda
from tests.comparing import assert_same_rows, to_sorted_rows, run_duckdb_query
from tests.odd_tables import NEW_YEAR, to_arrow
from topicloom import RunConfig
from topicloom.functions.dates import utc_date
from topicloom.jobs.daily_update import apply_daily_updates
from topicloom.jobs.pages import PageStore
from topicloom.jobs.refresh import StoredAssignments, StoredTermStatistics
from topicloom.jobs.retrain import DriftPolicy, ModelService
from topicloom.jobs.scoring import score_documents
from topicloom.operators.edits import filter_valid_edits
from topicloom.sources.model_store import ModelHistory


@pytest.fixture
def pages(spark, odd, tmp_path):
    return PageStore(spark, str(tmp_path / "pages")).initialize(odd.table("articles"))


def test_merge_handles_overlapping_out_of_order_and_replayed_batches(
    odd, pages, tmp_path
):
    edits = odd.table("article_edits")
    term_stats = StoredTermStatistics(pages, odd.tokenizer, str(tmp_path / "terms"))
    assignments = StoredAssignments(pages, odd.current, str(tmp_path / "assignments"))
    assert term_stats.refresh() == assignments.refresh() == 0

    for batch_filter in ("edit_type = 'delete' OR edit_id > 600", "edit_id < 700"):
        pages.merge(edits.filter(batch_filter))
        term_stats.refresh()
    pages.initialize(odd.table("articles")).merge(edits)
    assert pages.touched(2, 3).isEmpty()
    assert term_stats.refresh() == assignments.refresh() == assignments.refresh() == 3

    assert_same_rows(pages.pages(), run_duckdb_query("edits_upsert", odd.folder))
    assert_same_rows(
        term_stats.compare(0, 3), run_duckdb_query("term_stats_incremental", odd.folder)
    )
    assert_same_rows(
        assignments.compare(0, 3), run_duckdb_query("topic_scores_refresh", odd.folder)
    )


def test_small_batch_reads_only_affected_bucket(spark, odd, tmp_path):
    pages = PageStore(spark, str(tmp_path / "pages"), buckets=16).initialize(
        odd.table("articles")
    )
    term_stats = StoredTermStatistics(pages, odd.tokenizer, str(tmp_path / "terms"))
    assignments = StoredAssignments(pages, odd.current, str(tmp_path / "assignments"))
    assert term_stats.refresh() == assignments.refresh() == 0
    files = (tmp_path / "pages").glob("snapshots/*/*.parquet")
    unaffected_files = [
        file
        for file in files
        if 20 not in pq.read_table(file)["article_id"].to_pylist()
    ]
    assert len(unaffected_files) == 15
    for file in unaffected_files:
        file.write_text("Made-up damage, so that opening this file fails.")

    edited_at = NEW_YEAR + timedelta(days=9)
    edit = to_arrow(
        "article_edits", [(1, 20, "edit", edited_at, edited_at, None, "katabaru " * 20)]
    )
    pages.merge(spark.createDataFrame(edit))
    assert term_stats.refresh() == assignments.refresh() == 1
    changed_terms = term_stats.compare(0, 1).filter("term IN ('katabaru', 'rujukan')")
    doc_freq_deltas = changed_terms.selectExpr("term", "df_after - df_before")
    assert to_sorted_rows(doc_freq_deltas) == [("katabaru", 1), ("rujukan", -1)]
    assert to_sorted_rows(
        assignments.read().filter("edit_id = 1").select("article_id")
    ) == [(20,)]


def test_daily_updates_match_reference_across_restarts(spark, odd, tmp_path):
    edits = odd.table("article_edits")
    edits_by_day = defaultdict(dict)
    valid_edits = filter_valid_edits(edits, odd.tokenizer).select(
        "received_at", "edit_id", "tokens"
    )
    for received_at, edit_id, tokens in to_sorted_rows(valid_edits):
        edits_by_day[received_at.date()][edit_id] = tokens
    expected, step = odd.current.model, 0
    for day in sorted(edits_by_day):
        sufficient_stats = [
            plain_lda.infer(tokens, expected)[1]
            for tokens in edits_by_day[day].values()
        ]
        if sufficient_stats := [stats for stats in sufficient_stats if stats.any()]:
            step += 1
            target = expected.term_prior + sum(sufficient_stats) * 500 / len(
                sufficient_stats
            )
            delta = (target - expected.masses) * (1024 + step) ** -0.51
            expected = replace(expected, masses=expected.masses + delta)

    history = ModelHistory(spark, str(tmp_path))
    day, third_day = utc_date("received_at"), sorted(edits_by_day)[2]
    partial_feed = edits.filter(
        (day < third_day) | (day == third_day) & (edits.edit_id % 2 == 0)
    )
    for feed in (partial_feed, edits, edits):
        updated = apply_daily_updates(feed, odd.current, 500, history)
    assert (history.latest_version(), updated.notes["steps"]) == (2, step)
    np.testing.assert_allclose(updated.model.masses, expected.masses, rtol=1e-9)
    np.testing.assert_array_equal(updated.model.doc_prior, expected.doc_prior)


def test_stale_model_is_retrained_promoted_and_applied(odd, pages, tmp_path):
    edits = odd.table("article_edits")
    bundle = replace(
        odd, config=RunConfig(max_iterations=2, subsampling_rate=1.0)
    ).current
    service = ModelService(pages, str(tmp_path / "service")).initialize(bundle)
    assert service.check(edits, DriftPolicy(max_drift=0.5)).action == "fresh"

    # Retraining cannot help until the edits containing the new term are merged into the pages.
    strict_policy = DriftPolicy(max_drift=0.0)
    assert service.check(edits, strict_policy).action == "rejected"
    pages.merge(edits)
    outcome = service.check(edits, strict_policy)
    assert (outcome.action, service.history.latest_version()) == ("promoted", 2)
    assert "katabaru" in outcome.serving.model.vocabulary.terms.to_pylist()
    assert service.check(edits, strict_policy).action == "fresh"

    assignments = service.assignments()
    rescored = score_documents(pages.pages(), outcome.serving)
    assert_same_rows(assignments, rescored.select(*assignments.columns))
    report = service.report(outcome).collect()
    assert (
        len(report) == 20
        and sum(row.n_articles for row in report) == assignments.count()
    )
    assert min(row.similarity_to_previous for row in report) > 0.5
