"""Tests that rerunning a query on changed input in the same output folder matches a fresh run."""

from datetime import timedelta

import pytest

from tests.comparing import assert_same_rows, run_duckdb_query
from tests.odd_tables import NEW_YEAR, make_edge_case_rows, write_tables
from topicloom.queries import dumps, maintenance, streams
from topicloom.sources.files import Folder


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the edge-case tables with optional overrides, reusing one output folder."""

    def run_query(query, **table_overrides):
        folder = write_tables(tmp_path, make_edge_case_rows() | table_overrides)
        return query(spark, folder, str(tmp_path / "output")).toArrow()

    return run_query


def test_rerun_trains_on_remaining_edits_of_partial_day(spark, run, odd_tables):
    third_day = (NEW_YEAR + timedelta(days=1)).date()
    edits = make_edge_case_rows()["article_edits"]
    initial_edits = [
        edit for edit in edits if (edit[4].date(), edit[0]) < (third_day, 500)
    ]
    assert {edit[0] < 500 for edit in edits if edit[4].date() == third_day} == {
        True,
        False,
    }
    run(maintenance.model_daily_update, article_edits=initial_edits)
    expected = maintenance.model_daily_update(spark, odd_tables)
    assert_same_rows(run(maintenance.model_daily_update), expected)


def test_rerun_ingests_new_and_appended_files_after_landing_failure(
    run, odd_tables, monkeypatch
):
    def fail_rename(*_):
        raise RuntimeError("stop made up for the test")

    initial_rows = [
        row
        for row in make_edge_case_rows()["dump_records"]
        if row[1] != "2024" and row[0] < 30
    ]
    run(streams.stream_dump_tokenize, dump_records=initial_rows)
    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="made up"):
        patched.setattr(Folder, "rename", fail_rename)
        run(streams.stream_dump_tokenize)
    expected = run_duckdb_query("stream_dump_tokenize", odd_tables)
    assert_same_rows(run(streams.stream_dump_tokenize), expected)


def test_corrected_file_overwrites_its_accepted_and_rejected_rows(run):
    valid = "1,2,,u,t," + "kota " * 30
    invalid = "x,2,,u,t,kota"
    run(
        dumps.csv_dump_ingest,
        dump_records=[(1, "a", valid), (2, "a", invalid), (3, "b", valid)],
    )
    corrected = run(
        dumps.csv_dump_ingest, dump_records=[(1, "a", valid), (2, "a", valid)]
    )
    assert_same_rows(corrected, [("a", "accepted", 2, 1), ("b", "accepted", 1, 3)])
    corrupted = run(dumps.csv_dump_ingest, dump_records=[(3, "b", invalid)])
    assert_same_rows(corrupted, [("a", "accepted", 2, 1), ("b", "bad_id", 1, 3)])


def test_model_change_rescores_all_pages(run, tmp_path):
    run(maintenance.topic_scores_refresh)
    name_mapping = {"current": "previous", "previous": "current", "coarse": "coarse"}
    swapped_tables = {
        table: [
            (name_mapping[row[0]], *row[1:]) for row in make_edge_case_rows()[table]
        ]
        for table in ("saved_models", "saved_vocab", "saved_weights")
    }
    actual = run(maintenance.topic_scores_refresh, **swapped_tables)
    assert_same_rows(actual, run_duckdb_query("topic_scores_refresh", str(tmp_path)))


def test_stop_list_change_recomputes_term_statistics(run, tmp_path):
    run(maintenance.term_stats_incremental)
    actual = run(maintenance.term_stats_incremental, stop_words=[("id", "bola")])
    assert_same_rows(actual, run_duckdb_query("term_stats_incremental", str(tmp_path)))
