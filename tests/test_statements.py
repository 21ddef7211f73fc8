"""Tests that each query with a reference SQL statement matches the DuckDB result."""

import inspect

import pytest

from tests.comparing import assert_same_rows, run_duckdb_query
from topicloom.cli import discover_queries
from topicloom.queries import sql


def check(spark, name, folder, **options):
    actual = discover_queries()[name](spark, folder, **options)
    expected = run_duckdb_query(name, folder)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", sql.names())
def test_matches_duckdb_on_edge_case_tables(spark, odd_tables, tmp_path, name):
    """Queries that write output run twice in the same folder to verify idempotency."""
    if "output" in inspect.signature(discover_queries()[name]).parameters:
        check(spark, name, odd_tables, output=str(tmp_path))
        check(spark, name, odd_tables, output=str(tmp_path))
    else:
        check(spark, name, odd_tables)


@pytest.mark.parametrize("name", sql.names())
def test_matches_duckdb_on_sample_tables(spark, tiny_tables, name):
    check(spark, name, tiny_tables)
