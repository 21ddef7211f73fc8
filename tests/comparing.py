"""Helpers for comparing tables regardless of row order and running reference SQL in DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from topicloom.queries import sql
from topicloom.sources.tables import SCHEMAS, table_path

Rows = DataFrame | pa.Table | Iterable[Sequence]


def run_duckdb_query(name: str, data_dir: str) -> pa.Table:
    """Run the named query's SQL in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return connection.sql(sql.build_statement(name)).to_arrow_table()


def to_sorted_rows(table: Rows) -> list[tuple]:
    """Return the rows as tuples in canonical order, with timestamps normalized to UTC."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted((tuple(map(_normalize_value, row)) for row in table), key=_sort_key)


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert _is_close(
            row, expected_row, tolerance
        ), f"{row!r:.400} instead of {expected_row!r:.400}"


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, tuple))
    ]
    return exact_values, [value for value in row if isinstance(value, float)], repr(row)


def _is_close(value, other, tolerance: float) -> bool:
    if isinstance(value, tuple) and isinstance(other, tuple):
        pairs = zip(value, other, strict=False)
        return len(value) == len(other) and all(
            _is_close(a, b, tolerance) for a, b in pairs
        )
    if isinstance(value, float) and isinstance(other, (float, int)):
        return math.isclose(value, other, rel_tol=tolerance, abs_tol=tolerance * 1e-3)
    return value == other
