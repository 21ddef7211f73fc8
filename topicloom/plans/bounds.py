"""Size checks that guard collect and broadcast operations."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

# Roughly 200 MB as a hash table, assuming each row has a key and a few numeric columns.
MAX_BROADCAST_ROWS = 2_000_000


class TooManyRowsError(ValueError):
    """Raised when a table expected to be small, such as a stop list or model, exceeds its limit."""


def collect_bounded(frame: DataFrame, limit: int, what: str) -> list[Row]:
    """Collect all rows of a small table, raising instead of truncating if it exceeds ``limit``."""
    rows = frame.take(limit + 1)
    _check_row_limit(len(rows), limit, what)
    return rows


def collect_bounded_arrow(frame: DataFrame, limit: int, what: str) -> pa.Table:
    """Collect rows as an Arrow table, with the same limit check as ``collect_bounded``."""
    table = frame.limit(limit + 1).toArrow()
    _check_row_limit(table.num_rows, limit, what)
    return table


def broadcast_if_small(frame: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is small, else fall back to a shuffle join.

    ``max_rows`` is a known upper bound on the row count; if omitted, the rows are counted. In the
    shuffle join, adaptive query execution splits skewed partitions.
    """
    row_count = frame.count() if max_rows is None else max_rows
    return F.broadcast(frame) if row_count <= MAX_BROADCAST_ROWS else frame


def _check_row_limit(rows: int, limit: int, what: str) -> None:
    if rows > limit:
        raise TooManyRowsError(f"Expected at most {limit:,} {what}")
