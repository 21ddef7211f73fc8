"""UTC date expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_day_number(timestamp: Column | str) -> Column:
    """Return the number of whole UTC days since 1970-01-01."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(utc_day_number(timestamp))


def utc_month_number(timestamp: Column | str) -> Column:
    """Return the number of UTC months since year 0, so consecutive months differ by one."""
    date = utc_date(timestamp)
    return F.year(date) * 12 + F.month(date) - 1


def month_label(month_number: Column) -> Column:
    """Format a ``utc_month_number`` as a label such as '2024-03', preserving nulls."""
    label = F.format_string(
        "%04d-%02d", F.floor(month_number / 12), F.pmod(month_number, 12) + 1
    )
    return F.when(month_number.isNotNull(), label)
