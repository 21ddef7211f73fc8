"""Column expressions for validating and parsing raw RFC 4180 records and their fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType, LongType, TimestampType

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
RECORD_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
UTC_TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"

# Formats allowed in a dump. Spark's casts alone would also accept padding, "NaN" and bare dates.
PATTERNS_BY_TYPE = {
    IntegerType(): INTEGER_PATTERN,
    LongType(): INTEGER_PATTERN,
    DoubleType(): DECIMAL_PATTERN,
    TimestampType(): UTC_TIMESTAMP_PATTERN,
}


def is_single_record(raw_record: Column) -> Column:
    """Check whether a string is exactly one correctly quoted record."""
    return raw_record.rlike(RECORD_PATTERN)


def field_count(raw_record: Column) -> Column:
    """Count the fields in a correctly quoted record."""
    return F.length(F.regexp_replace(raw_record, r'"[^"]*+"|[^",]++', "")) + 1


def quote_field(value: Column) -> Column:
    """Escape and quote a string as a single CSV field."""
    return F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))


def parse_field(text: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type``, returning null if it is empty or invalid for that type."""
    pattern = PATTERNS_BY_TYPE.get(data_type)
    return F.when(
        text != "" if pattern is None else text.rlike(pattern), text
    ).try_cast(data_type)
