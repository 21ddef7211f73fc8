"""Schema inference and type casting for CSV fields read as strings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from topicloom.functions.csv_fields import parse_field

# Candidate types for inference, narrowest first, keyed by the name of their count column.
CANDIDATE_TYPES = {
    "n_whole": LongType(),
    "n_numeric": DoubleType(),
    "n_time": TimestampType(),
}


def profile_types(df: DataFrame) -> DataFrame:
    """Return each column's narrowest compatible type and its count of parseable values per type."""
    types = {"n_values": StringType(), **CANDIDATE_TYPES}
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("position"),
            *(
                F.count(parse_field(F.col(f"`{name}`"), dtype)).alias(count_col)
                for count_col, dtype in types.items()
            ),
        )
        for position, name in enumerate(df.columns)
    ]
    compatible_types = [
        F.when(
            (F.col(count_col) > 0) & (F.col(count_col) == F.col("n_values")),
            dtype.simpleString(),
        )
        for count_col, dtype in CANDIDATE_TYPES.items()
    ]
    return (
        df.agg(F.array(*profiles).alias("columns"))
        .select(F.inline("columns"))
        .withColumn("inferred_type", F.coalesce(*compatible_types, F.lit("string")))
        .select("column_name", "position", "inferred_type", *types)
    )


def infer_schema(df: DataFrame) -> StructType:
    """Build a schema from the types inferred by ``profile_types``. Requires one full scan."""
    columns = profile_types(df).collect()
    return StructType.fromDDL(
        ", ".join(f"`{c.column_name}` {c.inferred_type}" for c in columns)
    )


def apply_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast each field independently, so only empty or invalid values become null."""
    return df.select(
        *(parse_field(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in schema)
    )
