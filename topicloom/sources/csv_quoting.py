"""Detect CSV files in which an unclosed quote would cause subsequent records to be lost.

Spark's CSV reader silently parses everything up to the next quote as one field. This check reads
plain text lines instead, so even a single large file is validated in parallel. Each line defines a
state transition, where the state is whether the parser is inside or outside a quoted field.
Transitions are composed in order, first within each split and then across a file's splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

OUTSIDE, INSIDE, BROKEN = range(3)
QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
# Like Spark's reader, tolerate a stray quote within a single line, since no records are lost.
FIELD_PATTERN = rf'(?:"{QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'
ENDS_OUTSIDE_QUOTES_PATTERN = rf"(?:,{FIELD_PATTERN})*+\z"
ENDS_INSIDE_QUOTES_PATTERN = rf'(?:,{FIELD_PATTERN})*+,"{QUOTED_CONTENT_PATTERN}\z'


def find_files_with_unclosed_quotes(spark: SparkSession, path: str) -> DataFrame:
    """Return each ``file`` that ends inside quotes or closes a multiline quote mid-field."""
    line = F.col("value")
    from_outside = F.when(
        F.concat(F.lit(","), line).rlike(rf"\A{ENDS_OUTSIDE_QUOTES_PATTERN}"), OUTSIDE
    )
    from_inside = (
        F.when(line.rlike(rf"\A{QUOTED_CONTENT_PATTERN}\z"), INSIDE)
        .when(
            line.rlike(rf'\A{QUOTED_CONTENT_PATTERN}"{ENDS_OUTSIDE_QUOTES_PATTERN}'),
            OUTSIDE,
        )
        .when(
            line.rlike(rf'\A{QUOTED_CONTENT_PATTERN}"{ENDS_INSIDE_QUOTES_PATTERN}'),
            INSIDE,
        )
    )
    transition = F.array(
        from_outside.otherwise(INSIDE), from_inside.otherwise(BROKEN), F.lit(BROKEN)
    )
    return (
        spark.read.text(path)
        .filter(line.contains('"'))
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("line"),
            transition.alias("after"),
        )
        .groupBy("file", "split")
        .agg(_compose_transitions("line"))
        .groupBy("file")
        .agg(_compose_transitions("split"))
        .filter(F.col("after")[OUTSIDE] != OUTSIDE)
        .select("file")
    )


def _compose_transitions(order_col: str) -> Column:
    """Compose a group's state transitions into one, ordered by ``order_col``."""
    transitions = F.sort_array(F.collect_list(F.struct(order_col, "after")))["after"]
    identity = F.lit([OUTSIDE, INSIDE, BROKEN])
    composed = F.aggregate(
        transitions, identity, lambda acc, step: F.transform(acc, lambda s: step[s])
    )
    return composed.alias("after")
