"""Write the source tables for a model's four charts."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.operators import charts
from topicloom.plans.actions import run_concurrently


def write_chart_tables(
    top_terms: DataFrame, scored: DataFrame, key: str, folder: str
) -> dict[str, DataFrame]:
    """Write 'bars', 'cloud', 'dominance' and 'heatmap' to ``folder``, overwriting existing tables.

    Both inputs are read twice, so materialize them first. Returns the tables read from storage.
    """
    spark = scored.sparkSession
    tables = {
        "bars": charts.build_term_bars(top_terms),
        "cloud": charts.build_word_clouds(top_terms),
        "dominance": charts.count_dominant_topics(scored),
        "heatmap": charts.build_heat_map_cells(
            charts.select_heat_map_sample(scored, key), key
        ),
    }

    def write_table(name: str) -> DataFrame:
        tables[name].write.mode("overwrite").parquet(f"{folder}/{name}")
        return spark.read.schema(tables[name].schema).parquet(f"{folder}/{name}")

    written = run_concurrently(spark, *(partial(write_table, name) for name in tables))
    return dict(zip(tables, written, strict=True))


def chart_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Union the chart tables in long format: ``report``, ``topic_id``, ``item`` and ``value``."""
    chart_columns = {
        "bars": (F.col("term"), "weight"),
        "cloud": (F.col("term"), "relative_size"),
        "dominance": (F.lit("articles"), "n_articles"),
        "heatmap": (F.col("label"), "probability"),
    }
    long_tables = [
        tables[report].select(
            F.lit(report).alias("report"),
            "topic_id",
            item.alias("item"),
            F.col(value).cast("double").alias("value"),
        )
        for report, (item, value) in chart_columns.items()
    ]
    return reduce(DataFrame.union, long_tables)
