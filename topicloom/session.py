"""Spark session setup for command-line jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(app_name: str = "topicloom") -> SparkSession:
    """Get or create a session. Master, memory and parallelism are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
