"""Shared fixtures for the local Spark session and test datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import make_edge_case_rows, write_tables
from topicloom.queries.inputs import EncyclopediaDataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local Spark session, deliberately not in UTC to catch time-zone-dependent results."""
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    """Small hand-built tables covering nulls, ties, duplicates and boundary cases."""
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_rows())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    """Empty text tables, with the same stop lists, configs and models as ``odd_tables``."""
    empty_overrides = {
        name: [] for name in ("articles", "article_edits", "dump_records", "pages")
    }
    return write_tables(
        tmp_path_factory.mktemp("empty"), {**make_edge_case_rows(), **empty_overrides}
    )


@pytest.fixture(scope="session")
def odd(spark, odd_tables) -> EncyclopediaDataset:
    return EncyclopediaDataset(spark, odd_tables)


@pytest.fixture(scope="session")
def sample(spark, sample_tables) -> EncyclopediaDataset:
    return EncyclopediaDataset(spark, sample_tables)
