"""Shared pytest configuration and fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

BUILT_TABLES_SCALE = "awkward"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=f"sf0.01,{BUILT_TABLES_SCALE}",
        help=f"comma-separated folders under TEST_DATA_DIR to run the jobs on, or '{BUILT_TABLES_SCALE}'",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir", metafunc.config.getoption("tables").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Use a time zone with a DST transition in March to verify that timezone-naive timestamps are never shifted.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def given_tables() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])
