"""Shared fixtures for the Spark session and test directories."""

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cohortlake.session import build_session
from cohortlake.sources.lake import Lake
from tests.odd_tables import write_edge_case_tables
from tests.support import env_path_or_skip


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session with a large UTC offset; results must not depend on the time zone."""
    session = build_session(
        "cohortlake tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def study_data() -> str:
    """Return the directory of the smallest provided study dataset."""
    return env_path_or_skip("TEST_DATA_DIR", "sf0.001")


@pytest.fixture(scope="session")
def larger_study_data() -> str:
    """Return the directory of a study dataset with enough subjects for statistical analysis."""
    return env_path_or_skip("TEST_DATA_DIR", "sf0.01")


@pytest.fixture(scope="session")
def odd_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables containing nulls, duplicates and malformed values."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def inbox(spark: SparkSession, tmp_path: Path) -> Path:
    """Return a fresh landing directory path for input tables."""
    return tmp_path / "inbox"


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    """Return an empty lake."""
    return Lake(spark, str(tmp_path / "lake"))
