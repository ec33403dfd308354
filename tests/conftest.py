from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from playtally.events.labels import Labels
from playtally.operators.timeline import SMALL_GROUP_SETTING
from playtally.runtime import build_session
from tests.support import settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a Spark session with a time zone deliberately far from UTC, since results must not depend on it."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.driver.memory": "3g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large(data_root: Path) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def labels(spark: SparkSession, small: str) -> Labels:
    return Labels(spark.read.parquet(f"{small}/value_labels.parquet"))


@pytest.fixture
def cutting_small_groups(spark: SparkSession) -> Iterator[None]:
    """Lower the small-group threshold so that timelines split even test-sized groups."""
    with settings(spark, {SMALL_GROUP_SETTING: "4"}):
        yield
