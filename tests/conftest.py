"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from larder.settings import SESSION_OPTIONS
from larder.sources.layers import Layer
from tests.awkward_shop import write_edge_case_dataset
from tests.support import TIGHT_LIMITS, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    options = SESSION_OPTIONS | {
        "spark.checkpoint.dir": tmp_path_factory.mktemp("checkpoints"),
        "spark.sql.warehouse.dir": tmp_path_factory.mktemp("warehouse"),
        "spark.sql.shuffle.partitions": 3,
        "spark.default.parallelism": 3,
        # Results must not depend on the time zone, so run the tests in an unusual one.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.enabled": False,
        "spark.ui.showConsoleProgress": False,
        # The inputs are tiny, so tune the JVM for startup time.
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = SparkSession.builder.master("local[*]").config(map=options).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_shop() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_shop() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(folder)
    return str(folder)


@pytest.fixture
def tight_limits(spark: SparkSession) -> Iterator[None]:
    with configured(spark, TIGHT_LIMITS):
        yield


@pytest.fixture
def layer(spark: SparkSession, tmp_path: Path) -> Callable[[str], Layer]:
    """Return a factory for named layers in the test's temporary folder."""
    return lambda name: Layer(spark, str(tmp_path / name))
