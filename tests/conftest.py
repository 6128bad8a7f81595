"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tillhouse.plans.layers import Lakehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a zone with daylight saving time to verify that results are time zone independent.
        .config("spark.sql.session.timeZone", "Europe/Amsterdam")
        # Planning and codegen dominate runtime on tiny tables; these settings reduce that overhead.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "3000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Yield a function that sets Spark session config for the duration of one test."""
    changed_keys = []

    def set_config(settings: dict) -> None:
        for key, value in settings.items():
            changed_keys.append(key)
            spark.conf.set(key, value)

    yield set_config
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_on_a_cluster(configure) -> None:
    """Disable partition coalescing and auto-broadcast joins so tiny tables stay distributed."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    return Lakehouse.at(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder that holds the sf0.001, sf0.01 and sf0.1 data folders."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.write_data_dir(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return awkward.write_data_dir(tmp_path_factory.mktemp("empty"), {})
