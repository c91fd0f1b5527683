"""Shared fixtures: a single Spark session and the sample tables under TEST_DATA_DIR."""

from __future__ import annotations

import os
from contextlib import ExitStack

import pytest

from tests.building import DataFrameBuilder
from tests.comparing import connect
from tillstar import Warehouse, build_session
from tillstar.session import temporary_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    # Retry failed tasks once to mimic task retries on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(samples) -> str:
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def duck(data_dir):
    with connect(data_dir) as connection:
        yield connection


@pytest.fixture(scope="session")
def build(spark) -> DataFrameBuilder:
    return DataFrameBuilder(spark)


@pytest.fixture
def warehouse(spark, build, tmp_path) -> Warehouse:
    """Return a warehouse with the builder's default dimensions and an empty fact table."""
    return Warehouse(spark, str(tmp_path / "warehouse"), base=build.star())


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(temporary_settings(spark, settings))


@pytest.fixture
def many_tasks(configure):
    """Disable AQE coalescing so small inputs spread across shuffle partitions like large ones."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
