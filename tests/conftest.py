"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tablon.operators.ordered import HOT_KEY_ROWS_SETTING
from tablon.operators.partitioning import TASK_SIZE_SETTING
from tablon.session import build_session
from tablon.sources.tables import SCHEMAS
from tests.support.awkward_tables import EdgeCaseTableGenerator
from tests.support.rows import append_input_rows

# Tests run many tiny jobs, for which large buffers and the JVM's optimizing compiler do not pay off.
SETTINGS_FOR_SMALL_DATA = {
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn512m -XX:MetaspaceSize=512m"
    ),
    "spark.buffer.pageSize": "1m",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        **SETTINGS_FOR_SMALL_DATA,
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone far from UTC to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_huge(spark):
    """Force large-table code paths on small data: split hot keys, disable partition coalescing and auto-broadcast."""
    settings = {
        HOT_KEY_ROWS_SETTING: "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def tiny_tasks(spark):
    """Force operators to use their distributed code paths instead of their small-input fast paths."""
    spark.conf.set(TASK_SIZE_SETTING, "0.000001")
    yield
    spark.conf.unset(TASK_SIZE_SETTING)


def _sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Data directory with representative sample tables."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Like ``sample_dir``, but with enough rows for model training."""
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Data directory with edge-case tables, each split across two files."""
    directory = tmp_path_factory.mktemp("awkward")
    generator = EdgeCaseTableGenerator(seed=1)
    for name in SCHEMAS:
        rows = getattr(generator, name)()
        append_input_rows(directory, name, rows[::2])
        append_input_rows(directory, name, rows[1::2])
    return str(directory)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Data directory with empty tables."""
    directory = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        append_input_rows(directory, name, [])
    return str(directory)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(f"{request.param}_dir")
