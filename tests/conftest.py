"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from rankmill.operators.skew import MIN_HOT_ROWS_SETTING
from rankmill.runtime.scratch import SHARED_FOLDER_SETTING
from rankmill.runtime.session import (
    STATE_STORE_SETTING,
    build_session,
    session_settings,
)
from tests.support.odd_tables import make_edge_case_tables
from tests.support.tables import Tables

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# RocksDB, checksum files, large memory pages and the optimizing JIT compiler only add overhead on tiny tables.
SMALL_TABLE_SETTINGS = {
    STATE_STORE_SETTING: f"{_STREAMING_PACKAGE}.state.HDFSBackedStateStoreProvider",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.buffer.pageSize": "1m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}


def pytest_addoption(parser):
    parser.addoption(
        "--thorough",
        action="store_true",
        help="run every query on empty tables, not only the main ones",
    )


def pytest_runtest_setup(item):
    if item.get_closest_marker("thorough") and not item.config.getoption("--thorough"):
        pytest.skip("runs with --thorough")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.local.dir": str(tmp_path_factory.mktemp("local")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        **SMALL_TABLE_SETTINGS,
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Force large-table code paths: disable auto-broadcast and partition coalescing, and lower the hot-key threshold."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        MIN_HOT_ROWS_SETTING: "4",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def tables(tmp_path_factory):
    """Provide small edge-case tables or, if TEST_TABLES is set, that dataset under TEST_DATA_DIR."""
    if name := os.environ.get("TEST_TABLES"):
        return _load_test_tables(name)
    return Tables.write(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def sample_tables():
    """Provide tables large enough to evaluate estimates and models."""
    return _load_test_tables(os.environ.get("TEST_TABLES", "sf0.01"))


def _load_test_tables(name):
    return Tables(
        Path(
            os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set"),
            name,
        )
    )
