"""Helpers to build a SparkSession and temporarily override its settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from rankmill.functions.json_values import ALLOW_DUPLICATE_KEYS_CONF

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    ALLOW_DUPLICATE_KEYS_CONF: "true",
    # Iterative jobs accumulate checkpoints and shuffle files, which Spark cleans up only after garbage collection.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.cleaner.periodicGC.interval": "2min",
    # Streaming jobs keep state for every ID they have seen, which is too large for the JVM heap.
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session for the library's jobs; ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("rankmill").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply runtime settings inside the block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
