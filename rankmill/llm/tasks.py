"""Task utilities for the operators: per-worker model caching, shared storage access and stage materialization."""

import os
from collections.abc import Callable
from typing import Any

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

from rankmill.runtime.scratch import materialize
from rankmill.runtime.session import session_settings
from rankmill.sources import folders

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class WorkerSingleton[Built]:
    """An object built lazily from broadcast data, once per Python worker, and cached across tasks.

    The data must be plain values or arrays, and the caller is responsible for bounding its size.
    """

    def __init__(self, spark: SparkSession, factory: Callable[[Any], Built], data: Any):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self) -> Built:
        """Return this worker's instance, building it on first access."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["data"])
        return cache["built"]


def materialize_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Materialize a stage that shuffles the corpus, and let Spark delete its shuffle files immediately afterwards."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        return materialize(df)


def use_small_batches(spark: SparkSession) -> None:
    """Lower the Arrow batch size from 64 MB to 4 MB for the rest of the session, unless it is already configured.

    Both the JVM and Python keep buffers of that size, and the operators process smaller slices anyway. Results are
    unaffected.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, so that tasks and Spark resolve it to the same location."""
    filesystem, hadoop_path = folders.resolve_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toString()


def create_file(dir_uri: str, name: str) -> pa.NativeFile:
    """Open a new file for uncompressed binary writes. ``dir_uri`` must be qualified with ``qualify_path``."""
    filesystem, path = pyarrow.fs.FileSystem.from_uri(dir_uri)
    filesystem.create_dir(path)
    return filesystem.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=2**20
    )


def open_file(dir_uri: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads. ``dir_uri`` must be qualified with ``qualify_path``."""
    filesystem, path = pyarrow.fs.FileSystem.from_uri(dir_uri)
    return filesystem.open_input_file(f"{path}/{name}")


def task_attempt_tag() -> str:
    """Return a random file name tag that prevents multiple attempts of a task from writing to the same file."""
    return os.urandom(6).hex()
