"""Scratch storage that keeps intermediate results in the cluster's shared folder so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from rankmill.sources import folders
from rankmill.sources.tables import write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Maps each shared folder to this run's scratch subfolder.
_run_folders: dict[str, str] = {}

# The folder of the current thread's innermost ``scratch_scope``.
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


@cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="rankmill-", ignore_cleanup_errors=True)


def resolve_shared_folder(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the folder shared by all executors, setting it as the checkpoint directory if none is set.

    The session setting takes precedence over ``fallback``. Only a local-mode session may omit both.
    """
    sc = spark.sparkContext
    configured_folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not (configured_folder or fallback or sc.master.startswith("local")):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_folder or fallback or _local_temp_folder().name)
    return configured_folder or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this run's scratch folder."""
    shared_folder = resolve_shared_folder(spark)
    run_folder = _run_folders.setdefault(
        shared_folder, folders.join(shared_folder, f"rankmill-{uuid.uuid4().hex}")
    )
    return folders.join(
        _scope_folder.get() or run_folder, f"{prefix}-{uuid.uuid4().hex[:12]}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the ``new_scratch_path`` paths that this thread created inside the block."""
    scope_path = new_scratch_path(spark, "scope")
    token = _scope_folder.set(scope_path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        _delete_folder(spark, scope_path)


def release_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch folders; DataFrames backed by them become unreadable."""
    while _run_folders:
        _delete_folder(spark, _run_folders.popitem()[1])


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` and read them back to truncate the lineage and give the optimizer accurate size statistics."""
    return write_table(rows, new_scratch_path(rows.sparkSession, "table"))


def materialize_texts(rows: DataFrame) -> DataFrame:
    """Materialize text-heavy rows with zstd, since they benefit from stronger compression."""
    return write_table(rows, new_scratch_path(rows.sparkSession, "table"), codec="zstd")


def materialize_with_metrics(
    rows: DataFrame, **totals: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the named aggregates in the same pass."""
    return store_with_metrics(
        rows, materialize, [expr.alias(name) for name, expr in totals.items()]
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage with a reliable checkpoint, which preserves partitioning."""
    resolve_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def store_with_metrics(
    rows: DataFrame,
    store_fn: Callable[[DataFrame], DataFrame],
    totals: Sequence[Column],
) -> tuple[DataFrame, dict[str, Any]]:
    """Return ``store_fn(rows)`` and the observed values of the aliased aggregates in ``totals``.

    Metrics are collected in the job's final stage, the only stage where Spark does not double-count retried tasks.
    """
    observation = Observation()
    return store_fn(rows.observe(observation, *totals)), observation.get


def _delete_folder(spark: SparkSession, scratch_folder: str) -> None:
    filesystem, path = folders.resolve_path(spark, scratch_folder)
    filesystem.delete(path, True)
