"""Utilities for paths and small marker files on any Hadoop-compatible file system."""

import json
import os
import uuid
from typing import Any

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Join path segments onto ``folder``."""
    return "/".join([str(folder).rstrip("/"), *names])


def resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
    filesystem, hadoop_path = resolve_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def check_no_overlap(spark: SparkSession, output: str, *inputs: str) -> None:
    """Raise if ``output`` equals or contains an input path, since writing to it could destroy that input."""
    for path in inputs:
        if _canonicalize_path(spark, path).startswith(
            _canonicalize_path(spark, output)
        ):
            raise ValueError(f"the output folder {output} contains the input {path}")


def _canonicalize_path(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = resolve_path(spark, path)
    uri = filesystem.makeQualified(hadoop_path).toUri()
    location = (
        os.path.realpath(uri.getPath()) if uri.getScheme() == "file" else uri.toString()
    )
    return location.rstrip("/") + "/"


def archive_outputs(spark: SparkSession, folder: str, *names: str) -> None:
    """Archive existing outputs under the folder's ``_retired/``, which readers ignore, instead of deleting them."""
    archive_folder = join(folder, "_retired", uuid.uuid4().hex)
    for name in names:
        filesystem, source_path = resolve_path(spark, join(folder, name))
        _, archive_path = resolve_path(spark, join(archive_folder, name))
        if not filesystem.exists(source_path):
            continue
        if not (
            filesystem.mkdirs(archive_path.getParent())
            and filesystem.rename(source_path, archive_path)
        ):
            raise OSError(f"cannot move the earlier {name}/ out of {folder}")


def write_marker(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Atomically create a small JSON marker file. An existing marker is never overwritten."""
    filesystem, marker_path = resolve_path(spark, path)
    temp_path = marker_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if filesystem.exists(marker_path) or not filesystem.rename(temp_path, marker_path):
        raise FileExistsError(f"another writer has already written {path}")


def read_marker(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Return a marker's parsed JSON content, or None if the file is missing or truncated."""
    filesystem, marker_path = resolve_path(spark, path)
    if not filesystem.exists(marker_path):
        return None
    stream = filesystem.open(marker_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
