"""Readers for raw releases, each a folder with a manifest and optionally compressed JSON Lines chunks.

A release's ID is the zero-based index of its folder in the input list.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, sha2, when

from rankmill.operators.grouping import union_all
from rankmill.sources import folders
from rankmill.sources.line_files import read_lines
from rankmill.sources.tables import empty_table

MANIFEST_NAME = "manifest.json"
CHUNK_SUFFIXES = (".jsonl", ".jsonl.zst", ".jsonl.gz")

_CHUNK_PATTERN = "*{" + ",".join(CHUNK_SUFFIXES) + "}"
_MANIFEST_SCHEMA = "chunk_count INT, chunks ARRAY<STRUCT<file: STRING, name: STRING, sha256: STRING, records: BIGINT>>"


def read_manifests(spark: SparkSession, release_folders: Sequence[str]) -> DataFrame:
    """Return ``(release_id, chunk_count, chunks)`` for each release that has a manifest."""
    paths = [folders.join(folder, MANIFEST_NAME) for folder in release_folders]
    manifest = from_json("value", _MANIFEST_SCHEMA).alias("manifest")
    manifests = [
        spark.read.text(path, wholetext=True)
        .select(manifest)
        .select(_release_id(index), "manifest.*")
        for index, path in enumerate(paths)
        if folders.exists(spark, path)
    ]
    return union_all(
        [empty_table(spark, f"release_id BIGINT, {_MANIFEST_SCHEMA}"), *manifests]
    )


def read_release_lines(
    spark: SparkSession, release_folders: Sequence[str], extra_paths: Sequence[str] = ()
) -> DataFrame:
    """Read the chunks, then ``extra_paths`` (null release ID), as ``(line_id, release_id, file_name, line_text)``."""
    lines = read_lines(spark, *release_folders, *extra_paths, pattern=_CHUNK_PATTERN)
    release_id = when(
        col("source") < len(release_folders), col("source").cast("bigint")
    )
    return lines.select(
        "line_id", release_id.alias("release_id"), "file_name", "line_text"
    )


def read_file_digests(spark: SparkSession, release_folders: Sequence[str]) -> DataFrame:
    """Checksum each raw chunk file as ``(release_id, file_name, actual_sha256)``; Spark limits binary files to 2 GB."""
    return union_all(
        spark.read.load(folder, "binaryFile", pathGlobFilter=_CHUNK_PATTERN).select(
            _release_id(index),
            "_metadata.file_name",
            sha2("content", 256).alias("actual_sha256"),
        )
        for index, folder in enumerate(release_folders)
    )


def _release_id(index: int) -> Column:
    return lit(index).cast("bigint").alias("release_id")
