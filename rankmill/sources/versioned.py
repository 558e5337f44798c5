"""Versioned Parquet tables.

Each version is written to its own folder and becomes visible only once its commit marker exists. A failed write
therefore leaves the table unchanged, and a retry can detect that its version is already committed.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank
from pyspark.sql.types import StructType

from rankmill.sources import folders
from rankmill.sources.tables import empty_table

_MARKER_SUFFIX = ".json"
_COMPACTION_FACTOR = 8


class VersionedFolder:
    """Tracks a folder's committed versions and their commit metadata."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        names = folders.list_folder(self.spark, folders.join(self.folder, "_commits"))
        return [
            int(name.removesuffix(_MARKER_SUFFIX))
            for name in names
            if name.endswith(_MARKER_SUFFIX)
        ]

    def next_version(self) -> int:
        """Return the version number that follows the latest commit."""
        return max(self.versions(), default=-1) + 1

    def has(self, version: int) -> bool:
        """Return whether the version is committed."""
        return folders.exists(self.spark, self._marker(version))

    def path(self, version: int) -> str:
        """Return the path of the version's data folder."""
        return folders.join(self.folder, f"v{version:010d}")

    def commit(self, version: int, **metadata: Any) -> None:
        """Write the commit marker, making a fully written version visible to readers."""
        folders.write_marker(self.spark, self._marker(version), metadata)

    def notes(self, version: int) -> dict[str, Any]:
        """Return the metadata passed to ``commit``."""
        return folders.read_marker(self.spark, self._marker(version)) or {}

    def _layers(self, before: int | None) -> list[int]:
        """Return the versions that make up the table, as listed by the latest commit (prior to ``before``, if set)."""
        versions = [
            version for version in self.versions() if before is None or version < before
        ]
        return self.notes(versions[-1])["layers"] if versions else []

    def _marker(self, version: int) -> str:
        return folders.join(self.folder, "_commits", f"{version:010d}{_MARKER_SUFFIX}")


class AppendTable(VersionedFolder):
    """An append-only versioned table."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        super().__init__(spark, folder)
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names

    def append(self, df: DataFrame, version: int) -> None:
        """Append the rows, unless this version is already committed."""
        if not self.has(version):
            df.select(*self.columns).write.parquet(self.path(version), mode="overwrite")
            self.commit(version)

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._read(self.versions())

    def _read(self, versions: Sequence[int]) -> DataFrame:
        paths = [self.path(version) for version in versions]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty_table(self.spark, self.schema)
        )


class LookupTable(AppendTable):
    """An ``AppendTable`` optimized for its writer's per-batch range lookups on the ``order`` column.

    Every eighth version compacts the previous seven, every 64th the previous 63, and so on, sorted by that column.
    Readers therefore open few folders, and their filters skip most of the files.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, order: str):
        super().__init__(spark, folder, schema)
        self.order = order

    def append(self, df: DataFrame, version: int) -> None:
        """Append the rows and compact if due, unless this version is already committed."""
        if self.has(version):
            return
        compaction_span, df, layers = (
            1,
            df.select(*self.columns),
            self._layers(before=version),
        )
        while version and version % (compaction_span * _COMPACTION_FACTOR) == 0:
            compaction_span *= _COMPACTION_FACTOR
        if layers_to_compact := [
            layer for layer in layers if layer > version - compaction_span
        ]:
            df = df.union(self._read(layers_to_compact)).orderBy(self.order)
        df.write.parquet(self.path(version), mode="overwrite")
        self.commit(
            version, layers=[*layers[: len(layers) - len(layers_to_compact)], version]
        )

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._read(self._layers(before=None))


class KeyedTable(VersionedFolder):
    """A merge-on-read table in which each version replaces all rows for the keys it contains.

    An upsert writes only a delta, which readers merge with the latest snapshot. Every ``snapshot_every``
    versions an upsert writes a new snapshot instead, which keeps reads cheap. Keys must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 20,
    ):
        super().__init__(spark, folder)
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.keys = list(keys)
        self.snapshot_every = snapshot_every

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert the rows as ``version`` (by default the next one), unless it is already committed."""
        version = self.next_version() if version is None else version
        if self.has(version):
            return
        layers = self._layers(before=version)
        if len(layers) >= self.snapshot_every:
            df = self._overlay(self.read(before=version), df)
            layers = []
        versioned_df = df.select(
            *self.columns, lit(version).cast("bigint").alias("_version")
        )
        versioned_df.write.parquet(
            self.path(version), mode="overwrite", compression="zstd"
        )
        self.commit(version, layers=[*layers, version])

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state just before the given version."""
        layers = self._layers(before)
        if not layers:
            return empty_table(self.spark, self.schema)
        snapshot_path, *delta_paths = map(self.path, layers)
        base_df = self.spark.read.schema(self.schema).parquet(snapshot_path)
        if not delta_paths:
            return base_df
        delta_df = self.spark.read.schema(f"{self.schema}, _version BIGINT").parquet(
            *delta_paths
        )
        if len(delta_paths) > 1:
            version_rank = rank().over(
                Window.partitionBy(*self.keys).orderBy(desc("_version"))
            )
            delta_df = delta_df.withColumn("_age", version_rank).filter("_age = 1")
        return self._overlay(base_df, delta_df)

    def _overlay(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        unchanged_df = base_df.join(delta_df.select(*self.keys), self.keys, "left_anti")
        return unchanged_df.select(*self.columns).union(delta_df.select(*self.columns))
