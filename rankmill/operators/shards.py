"""Split rows into shards of bounded size, for computations with too many intermediate pairs to shuffle."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, xxhash64

from rankmill.functions import ColumnOrName
from rankmill.runtime.session import parallelism

# Smaller shards are not worth the task overhead, and larger ones cause memory pressure.
MIN_SHARD_ROWS = 50_000
MAX_SHARD_ROWS = 4_000_000

_PACK_BUFFER_BYTES = 32 * 2**20
_KEYS_TRIED_PER_SHARD = 32
_MIN_FRAME_BYTES = 1000


def shard_count(spark: SparkSession, rows: int, most_rows: int = MAX_SHARD_ROWS) -> int:
    """Return the number of shards: one per core, adjusted for the shard size limits, and at least two."""
    return max(
        2, min(parallelism(spark), rows // MIN_SHARD_ROWS), math.ceil(rows / most_rows)
    )


class Shards:
    """Keys for a ``shard`` column, chosen to hash to distinct partitions so that each shard gets its own task."""

    def __init__(self, spark: SparkSession, count: int):
        candidate_keys = spark.range(0, _KEYS_TRIED_PER_SHARD * count, 1, 1).selectExpr(
            "int(id) AS shard"
        )
        self.count = count
        key_by_partition = dict(
            candidate_keys.select(pmod(F.hash("shard"), lit(count)), "shard").collect()
        )
        self.keys = sorted(key_by_partition.values())
        self.in_task_order = [
            key_by_partition[partition] for partition in sorted(key_by_partition)
        ]

    def of(self, key: ColumnOrName) -> Column:
        """Return the shard that ``key`` hashes to."""
        return lit(self.keys)[pmod(xxhash64(key), lit(len(self.keys))).cast("int")]

    def grouped(self, rows: DataFrame) -> GroupedData:
        """Repartition and group rows by ``shard``."""
        return rows.repartition(self.count, "shard").groupBy("shard")

    def copied(self, rows: DataFrame) -> GroupedData:
        """Replicate all rows to every shard as serialized batches."""
        packed = pack_rows(rows.withColumn("shard", lit(0)))
        return self.grouped(packed.withColumn("shard", explode(lit(self.keys))))

    def dealt(self, rows: DataFrame, key: str, ids: str | None = None) -> GroupedData:
        """Hash-partition rows into shards by ``key``, as serialized batches. See ``serialize_table`` for ``ids``."""
        return self.grouped(pack_rows(rows.withColumn("shard", self.of(key)), ids=ids))


def pack_rows(
    rows: DataFrame,
    preprocess: Callable[[pa.Table], pa.Table] = lambda table: table,
    ids: str | None = None,
) -> DataFrame:
    """Serialize rows by ``shard`` into compressed columnar batches, returned as ``(shard, parcel)``.

    This shuffles far fewer bytes than individual rows. ``preprocess`` may aggregate or sort a task's buffered rows
    before they are split by shard.
    """

    def serialize_by_shard(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = preprocess(pa.Table.from_batches(batches).combine_chunks()).sort_by(
            "shard"
        )
        for shard, start, size in zip(
            *np.unique(table["shard"].to_numpy(), return_index=True, return_counts=True)
        ):
            payload = serialize_table(
                table.slice(start, size).drop_columns("shard"), ids
            )
            yield pa.record_batch(
                {"shard": pa.array([shard], pa.int32()), "parcel": [payload]}
            )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= _PACK_BUFFER_BYTES:
                yield from serialize_by_shard(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from serialize_by_shard(buffer)

    return rows.mapInArrow(pack_partition, "shard INT, parcel BINARY")


def serialize_table(table: pa.Table, ids: str | None = None) -> bytes:
    """Serialize a table to Parquet bytes.

    ``ids`` names an integer column whose cardinality is too high for dictionary encoding.
    """
    sink, encodings = pa.BufferOutputStream(), {}
    if ids:
        dictionary_columns = table.drop_columns(ids).column_names
        encodings = {
            "use_dictionary": dictionary_columns,
            "column_encoding": {ids: "BYTE_STREAM_SPLIT"},
        }
    pq.write_table(table, sink, compression="zstd", write_statistics=False, **encodings)
    return sink.getvalue().to_pybytes()


def deserialize_tables(parcels: pa.Array | pa.ChunkedArray) -> pa.Table:
    """Deserialize one or more Parquet payloads into a single table."""
    files = (
        pq.ParquetFile(pa.BufferReader(payload.as_buffer())) for payload in parcels
    )
    return pa.concat_tables(file.read(use_threads=False) for file in files)


def compress_numbers(numbers: np.ndarray) -> bytes:
    """Compress 64-bit numbers using a byte stream split, since bytes of equal significance tend to be similar.

    The streams differ from one another, so each is compressed as a separate frame if it is long enough.
    """
    byte_streams = (
        np.ascontiguousarray(numbers).reshape(-1).view(np.uint8).reshape(-1, 8).T
    )
    frames = byte_streams if numbers.size >= _MIN_FRAME_BYTES else [byte_streams]
    return b"".join(
        pa.compress(frame.tobytes(), "zstd", asbytes=True) for frame in frames
    )


def decompress_numbers(value: bytes, dtype: type = np.float64) -> np.ndarray:
    """Decompress the output of ``compress_numbers`` into a flat array."""
    byte_streams = np.frombuffer(
        pa.input_stream(pa.py_buffer(value), "zstd").read(), np.uint8
    ).reshape(8, -1)
    return np.stack(byte_streams, axis=1).reshape(-1).view(dtype)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def positions_within_runs(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its run of equal values."""
    starts = run_starts(values)
    return concat_ranges(np.zeros_like(starts), np.diff(starts, append=len(values)))
