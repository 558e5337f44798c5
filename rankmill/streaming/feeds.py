"""Streaming Parquet file sources and the queries that write them to tables."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rankmill.runtime.iteration import run_to_end
from rankmill.runtime.scratch import scratch_scope
from rankmill.runtime.session import parallelism
from rankmill.sources import folders
from rankmill.sources.tables import SCHEMAS, read_table, stored_bytes
from rankmill.sources.versioned import VersionedFolder

REPLAY_BATCHES = 3

# The column that defines arrival order for each replayable table.
_ARRIVAL_ORDER_COLUMNS = {
    "article_lines": "line_id",
    "article_edits": "received_at",
    "search_requests": "received_at",
}

# Replay file size bounds: large enough to justify a task, small enough for one task to process.
_MIN_FILE_BYTES = 2**19
_MAX_FILE_BYTES = 2**27


@dataclass(frozen=True)
class LiveTable:
    """A streaming query and the table it maintains; ``read`` returns the latest committed state."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.read()


def read_feed(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream incoming Parquet files from a folder, using the named table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    feed_dir: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table unmodified in micro-batches, to backfill a streaming job from historical data.

    The rows are written to ``feed_dir`` once, range-partitioned by arrival order, so a restart reads the same files.
    """
    marker_path = folders.join(feed_dir, "_replay.json")
    if (layout := folders.read_marker(spark, marker_path)) is None:
        df = read_table(spark, data_dir, table)
        batch_bytes = stored_bytes(df) / num_batches
        target_parallelism = min(
            parallelism(spark), math.ceil(batch_bytes / _MIN_FILE_BYTES)
        )
        layout = {
            "files_per_batch": max(
                1, target_parallelism, math.ceil(batch_bytes / _MAX_FILE_BYTES)
            )
        }
        partitioned_df = df.repartitionByRange(
            num_batches * layout["files_per_batch"],
            _ARRIVAL_ORDER_COLUMNS[table],
            df.columns[0],
        )
        partitioned_df.write.parquet(feed_dir, mode="overwrite")
        folders.write_marker(spark, marker_path, layout)
    return read_feed(spark, feed_dir, table, **layout)


def start_batch_writer(
    stream_df: DataFrame,
    table: VersionedFolder,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch(batch_df, version)`` once per micro-batch; it must commit that version of ``table`` last.

    Each batch runs in the stream's own session, and its intermediate tables are released when the batch finishes.
    Writes are idempotent: a batch replayed after a restart is not rewritten if its version is committed. Without a
    trigger ``interval`` such as ``"1 minute"``, the query stops after processing all available files.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if table.has(version):
            # The batch must still run so that upstream stateful operators update their state.
            run_to_end(batch_df)
        else:
            with scratch_scope(batch_df.sparkSession):
                write_batch(batch_df, version)

    writer = stream_df.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=folders.join(table.folder, "_checkpoint"))
