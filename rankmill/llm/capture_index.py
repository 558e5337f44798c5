"""Index of all captures in a set of archives, sorted by URL key and timestamp.

Each archive is read by one task, which sorts its captures into a run. Spark range-partitions all runs on the same
boundaries, and one task per range merges its run segments with a loser tree. Boundaries can fall between captures
of the same URL, so a URL with many captures is spread over several tasks.
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    max_by,
    spark_partition_id,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rankmill.llm.batches import run_start_mask
from rankmill.llm.warc import get_archive_folder, read_captures, read_manifest
from rankmill.runtime.scratch import materialize, materialize_with_metrics
from rankmill.runtime.session import parallelism, get_shuffle_partitions

# Approximate number of captures each task merges in memory.
CAPTURES_PER_RANGE = 200_000

_SORT_COLUMNS = ("url_key", "timestamp", "tie_break", "archive", "offset")
_RUN_SCHEMA = pa.schema(
    {
        "url_key": pa.string(),
        "timestamp": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "tie_break": pa.int64(),
        "place_in_run": pa.int64(),
    }
)


def build_capture_index(
    spark: SparkSession, folder: str, captures_per_range: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Read the archives that ``warc.write_archives`` wrote to ``folder`` and return one index row per record.

    Rows contain ``url_key``, the ``warc.read_captures`` fields except the payload, ``position`` (1-based global row
    number) and ``visit`` (1-based row number within the URL key). Ties on key and timestamp are ordered by
    ``page_id``, nulls first. The result is empty if there are no archives.
    """
    runs, metrics = materialize_with_metrics(
        _build_sorted_runs(spark, folder), captures=count("*")
    )
    num_ranges = max(
        parallelism(spark), math.ceil(metrics["captures"] / captures_per_range)
    )
    merged_schema = (
        from_arrow_schema(_RUN_SCHEMA).add("position", "long").add("visit", "long")
    )
    merged = runs.repartitionByRange(num_ranges, *_SORT_COLUMNS).mapInArrow(
        _merge_range, merged_schema
    )
    merged = materialize(merged.withColumn("range", spark_partition_id()))
    # Only a range's first URL key can continue from an earlier range, and only its rows have visit == position.
    visit_offset = when(
        col("visit") == col("position"), col("earlier_visits")
    ).otherwise(0)
    row_numbers = {
        "position": col("position") + col("earlier_captures"),
        "visit": col("visit") + visit_offset,
    }
    return (
        merged.join(broadcast(_compute_range_offsets(merged)), "range")
        .withColumns(row_numbers)
        .drop(
            "range", "earlier_captures", "earlier_visits", "tie_break", "place_in_run"
        )
    )


def url_key(url: str) -> str:
    """The url as web archives sort it: ``http://www.Example.org/a?y&x#top`` gives ``org,example)/a?x&y``."""
    parts = re.search(
        r"://(?:[^/?#]*@)?(?:www\.)?([^/?#]*?)(:\d*)?(/[^?#]*)?(?:\?([^#]*))?(?:#|\Z)",
        url.lower(),
    )
    if not parts:
        return url.lower()
    host, port, path, query = parts.groups(default="")
    key = (
        ",".join(reversed(host.split(".")))
        + ("" if port in (":80", ":443") else port)
        + ")"
        + (path or "/")
    )
    return f"{key}?{'&'.join(sorted(query.split('&')))}" if query else key


def loser_tree_merge[Item](runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Perform a k-way merge of sorted runs, using one comparison per item and tree level.

    Run ``i`` is leaf ``len(runs) + i``. Each internal node stores the run that lost its comparison, so after an item
    is emitted only the comparisons on the path from its run's leaf to the root are repeated.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]

    def precedes(i: int, j: int) -> bool:
        return heads[j] is None or (heads[i] is not None and heads[i] < heads[j])

    losers = [0] * len(runs)
    winners = [*range(len(runs))] * 2
    for node in range(len(runs) - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )
    winner = winners[1] if runs else None
    while winner is not None and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = len(runs) + winner
        while node := node // 2:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]


def _build_sorted_runs(spark: SparkSession, folder: str) -> DataFrame:
    archive_folder = get_archive_folder(spark, folder)

    def to_index_entry(capture: dict) -> dict:
        tie_break = -(2**63) if capture["page_id"] is None else capture["page_id"]
        return capture | {
            "payload": None,
            "url_key": url_key(capture["url"]),
            "tie_break": tie_break,
        }

    def index_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for manifest_row in chain.from_iterable(batch.to_pylist() for batch in batches):
            run = sorted(
                map(
                    to_index_entry,
                    read_captures(archive_folder, manifest_row["archive"]),
                ),
                key=itemgetter(*_SORT_COLUMNS),
            )
            if len(run) != manifest_row["n_records"]:
                raise ValueError(
                    f"{manifest_row['archive']} has {len(run)} records instead of {manifest_row['n_records']}"
                )
            for position, capture in enumerate(run):
                capture["place_in_run"] = position
            yield pa.RecordBatch.from_pylist(run, _RUN_SCHEMA)

    manifest = read_manifest(spark, folder)
    num_partitions = max(1, min(manifest.count(), get_shuffle_partitions(spark)))
    return manifest.repartition(num_partitions).mapInArrow(
        index_archives, from_arrow_schema(_RUN_SCHEMA)
    )


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (input_batches := list(batches)):
        return
    # A shuffle does not preserve row order, so restore the order of each run's segment before merging.
    segments = pa.Table.from_batches(input_batches).sort_by(
        [("archive", "ascending"), ("place_in_run", "ascending")]
    )
    entries = list(
        zip(
            *(segments[name].to_pylist() for name in _SORT_COLUMNS),
            range(len(segments)),
            strict=True,
        )
    )
    starts = np.flatnonzero(run_start_mask(segments["archive"].to_numpy())).tolist()
    merged = loser_tree_merge(
        [entries[start:end] for start, end in pairwise([*starts, len(entries)])]
    )
    row_indices, visits = [], []
    for _, url_entries in groupby(merged, itemgetter(0)):
        for visit, entry in enumerate(url_entries, 1):
            row_indices.append(entry[-1])
            visits.append(visit)
    numbered = segments.take(row_indices).append_column(
        "position", [np.arange(1, len(row_indices) + 1)]
    )
    yield from numbered.append_column("visit", [visits]).to_batches()


def _compute_range_offsets(merged: DataFrame) -> DataFrame:
    """Count the captures preceding each range, both in total and for the range's first URL key."""
    range_stats = merged.groupBy("range").agg(
        count("*"), F.min("url_key"), F.max("url_key"), max_by("visit", "position")
    )
    offsets = []
    capture_offset = 0
    prev_key = None
    prev_visits = 0
    for range_id, row_count, first_key, last_key, last_visit in sorted(
        range_stats.collect()
    ):
        visit_offset = prev_visits if first_key == prev_key else 0
        offsets.append((range_id, capture_offset, visit_offset))
        capture_offset += row_count
        prev_key = last_key
        prev_visits = last_visit + (visit_offset if last_key == first_key else 0)
    columns = list(np.array(offsets, np.int64).reshape(-1, 3).T)
    return merged.sparkSession.createDataFrame(
        pa.table(columns, ["range", "earlier_captures", "earlier_visits"])
    )
