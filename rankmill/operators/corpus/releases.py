"""Validation of delivered corpus chunks against their manifests."""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    exists,
    forall,
    lit,
    min_by,
    posexplode,
    when,
)

CHUNK_KEYS = ["release_id", "file_name"]

_DIGEST_SCHEMA = (
    "release_id BIGINT, file_name STRING, actual_records BIGINT, actual_sha256 STRING"
)


def chunk_digests(lines: DataFrame) -> DataFrame:
    """Compute each chunk's line count and the SHA-256 of its ordered, newline-terminated lines.

    SHA-256 cannot be parallelized, so each chunk is hashed by one task. Spark sorts the lines, spilling if needed, and
    they are hashed one batch at a time. The built-in ``sha2`` would need the whole chunk as a single value.
    """
    sorted_lines = (
        lines.filter("release_id IS NOT NULL")
        .repartition(*CHUNK_KEYS)
        .sortWithinPartitions(*CHUNK_KEYS, "line_id")
    )
    line_bytes = concat("line_text", lit("\n")).cast("binary").alias("line")
    return sorted_lines.select(*CHUNK_KEYS, line_bytes).mapInArrow(
        _hash_chunks, _DIGEST_SCHEMA
    )


def reconcile_chunks(digests: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return every chunk in ``digests`` or ``manifests``, with its first failed check (or ``ok``) as ``status``."""
    declared = (
        manifests.select("release_id", posexplode("chunks").alias("place", "entry"))
        .groupBy("release_id", _chunk_name(col("entry")).alias("file_name"))
        .agg(count("*").alias("listings"), min_by("entry", "place").alias("entry"))
        .filter("file_name IS NOT NULL")
    )
    return declared.join(digests, CHUNK_KEYS, "full").selectExpr(
        *CHUNK_KEYS,
        "entry.records AS declared_records",
        "coalesce(actual_records, 0) AS actual_records",
        "actual_sha256",
        """CASE WHEN actual_sha256 IS NULL THEN 'missing'
                WHEN listings IS NULL THEN 'unlisted'
                WHEN listings > 1 THEN 'listed_twice'
                WHEN lower(entry.sha256) IS DISTINCT FROM actual_sha256 THEN 'checksum'
                WHEN entry.records != actual_records THEN 'records'
                ELSE 'ok' END AS status""",
    )


def verify_releases(
    digests: DataFrame, manifests: DataFrame, suffixes: Sequence[str] = (".jsonl",)
) -> DataFrame:
    """Return ``(release_id, status, lines_found)``; ``published`` means chunks and checksums match a valid manifest."""

    def is_valid_entry(entry: Column) -> Column:
        return entry.sha256.isNotNull() & exists(
            lit(list(suffixes)), lambda suffix: _chunk_name(entry).endswith(suffix)
        )

    entry_count = array_size("chunks")
    is_valid_manifest = (
        (entry_count > 0)
        & (coalesce("chunk_count", entry_count) == entry_count)
        & forall("chunks", is_valid_entry)
    )
    checked_manifests = manifests.select(
        "release_id", is_valid_manifest.eqNullSafe(True).alias("is_sound")
    )
    checked_chunks = (
        reconcile_chunks(digests, manifests)
        .groupBy("release_id")
        .agg(
            F.sum("actual_records").alias("lines_found"),
            bool_or(col("status").isin("missing", "unlisted", "listed_twice")).alias(
                "misnamed"
            ),
            bool_or(col("status") == "checksum").alias("altered"),
        )
    )
    return checked_manifests.join(checked_chunks, "release_id", "full").selectExpr(
        "release_id",
        """CASE WHEN is_sound IS NULL THEN 'no_manifest'
                WHEN NOT is_sound THEN 'bad_manifest'
                WHEN misnamed THEN 'chunk_mismatch'
                WHEN altered THEN 'checksum_mismatch'
                ELSE 'published' END AS status""",
        "coalesce(lines_found, 0) AS lines_found",
    )


def _chunk_name(entry: Column) -> Column:
    """Return the chunk's file name from ``file``, falling back to ``name`` for legacy manifests."""
    return coalesce(*(when(entry[key] != "", entry[key]) for key in ("file", "name")))


def _iter_chunk_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, int, pa.Buffer]]:
    """Yield the chunk key, line count and contiguous bytes for each run of same-chunk rows in each batch."""
    for batch in batches:
        lines = batch["line"].cast(pa.large_binary())
        _, offsets, data = lines.buffers()
        offsets = np.frombuffer(offsets, np.int64)[lines.offset :]
        run_ends = {
            end
            for name in CHUNK_KEYS
            for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
        }
        for start, end in pairwise([0, *sorted(run_ends)]):
            yield tuple(
                batch[name][start].as_py() for name in CHUNK_KEYS
            ), end - start, data[offsets[start] : offsets[end]]


def _hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (release_id, file_name), chunk_slices in groupby(
        _iter_chunk_slices(batches), key=lambda chunk_slice: chunk_slice[0]
    ):
        digest, record_count = hashlib.sha256(), 0
        for _, line_count, data in chunk_slices:
            digest.update(data)
            record_count += line_count
        yield pa.record_batch(
            [[release_id], [file_name], [record_count], [digest.hexdigest()]],
            [*CHUNK_KEYS, "actual_records", "actual_sha256"],
        )
