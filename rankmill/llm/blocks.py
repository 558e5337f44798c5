"""Corpus-wide text comparison that shuffles each text only once.

Texts are hash-partitioned into blocks of bounded size and are not moved again. Each block's task sends small records
to the buckets that own their keys, and the buckets' replies are cogrouped with the block. All records from one sender
to one receiver are packed into one message row, because Spark's per-row overhead is several times the size of a record.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64

from rankmill.llm.batches import mix64, run_start_mask
from rankmill.runtime.session import get_shuffle_partitions

BLOCK_BYTES = 4 * 2**20
MESSAGE_SCHEMA = "receiver BIGINT, sender BIGINT, contents BINARY, numbers BINARY"

_BYTES_PER_ROW = 32
_FINGERPRINT_DTYPE = np.dtype([("print", "u4")])
_KEY_COUNT_DTYPE = np.dtype([("print", "u4"), ("votes", "u2")])


@dataclass(frozen=True)
class Blocks:
    """Rows with ``doc_id`` and ``text``, partitioned into ``count`` blocks. All uses in a query share one shuffle.

    Callbacks receive a block's id and its rows in a deterministic order.
    """

    rows: DataFrame
    count: int

    @classmethod
    def deal(cls, df: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        """Hash-partition rows into blocks of about ``block_bytes``, spreading duplicate texts evenly as well."""
        total_bytes = (
            df.agg(
                F.sum(coalesce(octet_length("text"), lit(0)) + _BYTES_PER_ROW)
            ).first()[0]
            or 0
        )
        count = max(
            get_shuffle_partitions(df.sparkSession),
            math.ceil(total_bytes / block_bytes),
        )
        return cls(
            df.withColumn("block", pmod(xxhash64("doc_id", "text"), count)).repartition(
                "block"
            ),
            count,
        )

    def ask(self, emit_fn: Callable[[int, pa.Table], pa.Table]) -> DataFrame:
        """Apply ``emit_fn`` to each block and return the messages it emits."""

        def apply(key: tuple, block: pa.Table) -> pa.Table:
            return emit_fn(key[0].as_py(), _sort_block(block))

        return self.rows.groupBy("block").applyInArrow(apply, MESSAGE_SCHEMA)

    def receive(
        self,
        messages: DataFrame,
        process_fn: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema,
    ) -> DataFrame:
        """Cogroup each block with its incoming messages and apply ``process_fn``."""

        def apply(key: tuple, block: pa.Table, received: pa.Table) -> pa.Table:
            return process_fn(key[0].as_py(), _sort_block(block), received)

        return (
            self.rows.groupBy("block")
            .cogroup(messages.groupBy("receiver"))
            .applyInArrow(apply, schema)
        )


def reply_per_bucket(
    messages: DataFrame, reply_fn: Callable[[int, pa.Table], pa.Table]
) -> DataFrame:
    """Call ``reply_fn`` with each bucket's id and incoming messages, and return the replies."""

    def apply(key: tuple, received: pa.Table) -> pa.Table:
        return reply_fn(key[0].as_py(), received)

    return messages.groupBy("receiver").applyInArrow(apply, MESSAGE_SCHEMA)


def pack_messages(
    sender: int, receivers: np.ndarray, dtype: np.dtype, **fields: np.ndarray
) -> pa.Table:
    """Serialize ``fields`` as records of ``dtype`` into one compressed message per receiver.

    Numeric fields are byte-transposed for better compression. An optional leading ``content`` field stays row-major.
    """
    records = np.empty(len(receivers), dtype)
    for name in dtype.names:
        records[name] = fields[name]
    order = np.argsort(receivers, kind="stable")
    rows = records.take(order).view(np.uint8).reshape(-1, dtype.itemsize)
    receivers = receivers[order]
    starts = np.flatnonzero(run_start_mask(receivers))
    compress = zstandard.ZstdCompressor(level=1).compress
    parts = [rows[start:end] for start, end in pairwise([*starts.tolist(), len(rows)])]
    width = _content_width(dtype)
    contents = [
        compress(part[:, :width].tobytes()) if width else None for part in parts
    ]
    return pa.table(
        {
            "receiver": receivers[starts].astype(np.int64),
            "sender": np.full(len(starts), sender),
            "contents": pa.array(contents, pa.binary()),
            "numbers": pa.array(
                [compress(part[:, width:].T.tobytes()) for part in parts], pa.binary()
            ),
        }
    )


def unpack_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize messages into ``(senders, records)``, with one sender id per record."""
    decompress = zstandard.ZstdDecompressor().decompress
    width = _content_width(dtype)
    numeric_parts = [
        np.frombuffer(decompress(compressed), np.uint8).reshape(
            dtype.itemsize - width, -1
        )
        for compressed in messages["numbers"].to_pylist()
    ]
    counts = np.array([part.shape[1] for part in numeric_parts], np.int64)
    rows = np.empty((counts.sum(), dtype.itemsize), np.uint8)
    if numeric_parts:
        rows[:, width:] = np.hstack(numeric_parts).T
    if width:
        contents = b"".join(map(decompress, messages["contents"].to_pylist()))
        rows[:, :width] = np.frombuffer(contents, np.uint8).reshape(-1, width)
    return np.repeat(messages["sender"].to_numpy(), counts), rows.reshape(-1).view(
        dtype
    )


def build_bucket_keys(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Build keys from a bucket id (high 32 bits) and a fingerprint (low 32 bits). Records carry only the fingerprint.

    The number of buckets scales with the corpus, so the fingerprint collision rate is independent of corpus size.
    """
    mixed = mix64(hashes)
    return (((mixed >> 32) * num_buckets >> 32) << 32 | mixed & 0xFFFFFFFF).astype(
        np.int64
    )


def restore_bucket_keys(bucket_ids: np.ndarray, records: np.ndarray) -> np.ndarray:
    """Reconstruct the keys of ``build_bucket_keys`` from bucket ids and record fingerprints."""
    return bucket_ids << 32 | records["print"]


def emit_key_occurrences(block_id: int, keys: np.ndarray) -> pa.Table:
    """Build messages with one record per occurrence of each key from ``build_bucket_keys``."""
    keys = np.sort(keys)
    return pack_messages(block_id, keys >> 32, _FINGERPRINT_DTYPE, print=keys)


def count_duplicate_keys(occurrences: DataFrame) -> DataFrame:
    """Send each block the counts of its keys that repeat in the corpus; decode them with ``unpack_duplicate_keys``."""

    def reply_with_counts(bucket_id: int, messages: pa.Table) -> pa.Table:
        block_ids, records = unpack_messages(messages, _FINGERPRINT_DTYPE)
        _, key_indices, counts = np.unique(
            records["print"], return_inverse=True, return_counts=True
        )
        reply_mask = (counts[key_indices] > 1) & (
            run_start_mask(key_indices) | run_start_mask(block_ids)
        )
        counts = np.minimum(
            counts[key_indices[reply_mask]], np.iinfo(_KEY_COUNT_DTYPE["votes"]).max
        )
        return pack_messages(
            bucket_id,
            block_ids[reply_mask],
            _KEY_COUNT_DTYPE,
            print=records["print"][reply_mask],
            votes=counts,
        )

    return reply_per_bucket(occurrences, reply_with_counts)


def unpack_duplicate_keys(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the duplicate keys and their occurrence counts, capped at 65,535."""
    bucket_ids, records = unpack_messages(messages, _KEY_COUNT_DTYPE)
    return restore_bucket_keys(bucket_ids, records), records["votes"]


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _content_width(dtype: np.dtype) -> int:
    return dtype["content"].itemsize if dtype.names[0] == "content" else 0
