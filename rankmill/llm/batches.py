"""Vectorized text processing within a task: size-bounded slices, byte buffers, ragged ranges and hashing."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"

# Bytes of text a task processes at a time. Intermediate arrays use tens of times as much memory.
SLICE_BYTES = 2**20

# LOW_BYTE_MASKS[n] keeps the first n bytes of a little-endian 64-bit word.
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# The increment and the two multipliers of SplitMix64.
GOLDEN, _FIRST_MULTIPLIER, _SECOND_MULTIPLIER = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + GOLDEN
    values ^= values >> 30
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def find_matching_indices(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``sorted_values`` and ``queries`` of every pair of equal values."""
    starts = np.searchsorted(sorted_values, queries)
    counts = np.searchsorted(sorted_values, queries, "right") - starts
    return concat_ranges(starts, counts), lengths_to_parent_indices(counts)


def lookup_indices(
    values: np.ndarray | pa.Array, queries: np.ndarray | pa.Array
) -> np.ndarray:
    """Return the index of each query's first occurrence in ``values``, or -1 if it is absent."""
    return pc.index_in(pa.array(queries), pa.array(values)).fill_null(-1).to_numpy()


def build_list_array(
    lengths: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Split flat values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def get_value_lengths(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the byte length of each string or the element count of each list; nulls count as 0."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return length_fn(column).fill_null(0).to_numpy()


def slice_by_size[Rows](
    rows: Rows, sizes: np.ndarray, limit: int = SLICE_BYTES
) -> Iterator[Rows]:
    """Yield consecutive slices whose total size exceeds ``limit`` by at most one row. Rows are never split."""
    starts = np.flatnonzero(run_start_mask(lengths_to_offsets(sizes)[:-1] // limit))
    return (rows[start:end] for start, end in pairwise([*starts.tolist(), len(sizes)]))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch with ``slice_by_size``, using the value lengths of ``column`` as row sizes."""
    for batch in batches:
        yield from slice_by_size(batch, get_value_lengths(batch[column]), limit)


def build_binary_array(
    data: bytes | np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array of the bytes between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Texts:
    """Texts packed into one UTF-8 buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build from an Arrow column, treating nulls as empty strings."""
        values = pa.chunked_array(
            column.cast(pa.large_binary()).fill_null(b"")
        ).combine_chunks()
        offsets = lengths_to_offsets(get_value_lengths(values))
        if not offsets[-1]:
            return cls(b"", offsets)
        _, offset_buffer, data = values.buffers()
        return cls(
            data.slice(
                np.frombuffer(offset_buffer, np.int64)[values.offset], offsets[-1]
            ).to_pybytes(),
            offsets,
        )

    def among(self, byte_values: bytes) -> np.ndarray:
        """Return a mask of the bytes that are in ``byte_values``."""
        return np.frombuffer(
            self.data.translate(bytes(value in byte_values for value in range(256))),
            bool,
        )

    def words(self, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of separator-delimited words. Words never cross text boundaries."""
        in_word = ~self.among(separators)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        return (
            np.flatnonzero(in_word > continues_word[:-1]),
            np.flatnonzero(in_word > continues_word[1:]) + 1,
        )

    def count_per_text(self, positions: np.ndarray) -> np.ndarray:
        """Count the byte positions that fall in each text. ``positions`` must be in ascending order."""
        return np.diff(np.searchsorted(positions, self.offsets))

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.LargeBinaryArray:
        """Extract the bytes of each span. Spans must be in ascending order and must not overlap."""
        with_gaps = build_binary_array(
            self.data, np.append(np.column_stack([starts, ends]), len(self.data))
        )
        return with_gaps.take(np.arange(0, len(with_gaps), 2))

    def octets(self) -> np.ndarray:
        """Return the eight-byte window starting at each position as a little-endian uint64."""
        return np.ndarray(len(self.data) + 1, "<u8", self.data + bytes(8), strides=1)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
        """Compute a 64-bit hash of each span. Spans may be of any length."""
        windows = self.octets()
        lengths = ends - starts
        salt = mix64(np.array([seed], np.uint64))
        hashes = mix64(
            (windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]) ^ salt
        ) + lengths.astype(np.uint64)
        long_spans = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, tail_counts)
        tail_offsets = 8 * concat_ranges(1, tail_counts)
        tail = (
            windows[starts[span_ids] + tail_offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - tail_offsets, 8)]
        )
        np.add.at(
            hashes, span_ids, mix64(tail ^ mix64(salt + tail_offsets.astype(np.uint64)))
        )
        return hashes
