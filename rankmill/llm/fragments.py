"""Split texts into overlapping fragments so that identical byte windows can be co-located.

A window's anchor is the smallest hash of its fixed-length substrings (a minimizer; Roberts et al., 2004). Identical
windows share an anchor, and adjacent windows usually do. A fragment spans consecutive windows with the same anchor,
so every window belongs to exactly one fragment, and all its duplicates belong to fragments with the same anchor.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from rankmill.llm.batches import (
    GOLDEN,
    Texts,
    lengths_to_parent_indices,
    lookup_indices,
    concat_ranges,
    run_start_mask,
)
from rankmill.llm.blocks import build_bucket_keys

# Windows hashed per batch, sized so that the arrays fit in the CPU cache.
_WINDOWS_PER_STEP = 2**15


@dataclass(frozen=True)
class Fragments:
    """Fragments of a block's texts, sorted by ``start``. Each contains ``windows`` windows of ``window`` bytes."""

    texts: Texts
    window: int
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray

    @classmethod
    def cut(cls, texts: Texts, window_size: int, n_buckets: int) -> "Fragments":
        """Split texts into fragments, encoding their anchors with ``build_bucket_keys``."""
        starts, anchors = _find_anchor_changes(texts, window_size)
        last_window_starts = texts.offsets[texts.text_at(starts) + 1] - window_size
        window_counts = (
            np.minimum(np.append(starts[1:], len(texts.data)), last_window_starts + 1)
            - starts
        )
        runs = cls(
            texts,
            window_size,
            starts,
            np.maximum(window_counts, 0),
            build_bucket_keys(anchors, n_buckets),
        )
        return runs.divided(np.full(len(starts), _count_anchor_positions(window_size)))

    def take(self, selection: np.ndarray) -> "Fragments":
        """Select fragments by index array or boolean mask."""
        return Fragments(
            self.texts,
            self.window,
            self.start[selection],
            self.windows[selection],
            self.anchor[selection],
        )

    def has_anchor_in(self, anchors: np.ndarray) -> np.ndarray:
        """Return a mask of the fragments whose anchor is in ``anchors``."""
        return lookup_indices(anchors, self.anchor) >= 0

    def divided(self, max_windows: np.ndarray) -> "Fragments":
        """Split each fragment ``i`` into parts of at most ``max_windows[i]`` windows."""
        part_counts = -(-self.windows // max_windows)
        parent_indices = lengths_to_parent_indices(part_counts)
        offsets = concat_ranges(0, part_counts) * max_windows[parent_indices]
        window_counts = np.minimum(
            self.windows[parent_indices] - offsets, max_windows[parent_indices]
        )
        return Fragments(
            self.texts,
            self.window,
            self.start[parent_indices] + offsets,
            window_counts,
            self.anchor[parent_indices],
        )

    def lengths(self) -> np.ndarray:
        """Return the length of each fragment in bytes."""
        return self.windows + self.window - 1

    def contents(self) -> np.ndarray:
        """Return each fragment as a ``content_dtype`` record."""
        records = np.empty(len(self.start), content_dtype(self.window))
        width = records["bytes"].shape[1]
        rows = sliding_window_view(
            np.frombuffer(self.texts.data + bytes(width), np.uint8), width
        )[self.start]
        records["bytes"] = rows * np.tri(width + 1, width, -1, np.uint8)[self.lengths()]
        records["length"] = self.lengths()
        return records


def content_dtype(window_size: int) -> np.dtype:
    """Return the record dtype for a fragment: its bytes, zero-padded to the maximum size, and its length."""
    return np.dtype(
        [
            ("bytes", "u1", window_size + _count_anchor_positions(window_size) - 1),
            ("length", "u2"),
        ]
    )


def distinct(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each distinct record's first occurrence, and the dictionary code of every record."""
    buffers = [None, pa.py_buffer(records.tobytes())]
    codes = (
        pa.Array.from_buffers(pa.binary(records.itemsize), len(records), buffers)
        .dictionary_encode()
        .indices
    )
    codes = codes.to_numpy().astype(np.int64)
    # Codes are assigned in order of first occurrence.
    return np.flatnonzero(run_start_mask(np.maximum.accumulate(codes))), codes


def _anchor_bytes(window_size: int) -> int:
    """Return the anchor length, about half a window. Longer anchors give fewer chance matches but more fragments."""
    return 8 * max(1, window_size // 16)


def _count_anchor_positions(window_size: int) -> int:
    return window_size - _anchor_bytes(window_size) + 1


def _find_anchor_changes(
    texts: Texts, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and anchors of the windows where a text starts or the anchor changes."""
    octets = texts.octets()
    n_windows = len(texts.data) - window_size + 1
    n_positions = _count_anchor_positions(window_size)
    is_text_start = np.zeros(len(texts.data) + 1, bool)
    is_text_start[texts.offsets] = True
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    # Batches overlap by one window to detect changes at batch boundaries.
    for batch_start in range(0, n_windows, _WINDOWS_PER_STEP):
        hashes = (
            octets[
                batch_start : min(batch_start + _WINDOWS_PER_STEP + 1, n_windows)
                + window_size
                - 8
            ]
            * GOLDEN
        )
        hashes ^= hashes >> 29
        minimizers = hashes
        for offset in range(8, _anchor_bytes(window_size), 8):
            minimizers = minimizers[:-8] * GOLDEN + hashes[offset:]
        n_covered = 1
        while step := min(n_covered, n_positions - n_covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            n_covered += step
        is_run_start = (
            run_start_mask(minimizers)
            | is_text_start[batch_start : batch_start + len(minimizers)]
        )
        is_run_start[0] = batch_start == 0
        run_starts = np.flatnonzero(is_run_start)
        starts.append(batch_start + run_starts)
        anchors.append(minimizers[run_starts])
    return np.concatenate(starts), np.concatenate(anchors)
