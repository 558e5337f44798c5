"""Find maximal repeats with an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

Sorted suffixes that share a prefix form a longest common prefix (LCP) interval, and the intervals nest like the nodes
of a suffix tree. An interval's prefix cannot be extended to the right; it is a maximal repeat if it is also
left-diverse, meaning its occurrences differ in the preceding byte. Inputs are short strings, stored as the
zero-padded rows of a byte matrix.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from rankmill.llm.batches import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_start_mask,
)


@dataclass(frozen=True)
class SuffixArray:
    """Suffixes in byte order: string index, offset, and the LCP and left-byte change relative to the previous suffix."""

    string: np.ndarray
    offset: np.ndarray
    common_prefix: np.ndarray
    left_differs: np.ndarray


@dataclass(frozen=True)
class Occurrences:
    """All repeat occurrences, grouped by repeat."""

    repeat: np.ndarray
    string: np.ndarray
    offset: np.ndarray
    length: np.ndarray


def build_suffix_array(
    strings: np.ndarray, lengths: np.ndarray, has_duplicate: np.ndarray, min_length: int
) -> SuffixArray:
    """Sort the suffixes of at least ``min_length`` bytes.

    A string flagged in ``has_duplicate`` represents multiple identical strings. It is sorted once, and each of its
    suffixes is listed twice.
    """
    counts = lengths - min_length + 1
    width = strings.shape[1]
    string_idx = lengths_to_parent_indices(counts)
    offset = concat_ranges(0, counts)
    sizes = lengths[string_idx] - offset
    # A two-byte length after the padding sorts a suffix before longer ones that extend it with zeros.
    keys = sliding_window_view(
        np.pad(strings, ((0, 0), (0, width + 2))), width + 2, axis=1
    )[string_idx, offset]
    keys[:, width], keys[:, width + 1] = sizes >> 8, sizes & 0xFF
    order = np.argsort(keys.view(f"S{width + 2}").ravel())
    keys = keys[order]
    string_idx = string_idx[order]
    offset = offset[order]
    sizes = sizes[order]

    mismatch = keys[1:] != keys[:-1]
    mismatch[:, width] = True
    lcp = np.zeros(len(order), np.int64)
    lcp[1:] = np.minimum(mismatch.argmax(axis=1), np.minimum(sizes[1:], sizes[:-1]))

    suffix_idx = lengths_to_parent_indices(1 + has_duplicate[string_idx])
    string_idx = string_idx[suffix_idx]
    offset = offset[suffix_idx]
    # A suffix at the start of a string cannot be extended to the left, so give it a unique sentinel.
    left_bytes = np.where(
        offset > 0, strings[string_idx, offset - 1], -1 - np.arange(len(suffix_idx))
    )
    return SuffixArray(
        string_idx,
        offset,
        np.where(run_start_mask(suffix_idx), lcp[suffix_idx], sizes[suffix_idx]),
        run_start_mask(left_bytes),
    )


def find_maximal_repeats(suffixes: SuffixArray, min_length: int) -> Occurrences:
    """Return the distinct occurrences of every maximal repeat of at least ``min_length`` bytes."""
    matches_previous = suffixes.common_prefix >= min_length
    subtree_ids = np.cumsum(~matches_previous)
    # Skip subtrees whose suffixes all have the same preceding byte, since they contain no maximal repeat.
    is_left_diverse = np.zeros(len(matches_previous) + 1, bool)
    is_left_diverse[subtree_ids[matches_previous & suffixes.left_differs]] = True
    scan_idx = np.flatnonzero(is_left_diverse[subtree_ids])

    intervals = _left_diverse_intervals(
        (suffixes.common_prefix * matches_previous)[scan_idx].tolist(),
        lengths_to_offsets(suffixes.left_differs[scan_idx]).tolist(),
    )
    length, start, end = np.fromiter(intervals, np.dtype((np.int64, 3))).T
    repeat_ids = lengths_to_parent_indices(end - start)
    suffix_idx = scan_idx[concat_ranges(start, end - start)]
    string_idx = suffixes.string[suffix_idx]
    offset = suffixes.offset[suffix_idx]
    is_first = (
        run_start_mask(repeat_ids) | run_start_mask(string_idx) | run_start_mask(offset)
    )
    return Occurrences(
        repeat_ids[is_first],
        string_idx[is_first],
        offset[is_first],
        length[repeat_ids[is_first]],
    )


def _left_diverse_intervals(
    lcp: Sequence[int], left_changes: Sequence[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(prefix length, start, end)`` for each left-diverse LCP interval, children before parents.

    The stack holds the intervals that are still open. ``left_changes[i]`` counts how many of the first ``i`` suffixes
    have a different left byte than the previous suffix.
    """
    stack = [(0, 0)]
    for index, current_lcp in enumerate([*lcp, 0]):
        start = index - 1
        while current_lcp < stack[-1][0]:
            length, start = stack.pop()
            if left_changes[index] > left_changes[start + 1]:
                yield length, start, index
        if current_lcp > stack[-1][0]:
            stack.append((current_lcp, start))
