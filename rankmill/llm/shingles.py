"""Convert texts to sets of word shingles. ASCII letters are lowercased, and words are split on ASCII whitespace."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from rankmill.llm.batches import (
    GOLDEN,
    WHITE_SPACE,
    Texts,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)


@dataclass(frozen=True)
class ShingleSets:
    """Flattened shingle sets, where set ``i`` is ``elements[offsets[i]:offsets[i + 1]]``.

    A text shorter than the shingle width yields one shingle of all its words. A text with no words yields none.
    """

    elements: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of elements in each set."""
        return np.diff(self.offsets)


def hash_shingles(column: pa.Array | pa.ChunkedArray, width: int) -> ShingleSets:
    """Encode shingles as 64-bit hashes that are consistent across tasks."""
    texts, starts, ends = _split_words(column)
    words, shingle_starts, counts = _build_shingle_windows(
        texts.hashes(starts, ends), texts.count_per_text(starts), width
    )
    hashes = words[: len(words) - width + 1]
    for step in range(1, width):
        hashes = hashes * GOLDEN + words[step : step + len(hashes)]
    return _deduplicate_shingles(mix64(hashes[shingle_starts]), counts)


def factorize_shingles(column: pa.Array | pa.ChunkedArray, width: int) -> ShingleSets:
    """Dictionary-encode shingles as zero-based ids, which are collision-free but local to these texts."""
    texts, starts, ends = _split_words(column)
    word_ids = texts.spans(starts, ends).dictionary_encode().indices.to_numpy() + 1
    words, shingle_starts, counts = _build_shingle_windows(
        word_ids, texts.count_per_text(starts), width
    )
    windows = sliding_window_view(words, width)[shingle_starts]
    shingles = pa.Array.from_buffers(
        pa.binary(width * windows.itemsize),
        len(windows),
        [None, pa.py_buffer(windows.tobytes())],
    )
    return _deduplicate_shingles(
        shingles.dictionary_encode().indices.to_numpy().astype(np.int64), counts
    )


def _split_words(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[Texts, np.ndarray, np.ndarray]:
    texts = Texts.of(column)
    return Texts(texts.data.lower(), texts.offsets), *texts.words(WHITE_SPACE)


def _build_shingle_windows(
    words: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the words with short texts zero-padded, each shingle's start index, and the shingle count per text."""
    padded_counts = np.where(word_counts > 0, np.maximum(word_counts, width), 0)
    pad_positions = np.append(
        np.repeat(np.cumsum(word_counts), padded_counts - word_counts),
        np.full(width, len(words)),
    )
    shingle_counts = np.maximum(padded_counts - width + 1, 0)
    return (
        np.insert(words, pad_positions, 0),
        concat_ranges(lengths_to_offsets(padded_counts)[:-1], shingle_counts),
        shingle_counts,
    )


def _deduplicate_shingles(elements: np.ndarray, counts: np.ndarray) -> ShingleSets:
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        elements[start:end].sort()
    is_first = run_start_mask(elements)
    is_first[offsets[:-1][counts > 0]] = True
    return ShingleSets(elements[is_first], lengths_to_offsets(is_first)[offsets])
