"""The pigeonhole filter for Jaccard similarity (Deng, Li, Wen and Feng, 2015).

Sets are grouped into power-of-two size bands, and each band hash-partitions the element universe into its own number
of segments. Two similar sets are compared in the band of the smaller one and differ in fewer than ``needed``
elements. Each set therefore allocates ``needed`` probes across its segments: one probe finds the sets that match a
segment exactly, and a second also finds those that differ by one element. Any allocation finds every similar set.
"""

from dataclasses import dataclass

import numpy as np

from rankmill.llm.batches import (
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_start_mask,
)
from rankmill.llm.shingles import ShingleSets

# Give each band more segments than its largest set needs probes, so the cheapest ones can be chosen.
_SLACK_PERCENT = 15
_SLACK_SEGMENTS = 8


@dataclass(frozen=True)
class Segmented:
    """Sets split into segments. A *placement* is a (set, band) pair, one per band where the set could have a match.

    ``owner``, ``band`` and ``needed`` have one entry per placement; ``placement``, ``size`` and ``signature`` have
    one per non-empty segment; ``element`` holds the elements in segment order. Signatures are sums, so an element
    can be deleted by subtracting it.
    """

    owner: np.ndarray
    band: np.ndarray
    needed: np.ndarray
    placement: np.ndarray
    size: np.ndarray
    signature: np.ndarray
    element: np.ndarray

    @classmethod
    def of(cls, sets: ShingleSets, threshold_pct: int) -> "Segmented":
        """Split sets of ascending hashes into segments for a similarity of at least ``threshold_pct`` percent."""
        sizes = sets.sizes
        min_band = _size_band(-(-sizes * threshold_pct // 100))
        max_band = _size_band(sizes)
        n_bands = np.where(sizes > 0, max_band - min_band + 1, 0)
        set_idx = lengths_to_parent_indices(n_bands)
        band = concat_ranges(min_band, n_bands)
        size, band_limit = sizes[set_idx], 1 << band
        max_match_size = np.where(
            band == max_band[set_idx], size * 100 // threshold_pct, band_limit
        )
        required_probes = (size + max_match_size) * (100 - threshold_pct) // (
            100 + threshold_pct
        ) + 1
        n_segments = (
            band_limit
            * (100 - threshold_pct)
            * (100 + _SLACK_PERCENT)
            // (100 * threshold_pct)
            + _SLACK_SEGMENTS
        )

        element = sets.elements[concat_ranges(sets.offsets[set_idx], size)]
        # Segments are hash ranges, so each segment's elements are contiguous.
        segment = (element >> 32) * np.repeat(n_segments, size).view(np.uint64) >> 32
        is_segment_start = run_start_mask(segment)
        is_segment_start[lengths_to_offsets(size)[:-1]] = True
        starts = np.flatnonzero(is_segment_start)
        placement = lengths_to_parent_indices(
            np.diff(np.searchsorted(starts, lengths_to_offsets(size)))
        )
        signature = np.add.reduceat(element, starts) + _band_signature(band)[placement]
        return cls(
            set_idx,
            band,
            required_probes,
            placement,
            np.diff(starts, append=len(element)),
            signature,
            element,
        )

    def deletions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the segment index and signature of every non-empty subset formed by deleting one element."""
        segment = lengths_to_parent_indices(self.size)
        is_deletable = np.repeat(self.size > 1, self.size)
        return (
            segment[is_deletable],
            (np.repeat(self.signature, self.size) - self.element)[is_deletable],
        )

    def catch_all(self) -> np.ndarray:
        """Return each placement's fallback signature, which is shared by every set in its band."""
        return _band_signature(self.band)

    def may_match(self, is_shared: np.ndarray) -> np.ndarray:
        """Return a mask of the placements with fewer unshared segments than required probes."""
        return (
            np.bincount(self.placement[~is_shared], minlength=len(self.owner))
            < self.needed
        )

    def allocate(
        self, exact_cost: np.ndarray, near_cost: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Allocate probes cheapest first. Return each segment's count (0 to 2) and a mask of placements with too few.

        The costs are the numbers of sets that a first and a second probe would match. Second probes on single-element
        segments and all probes on empty segments are excluded, because they would match much of the band.
        """
        multi_element_idx = np.flatnonzero(self.size > 1)
        segment = np.concatenate([np.arange(len(self.size)), multi_element_idx])
        cost = np.concatenate(
            [
                2 * exact_cost,
                2 * np.maximum(exact_cost, near_cost)[multi_element_idx] + 1,
            ]
        )
        segment = segment[
            np.argsort(
                self.placement[segment] << 36 | np.minimum(cost, 2**36 - 1),
                kind="stable",
            )
        ]
        n_available = np.bincount(self.placement[segment], minlength=len(self.owner))
        selected = segment[
            concat_ranges(
                lengths_to_offsets(n_available)[:-1],
                np.minimum(n_available, self.needed),
            )
        ]
        return (
            np.bincount(selected, minlength=len(self.size)),
            n_available < self.needed,
        )


def to_deletion_signatures(signatures: np.ndarray) -> np.ndarray:
    """Convert signatures to index keys for one-deletion subsets, distinct from the keys of whole segments."""
    return ~signatures


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.searchsorted(1 << np.arange(62), sizes)


def _band_signature(band: np.ndarray) -> np.ndarray:
    return mix64(band.astype(np.uint64))
