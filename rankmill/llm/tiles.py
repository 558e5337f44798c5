"""Task-local candidate verification over a bounded set of texts, skipping pairs already in the same component."""

import numpy as np
import pyarrow as pa

from rankmill.llm.batches import (
    get_value_lengths,
    lengths_to_offsets,
    lookup_indices,
    concat_ranges,
)
from rankmill.llm.segments import Segmented, to_deletion_signatures
from rankmill.llm.shingles import hash_shingles, factorize_shingles


class Tile:
    """An inverted index of texts that updates each text's connected ``component`` as texts are probed."""

    def __init__(self, rows: pa.Table, component: np.ndarray, width: int, percent: int):
        self.component = component.copy()
        self._percent = percent
        self._sets = factorize_shingles(rows["text"], width)
        self._sizes = self._sets.sizes
        self._is_probed = np.zeros(self._sets.elements.max(initial=0) + 1, bool)

        probes = rows["probes"].combine_chunks()
        probe_keys, self._probes = np.unique(
            probes.flatten().to_numpy().view(np.uint64), return_inverse=True
        )
        self._probe_offsets = lengths_to_offsets(get_value_lengths(probes))
        segmented = Segmented.of(hash_shingles(rows["text"], width), percent)
        source_indices, deletions = segmented.deletions()
        text_indices = segmented.owner[segmented.placement]
        postings = np.concatenate(
            [text_indices, text_indices[source_indices], segmented.owner]
        )
        key_indices = lookup_indices(
            probe_keys,
            np.concatenate(
                [
                    segmented.signature,
                    to_deletion_signatures(deletions),
                    segmented.catch_all(),
                ]
            ),
        )
        postings = postings[key_indices >= 0]
        key_indices = key_indices[key_indices >= 0]
        self._holders = postings[np.argsort(key_indices)]
        self._list_sizes = np.bincount(key_indices, minlength=len(probe_keys))
        self._list_starts = lengths_to_offsets(self._list_sizes)

    def probe(self, text_index: int) -> None:
        """Merge the text's component with the components of all similar texts."""
        # One match is enough to merge a component, so verify candidates in exponentially growing batches.
        candidates = self.candidates(text_index)
        batch_size = 8
        while len(
            candidates := candidates[
                self.component[candidates] != self.component[text_index]
            ]
        ):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 8 * batch_size
            if len(matches := self.verify(text_index, batch)[0]):
                should_merge = np.zeros(len(self.component), bool)
                should_merge[self.component[matches]] = True
                self.component[should_merge[self.component]] = self.component[
                    text_index
                ]

    def candidates(self, text_index: int) -> np.ndarray:
        """Return the indices of the texts that match any of this text's probe keys."""
        probes = self._probes[
            self._probe_offsets[text_index] : self._probe_offsets[text_index + 1]
        ]
        is_candidate = np.zeros(len(self.component), bool)
        is_candidate[
            self._holders[
                concat_ranges(self._list_starts[probes], self._list_sizes[probes])
            ]
        ] = True
        return np.flatnonzero(is_candidate)

    def verify(
        self, text_index: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates that meet the Jaccard threshold against the text, and their similarities."""
        sets, sizes = self._sets, self._sizes[candidates]
        query_shingles = sets.elements[
            sets.offsets[text_index] : sets.offsets[text_index + 1]
        ]
        self._is_probed[query_shingles] = True
        is_shared = self._is_probed[
            sets.elements[concat_ranges(sets.offsets[candidates], sizes)]
        ]
        self._is_probed[query_shingles] = False
        intersection_sizes = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        union_sizes = len(query_shingles) + sizes - intersection_sizes
        is_similar = 100 * intersection_sizes >= self._percent * union_sizes
        return candidates[is_similar], (intersection_sizes / union_sizes)[is_similar]
