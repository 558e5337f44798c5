"""Speculative BPE: tokenize each word greedily, validate the result, and fall back to exact merging if it is invalid.

A token sequence is the BPE encoding of a word if and only if every token is the BPE encoding of its own text and
every adjacent pair is the BPE encoding of the pair's text (Berglund and van der Merwe, 2023).
"""

import heapq
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from rankmill.llm.batches import (
    get_value_lengths,
    build_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
)

_NO_MERGE_RANK = 2**31 - 1


class MergeTable:
    """Merge rules as ``(left, right, merged)`` token ids in rank order. Tokens that no merge produces are symbols."""

    def __init__(self, merges: Sequence[tuple[int, int, int]], vocab_size: int):
        left_ids, right_ids, merged_ids = np.array(merges, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(merged_ids))
        self._born = np.full(vocab_size, -1)
        self._born[merged_ids] = ranks
        if (
            len(set(merged_ids)) < len(merged_ids)
            or (np.maximum(self._born[left_ids], self._born[right_ids]) >= ranks).any()
        ):
            raise ValueError(
                "each token must come from one merge, later than those of its parts"
            )
        self._left, self._right = np.zeros((2, vocab_size), np.int64)
        self._left[merged_ids], self._right[merged_ids] = left_ids, right_ids
        self._merges = {
            (left, right): (rank, token)
            for rank, (left, right, token) in enumerate(merges)
        }
        self._ranks = _PairTable(
            {pair: rank for pair, (rank, _) in self._merges.items()},
            missing=_NO_MERGE_RANK,
        )

        token_symbols = {
            symbol: (symbol,) for symbol in np.flatnonzero(self._born < 0).tolist()
        }
        for (left, right, token), reachable in zip(
            merges, self._stay_apart(left_ids, right_ids, ranks), strict=True
        ):
            if reachable and left in token_symbols and right in token_symbols:
                token_symbols[token] = token_symbols[left] + token_symbols[right]
        self._children, self._token_at = _build_trie(token_symbols, vocab_size)

    def encode(self, words: pa.ListArray) -> pa.ListArray:
        """Encode each word as token ids. Words must be non-empty lists of symbols."""
        candidates = self.propose(words)
        invalid_indices = self.failing(candidates)
        merged = pa.array(
            [
                self.merge(symbols)
                for symbols in _to_python_lists(words.take(invalid_indices))
            ],
            candidates.type,
        )
        take_indices = np.arange(len(words))
        take_indices[invalid_indices] = len(words) + np.arange(len(invalid_indices))
        return pa.concat_arrays([candidates, merged]).take(take_indices)

    def propose(self, words: pa.ListArray) -> pa.ListArray:
        """Tokenize each word left to right by greedy longest match."""
        symbols = words.flatten().to_numpy().astype(np.int64)
        lengths = get_value_lengths(words)
        offsets = lengths_to_offsets(lengths)
        word_end = np.repeat(offsets[1:], lengths)
        # Traverse the trie from all start positions at once.
        longest_match = symbols.copy()
        match_end = np.arange(1, len(symbols) + 1)
        starts = np.arange(len(symbols))
        nodes = symbols
        depth = 1
        while (active := (nodes >= 0) & (starts + depth < word_end[starts])).any():
            starts = starts[active]
            nodes = self._children.get(nodes[active], symbols[starts + depth])
            depth += 1
            is_token = (nodes >= 0) & (self._token_at[nodes] >= 0)
            longest_match[starts[is_token]], match_end[starts[is_token]] = (
                self._token_at[nodes[is_token]],
                starts[is_token] + depth,
            )
        is_start = np.zeros(len(symbols), bool)
        starts = offsets[:-1]
        while len(starts):
            is_start[starts] = True
            starts = match_end[starts][match_end[starts] < word_end[starts]]
        return build_list_array(
            np.diff(lengths_to_offsets(is_start)[offsets]),
            longest_match[is_start].astype(np.int32),
        )

    def failing(self, candidates: pa.ListArray) -> np.ndarray:
        """Return the indices of words containing an adjacent token pair that BPE could not have produced."""
        tokens = candidates.flatten().to_numpy().astype(np.int64)
        word_ids = lengths_to_parent_indices(get_value_lengths(candidates))
        pairs = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        return np.unique(
            word_ids[
                pairs[
                    ~self._stay_apart(
                        tokens[pairs],
                        tokens[pairs + 1],
                        np.full(len(pairs), _NO_MERGE_RANK),
                    )
                ]
            ]
        )

    def merge(self, symbols: list[int]) -> list[int]:
        """Run exact BPE on one word, always applying the lowest-rank merge at its leftmost position."""
        merges, tokens = self._merges, [*symbols, None]
        next_index = list(range(1, len(tokens) + 1))
        prev_index = list(range(-1, len(symbols)))
        heap = [
            (merges[pair], index)
            for index, pair in enumerate(pairwise(symbols))
            if pair in merges
        ]
        heapq.heapify(heap)
        while heap:
            merge, index = heapq.heappop(heap)
            right_index = next_index[index]
            if merges.get((tokens[index], tokens[right_index])) is not merge:
                continue
            tokens[index], tokens[right_index] = merge[1], None
            predecessor = prev_index[index]
            successor = next_index[right_index]
            next_index[index], prev_index[successor] = successor, index
            if new_merge := merges.get((tokens[predecessor], tokens[index])):
                heapq.heappush(heap, (new_merge, predecessor))
            if new_merge := merges.get((tokens[index], tokens[successor])):
                heapq.heappush(heap, (new_merge, index))
        return [token for token in tokens if token is not None]

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Return a mask of pairs whose boundary no merge ranked below ``rank_limit`` crosses as their tokens are built.

        Merges are undone in reverse rank order. At each step, the two tokens at the boundary must not have a merge
        rule that would have been applied before the one just undone.
        """
        is_valid = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        while len(pairs):
            crosses_boundary = self._ranks.get(left, right) < rank_limit
            is_valid[pairs[crosses_boundary]] = False
            active = ~crosses_boundary & (
                np.maximum(self._born[left], self._born[right]) >= 0
            )
            pairs = pairs[active]
            left = left[active]
            right = right[active]
            undo_left = self._born[left] > self._born[right]
            # Ties in rank go to the leftmost merge, so a boundary merge would precede the right token's merge.
            rank_limit = np.where(undo_left, self._born[left], self._born[right] + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
        return is_valid


class _PairTable:
    """Mapping keyed by integer pairs, with vectorized lookups."""

    def __init__(self, entries: Mapping[tuple[int, int], int], missing: int):
        sorted_entries = sorted(
            (first << 32 | second, value) for (first, second), value in entries.items()
        )
        self._keys, self._values = np.array(
            [*sorted_entries, (2**62, missing)]
        ).T.copy()

    def get(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = first << 32 | second
        indices = np.searchsorted(self._keys, keys)
        return self._values[np.where(self._keys[indices] == keys, indices, -1)]


def _build_trie(
    token_symbols: Mapping[int, tuple[int, ...]], vocab_size: int
) -> tuple[_PairTable, np.ndarray]:
    """Return the ``(node, symbol) -> child`` table and each node's token or -1. A symbol's node id is its token id."""
    children: dict[tuple[int, int], int] = {}
    terminal_nodes = []
    for node, *rest in token_symbols.values():
        for symbol in rest:
            node = children.setdefault((node, symbol), vocab_size + len(children))
        terminal_nodes.append(node)
    node_tokens = np.full(vocab_size + len(children), -1)
    node_tokens[terminal_nodes] = list(token_symbols)
    return _PairTable(children, missing=-1), node_tokens


def _to_python_lists(words: pa.ListArray) -> list[list[int]]:
    values = words.flatten().to_numpy().tolist()
    return [
        values[start:end]
        for start, end in pairwise(
            lengths_to_offsets(get_value_lengths(words)).tolist()
        )
    ]
