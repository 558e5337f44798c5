"""Select each text's probes based on corpus-wide posting list lengths. The steps run as ``blocks`` tasks."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rankmill.llm import blocks
from rankmill.llm.batches import build_list_array, mix64, lookup_indices, run_start_mask
from rankmill.llm.segments import Segmented, to_deletion_signatures
from rankmill.llm.shingles import hash_shingles

SCREENED_SCHEMA = "doc_id BIGINT, n_shingles BIGINT, text STRING"
PROBED_SCHEMA = (
    "doc_id BIGINT, text STRING, family BIGINT, cost DOUBLE, "
    "probes ARRAY<BIGINT>, asks ARRAY<BIGINT>, holds ARRAY<BIGINT>"
)

# Posting list statistics: the number of sets that have the signature as a whole segment or after one deletion, and
# the smallest doc id among the former (the leader).
_POSTING_STATS_DTYPE = np.dtype(
    [("print", "u4"), ("whole", "u4"), ("deleted", "u4"), ("leader", "i8")]
)
_NO_LEADER = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Prober:
    """Block tasks for ``width``-word shingles, a similarity threshold of ``percent`` and ``buckets`` hash buckets."""

    width: int
    percent: int
    buckets: int

    def vote(self, block_id: int, block: pa.Table) -> pa.Table:
        """Emit a key occurrence for each segment, capped at two per key."""
        texts_with_id = block["text"].filter(block["doc_id"].is_valid())
        keys, counts = np.unique(
            self._keys(self._segmented(texts_with_id).signature), return_counts=True
        )
        return blocks.emit_key_occurrences(
            block_id, np.concatenate([keys, keys[counts > 1]])
        )

    def screen(self, _: int, block: pa.Table, duplicate_keys: pa.Table) -> pa.Table:
        """Return each document's shingle count, and its text unless whole-segment probes rule out any match."""
        shingle_sets = hash_shingles(block["text"], self.width)
        segmented = Segmented.of(shingle_sets, self.percent)
        is_shared = (
            lookup_indices(
                blocks.unpack_duplicate_keys(duplicate_keys)[0],
                self._keys(segmented.signature),
            )
            >= 0
        )
        is_candidate = np.zeros(len(block), bool)
        is_candidate[segmented.owner[segmented.may_match(is_shared)]] = True
        texts = pc.if_else(
            pc.and_(is_candidate, block["doc_id"].is_valid()), block["text"], None
        )
        return pa.table(
            {"doc_id": block["doc_id"], "n_shingles": shingle_sets.sizes, "text": texts}
        )

    def post(self, block_id: int, block: pa.Table) -> pa.Table:
        """Emit the block's partial posting list statistics for segments and their one-deletion neighbourhoods."""
        segmented = self._segmented(block["text"])
        signatures = np.concatenate([segmented.signature, segmented.deletions()[1]])
        is_whole = np.arange(len(signatures)) < len(segmented.signature)
        doc_ids = np.full(len(signatures), _NO_LEADER)
        doc_ids[is_whole] = block["doc_id"].to_numpy()[
            segmented.owner[segmented.placement]
        ]
        keys, key_indices = np.unique(self._keys(signatures), return_inverse=True)
        return blocks.pack_messages(
            block_id,
            keys >> 32,
            _POSTING_STATS_DTYPE,
            print=keys,
            **_aggregate_posting_stats(key_indices, is_whole, ~is_whole, doc_ids)
        )

    def allocate(self, _: int, block: pa.Table, parcels: pa.Table) -> pa.Table:
        """Return the texts whose cheapest probes match another set, along with those probes.

        ``asks`` and ``holds`` are group keys for the posting lists that a text probes and appears in. They are compact
        because similar texts' lists have few distinct leaders and lengths. ``family`` is the text's most common leader.
        """
        segmented = self._segmented(block["text"])
        parent_indices, deletions = segmented.deletions()
        posting_stats = self._lists(
            np.concatenate([segmented.signature, deletions]), parcels
        )
        segment_stats, deletion_stats = np.split(
            posting_stats, [len(segmented.signature)]
        )
        exact_counts = np.maximum(segment_stats["whole"].astype(np.int64) - 1, 0)
        near_counts = segment_stats["deleted"] + np.bincount(
            parent_indices, deletion_stats["whole"], len(segment_stats)
        ).astype(np.int64)
        allocation, is_short = segmented.allocate(exact_counts, near_counts)
        cost = (
            np.bincount(
                segmented.placement,
                (allocation > 0) * exact_counts + (allocation > 1) * near_counts,
                len(is_short),
            )
            + is_short
        )

        # A placement whose probes find no candidates has no match, so it does not need to be indexed either.
        has_candidates = cost[segmented.placement] > 0
        text_indices = segmented.owner[segmented.placement]
        probe_exact = (allocation > 0) & (exact_counts > 0)
        probe_superset = (allocation > 1) & (segment_stats["deleted"] > 0)
        is_shared_segment = has_candidates & (
            exact_counts + segment_stats["deleted"] > 0
        )
        is_shared_deletion = has_candidates[parent_indices] & (
            deletion_stats["whole"] > 0
        )
        probe_subset = is_shared_deletion & (allocation > 1)[parent_indices]
        catch_all = segmented.catch_all()
        fallback_probes = (segmented.owner[is_short], catch_all[is_short])
        n_rows = len(block)
        columns = {
            "doc_id": block["doc_id"],
            "text": block["text"],
            "family": _mode_per_row(
                n_rows,
                text_indices[is_shared_segment],
                segment_stats["leader"][is_shared_segment],
            ),
            "cost": np.bincount(segmented.owner, cost, n_rows).astype(float),
            "probes": _collect_sets_per_row(
                n_rows,
                (text_indices[probe_exact], segmented.signature[probe_exact]),
                (
                    text_indices[probe_superset],
                    to_deletion_signatures(segmented.signature[probe_superset]),
                ),
                (text_indices[parent_indices[probe_subset]], deletions[probe_subset]),
                fallback_probes,
            ),
            "asks": _collect_sets_per_row(
                n_rows,
                (
                    text_indices[probe_exact | probe_superset],
                    _posting_group_key(segment_stats[probe_exact | probe_superset]),
                ),
                (
                    text_indices[parent_indices[probe_subset]],
                    _posting_group_key(deletion_stats[probe_subset]),
                ),
                fallback_probes,
            ),
            "holds": _collect_sets_per_row(
                n_rows,
                (
                    text_indices[is_shared_segment],
                    _posting_group_key(segment_stats[is_shared_segment]),
                ),
                (
                    text_indices[parent_indices[is_shared_deletion]],
                    _posting_group_key(deletion_stats[is_shared_deletion]),
                ),
                (segmented.owner[cost > 0], catch_all[cost > 0]),
            ),
        }
        return pa.table(columns).filter(columns["cost"] > 0)

    def _segmented(self, texts: pa.ChunkedArray) -> Segmented:
        return Segmented.of(hash_shingles(texts, self.width), self.percent)

    def _keys(self, signatures: np.ndarray) -> np.ndarray:
        return blocks.build_bucket_keys(signatures, self.buckets)

    def _lists(self, signatures: np.ndarray, parcels: pa.Table) -> np.ndarray:
        """Look up each signature's posting list statistics, or all zeros if no two sets match on it."""
        buckets, records = blocks.unpack_messages(parcels, _POSTING_STATS_DTYPE)
        indices = lookup_indices(
            blocks.restore_bucket_keys(buckets, records), self._keys(signatures)
        )
        return np.append(records, np.zeros(1, _POSTING_STATS_DTYPE)).take(indices)


def measure_lists(bucket: int, parcels: pa.Table) -> pa.Table:
    """Merge the partial statistics from ``post``, and send each block the totals for its lists where two sets match."""
    senders, records = blocks.unpack_messages(parcels, _POSTING_STATS_DTYPE)
    _, key_indices = np.unique(records["print"], return_inverse=True)
    totals = _aggregate_posting_stats(
        key_indices, records["whole"], records["deleted"], records["leader"].copy()
    )
    is_shared = ((totals["whole"] > 0) & (totals["whole"] + totals["deleted"] > 1))[
        key_indices
    ]
    fields = {name: values[key_indices[is_shared]] for name, values in totals.items()}
    return blocks.pack_messages(
        bucket,
        senders[is_shared],
        _POSTING_STATS_DTYPE,
        print=records["print"][is_shared],
        **fields
    )


def _aggregate_posting_stats(
    key_indices: np.ndarray,
    whole_counts: np.ndarray,
    deletion_counts: np.ndarray,
    doc_ids: np.ndarray,
) -> dict[str, np.ndarray]:
    whole_counts, deletion_counts = (
        np.minimum(np.bincount(key_indices, counts), np.iinfo(np.uint32).max)
        for counts in (whole_counts, deletion_counts)
    )
    min_doc_ids = np.full(len(whole_counts), _NO_LEADER)
    np.minimum.at(min_doc_ids, key_indices, doc_ids)
    return {"whole": whole_counts, "deleted": deletion_counts, "leader": min_doc_ids}


def _posting_group_key(posting_stats: np.ndarray) -> np.ndarray:
    """Return a key shared by posting lists with the same leader and a similar length."""
    return (
        mix64(posting_stats["leader"].astype(np.uint64))
        + np.log2(posting_stats["whole"]).astype(np.uint64)
        + 1
    )


def _count_row_values(
    row_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row index, value) pairs, sorted by row, and their counts."""
    unique_values, value_indices = np.unique(values, return_inverse=True)
    pairs, counts = np.unique(row_indices << 32 | value_indices, return_counts=True)
    return pairs >> 32, unique_values[pairs & 0xFFFFFFFF], counts


def _collect_sets_per_row(
    n_rows: int, *parts: tuple[np.ndarray, np.ndarray]
) -> pa.ListArray:
    row_indices, values, _ = _count_row_values(
        *map(np.concatenate, zip(*parts, strict=True))
    )
    return build_list_array(
        np.bincount(row_indices, minlength=n_rows), values.view(np.int64)
    )


def _mode_per_row(
    n_rows: int, row_indices: np.ndarray, values: np.ndarray
) -> np.ndarray:
    row_indices, values, counts = _count_row_values(row_indices, values)
    order = np.lexsort((-counts, row_indices))
    mode_indices = order[run_start_mask(row_indices[order])]
    modes = np.zeros(n_rows, np.int64)
    modes[row_indices[mode_indices]] = values[mode_indices]
    return modes
