"""Exact substring deduplication with suffix arrays, keeping each passage only in the first document that has it.

The corpus's suffix array is built in independent partitions, since only suffixes with a common prefix of
``min_length`` bytes need to be co-located:

1. Each block splits its texts into ``fragments`` and emits their anchors for counting. An anchor with a count of one
   cannot be part of a repeat, which prunes most of a corpus at a cost of four bytes per fragment.
2. The remaining fragments are deduplicated per block and partitioned by anchor. Fragments with a hot anchor are
   split into single windows, which are hash-partitioned by content instead.
3. Each partition scans the interval tree of its ``suffix_array`` for maximal repeats, and sends all their
   occurrences back to the blocks.

Repeats are maximal only within fragments. A longer passage is therefore reported as a chain of overlapping repeats,
which also keeps the output linear where thousands of near duplicates would yield quadratically many maximal repeats.

Texts are processed as UTF-8 bytes and never truncated. Null is treated as empty, and matches never cross text
boundaries. Rows with the same id count as one document and are not deduplicated against each other. Rows with a null
id are excluded from matching.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when
from pyspark.sql.types import StructType

from rankmill.llm import blocks, suffix_array
from rankmill.llm.batches import (
    Texts,
    build_binary_array,
    build_list_array,
    find_matching_indices,
    lengths_to_offsets,
    run_start_mask,
)
from rankmill.llm.blocks import BLOCK_BYTES, MESSAGE_SCHEMA, Blocks
from rankmill.llm.fragments import Fragments, content_dtype, distinct

MIN_LENGTH = 50

# An anchor with a higher count is treated as a hot key. A block contributes at most two per distinct fragment.
HOT_ANCHOR_THRESHOLD = 2_000

# Sorting takes a few hundred bytes per suffix, so each bucket builds its suffix array one partition at a time.
_PARTS_PER_BUCKET = 8

_OCCURRENCE_DTYPE = np.dtype(
    [
        ("start", "u4"),
        ("crowded", "?"),
        ("offset", "u2"),
        ("length", "u2"),
        ("repeat", "u4"),
        ("first_doc_id", "i8"),
    ]
)
_GROUP_SCHEMA = (
    "group_id BIGINT, first_doc_id BIGINT, doc_id BIGINT, start BIGINT, length BIGINT"
)
_TRIMMED_SCHEMA = (
    "n_bytes BIGINT, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY"
)


@dataclass(frozen=True)
class RepeatOptions:
    """The minimum repeat length in bytes, plus two partitioning settings that do not affect what is removed."""

    min_length: int = MIN_LENGTH
    block_bytes: int = BLOCK_BYTES
    crowded_votes: int = HOT_ANCHOR_THRESHOLD

    def __post_init__(self):
        if not 8 <= self.min_length <= 1024:
            raise ValueError("min_length must be from 8 to 1024 bytes")


def find_repeat_groups(
    documents: DataFrame, options: RepeatOptions = RepeatOptions()
) -> DataFrame:
    """Return ``(group_id, first_doc_id, doc_id, start, length)`` for every occurrence of a cross-document repeat."""
    doc_blocks, search, occurrences = _find_occurrences(
        documents.select("doc_id", "text"), options, for_removal=False
    )
    return doc_blocks.receive(
        occurrences,
        lambda _, block, messages: search.occurrences(block, messages),
        _GROUP_SCHEMA,
    )


def find_repeated_spans(
    documents: DataFrame, options: RepeatOptions = RepeatOptions()
) -> DataFrame:
    """Return ``(doc_id, n_bytes, removed, kept)`` for every row. Other columns are ignored.

    ``removed`` lists the merged byte ranges ``[start, end)`` of repeats that also occur in the original text of a
    document with a smaller id. ``kept`` holds the remaining bytes, which can include partial UTF-8 characters.
    """
    trimmed = _trim_documents(
        documents.select("doc_id", "text"), options, whole_characters=False
    )
    return trimmed.select("others.doc_id", "n_bytes", "removed", "kept")


def remove_repeats(
    documents: DataFrame, options: RepeatOptions = RepeatOptions()
) -> DataFrame:
    """Remove characters fully covered by ``find_repeated_spans`` from ``text``, preserving all rows and columns."""
    trimmed = _trim_documents(documents, options, whole_characters=True)
    text = when(col("others.text"), col("kept").cast("string"))
    return trimmed.select(col("others").withField("text", text).alias("row")).select(
        "row.*"
    )


def _trim_documents(
    documents: DataFrame, options: RepeatOptions, whole_characters: bool
) -> DataFrame:
    doc_blocks, search, occurrences = _find_occurrences(
        documents, options, for_removal=True
    )
    schema = StructType.fromDDL(_TRIMMED_SCHEMA).add(doc_blocks.rows.schema["others"])
    return doc_blocks.receive(
        occurrences,
        lambda _, block, messages: search.trim(block, messages, whole_characters),
        schema,
    )


def _find_occurrences(
    documents: DataFrame, options: RepeatOptions, for_removal: bool
) -> tuple[Blocks, "_Search", DataFrame]:
    """Return the blocks, the search, and the occurrence messages for each block.

    The ``others`` struct carries the input columns, with ``text`` replaced by a not-null flag.
    """
    passthrough = struct("*").withField("text", col("text").isNotNull())
    df = documents.select(
        col("doc_id").cast("long"),
        col("text").cast("string"),
        passthrough.alias("others"),
    )
    doc_blocks = Blocks.deal(df, options.block_bytes)
    search = _Search(options, doc_blocks.count, for_removal)
    candidates = doc_blocks.receive(
        blocks.count_duplicate_keys(doc_blocks.ask(search.vote)),
        search.send_candidates,
        MESSAGE_SCHEMA,
    )
    return doc_blocks, search, blocks.reply_per_bucket(candidates, search.find_repeats)


@dataclass(frozen=True)
class _Search:
    """Task functions for the repeat search. Each block task recomputes its fragments, which is cheaper than storing them."""

    options: RepeatOptions
    buckets: int
    for_removal: bool

    def vote(self, block_id: int, block: pa.Table) -> pa.Table:
        """Emit the anchor of each distinct fragment once, or twice if the fragment occurs in multiple documents."""
        fragments = self._fragments(block)
        anchors, counts = np.unique(fragments.anchor, return_counts=True)
        recurring = fragments.take(fragments.has_anchor_in(anchors[counts > 1]))
        unique_idx, content_ids = distinct(recurring.contents())
        doc_ids = _get_fragment_doc_ids(block, recurring)
        min_ids, max_ids = _id_range_per_group(content_ids, doc_ids, doc_ids)
        anchor_keys = [
            anchors[counts == 1],
            recurring.anchor[unique_idx],
            recurring.anchor[unique_idx[min_ids < max_ids]],
        ]
        return blocks.emit_key_occurrences(block_id, np.concatenate(anchor_keys))

    def send_candidates(
        self, block_id: int, block: pa.Table, anchor_counts: pa.Table
    ) -> pa.Table:
        """Route each distinct fragment with a shared anchor to its suffix array partition."""
        anchors, counts = blocks.unpack_duplicate_keys(anchor_counts)
        hot_anchors = anchors[counts > self.options.crowded_votes]
        candidates = _select_candidate_fragments(
            self._fragments(block), anchors, hot_anchors
        )
        contents = candidates.contents()
        doc_ids = _get_fragment_doc_ids(block, candidates)
        unique_idx, content_ids = distinct(contents)
        deduped = candidates.take(unique_idx)
        is_hot = deduped.has_anchor_in(hot_anchors)
        partition_keys = deduped.anchor.astype(np.uint64)
        partition_keys[is_hot] = deduped.texts.hashes(
            deduped.start[is_hot], deduped.start[is_hot] + deduped.window
        )
        global_partition_ids = (
            blocks.build_bucket_keys(partition_keys, _PARTS_PER_BUCKET * self.buckets)
            >> 32
        )
        bucket_ids, partition_ids = np.divmod(global_partition_ids, _PARTS_PER_BUCKET)
        min_ids, max_ids = _id_range_per_group(content_ids, doc_ids, doc_ids)
        fields = {
            "start": deduped.start,
            "first_doc_id": min_ids,
            "in_several": min_ids < max_ids,
            "crowded": is_hot,
        }
        return blocks.pack_messages(
            block_id,
            bucket_ids,
            self._candidate_layout(),
            content=contents[unique_idx],
            part=partition_ids,
            **fields,
        )

    def find_repeats(self, bucket_id: int, messages: pa.Table) -> pa.Table:
        """Find the bucket's cross-document maximal repeats and route their occurrences back to the source blocks."""
        senders, candidates = blocks.unpack_messages(messages, self._candidate_layout())
        results = [
            self._search_part(candidates, partition_id)
            for partition_id in np.unique(candidates["part"])
        ]
        occurrences = {
            name: np.concatenate([result[name] for result in results])
            for name in results[0]
        }
        order = (
            _select_removal_occurrences(occurrences, candidates)
            if self.for_removal
            else np.argsort(occurrences["fragment"])
        )
        occurrences = {name: values[order] for name, values in occurrences.items()}
        source_fields = {
            name: candidates[name][occurrences["fragment"]]
            for name in ("start", "crowded")
        }
        return blocks.pack_messages(
            bucket_id,
            senders[occurrences["fragment"]],
            _OCCURRENCE_DTYPE,
            **source_fields,
            **occurrences,
        )

    def occurrences(self, block: pa.Table, messages: pa.Table) -> pa.Table:
        """Return the ``find_repeat_groups`` rows for this block."""
        _, occurrences = self._locate(block, messages)
        return pa.table(occurrences)

    def trim(
        self, block: pa.Table, messages: pa.Table, whole_characters: bool
    ) -> pa.Table:
        """Remove repeats that also occur in an earlier document from the block's texts."""
        texts = Texts.of(block["text"])
        row_idx, occurrences = self._locate(block, messages)
        is_duplicate = occurrences["doc_id"] > occurrences["first_doc_id"]
        row_idx, start, end = _merge_spans(
            row_idx[is_duplicate],
            occurrences["start"][is_duplicate],
            occurrences["length"][is_duplicate],
        )
        span_bounds = np.column_stack([start, end]) + texts.offsets[row_idx, None]
        if whole_characters:
            is_continuation_byte = np.append(
                texts.among(bytes(range(0x80, 0xC0))), False
            )
            for _ in range(3):
                span_bounds += is_continuation_byte[span_bounds] * [1, -1]
        run_lengths = np.diff(span_bounds.ravel(), prepend=0, append=len(texts.data))
        kept_bytes = np.frombuffer(texts.data, np.uint8)[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        span_counts = np.bincount(row_idx, minlength=len(block))
        removed_before = lengths_to_offsets(run_lengths[1::2])[
            lengths_to_offsets(span_counts)
        ]
        return pa.table(
            {
                "n_bytes": np.diff(texts.offsets),
                "removed": build_list_array(
                    span_counts,
                    pa.StructArray.from_arrays([start, end], ["start", "end"]),
                ),
                "kept": build_binary_array(
                    kept_bytes, texts.offsets - removed_before
                ).cast(pa.binary()),
                "others": block["others"],
            }
        )

    def _search_part(
        self, candidates: np.ndarray, partition_id: int
    ) -> dict[str, np.ndarray]:
        """Find the repeat occurrences in one partition. The ``fragment`` field is an index into ``candidates``."""
        candidate_idx = np.flatnonzero(candidates["part"] == partition_id)
        partition = candidates.take(candidate_idx)
        min_length = self.options.min_length
        unique_idx, content_ids = distinct(partition["content"])
        contents = partition["content"][unique_idx]
        # A fragment in multiple documents also occurs under a higher id; the exact id does not matter.
        min_ids, max_ids = _id_range_per_group(
            content_ids,
            partition["first_doc_id"],
            partition["first_doc_id"] + partition["in_several"],
        )
        suffixes = suffix_array.build_suffix_array(
            contents["bytes"],
            contents["length"].astype(int),
            min_ids < max_ids,
            min_length,
        )
        occurrences = suffix_array.find_maximal_repeats(suffixes, min_length)

        min_ids, max_ids = _id_range_per_group(
            occurrences.repeat, min_ids[occurrences.string], max_ids[occurrences.string]
        )
        cross_doc_idx = np.flatnonzero((min_ids < max_ids)[occurrences.repeat])
        fragment_idx, lookup_idx = _match_records_by_kind(
            content_ids, occurrences.string[cross_doc_idx]
        )
        occurrence_idx = cross_doc_idx[lookup_idx]
        return {
            "fragment": candidate_idx[fragment_idx],
            "offset": occurrences.offset[occurrence_idx],
            "length": occurrences.length[occurrence_idx],
            "repeat": occurrences.repeat[occurrence_idx] * _PARTS_PER_BUCKET
            + partition_id,
            "first_doc_id": min_ids[occurrences.repeat[occurrence_idx]],
        }

    def _locate(
        self, block: pa.Table, messages: pa.Table
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Expand occurrences from each distinct fragment to all its copies, and return their row indices and fields."""
        bucket_ids, occurrences = blocks.unpack_messages(messages, _OCCURRENCE_DTYPE)
        order = np.argsort(occurrences["start"])
        bucket_ids = bucket_ids[order]
        occurrences = occurrences.take(order)
        fragments = self._fragments(block)
        anchors = fragments.anchor[
            np.searchsorted(fragments.start, occurrences["start"], "right") - 1
        ]
        candidates = _select_candidate_fragments(
            fragments, anchors, anchors[occurrences["crowded"]]
        )
        _, content_ids = distinct(candidates.contents())
        fragment_idx, occurrence_idx = _match_records_by_kind(
            content_ids,
            content_ids[np.searchsorted(candidates.start, occurrences["start"])],
        )
        occurrences = occurrences.take(occurrence_idx)
        row_idx = candidates.texts.text_at(candidates.start)[fragment_idx]
        return row_idx, {
            "group_id": bucket_ids[occurrence_idx] << 32 | occurrences["repeat"],
            "first_doc_id": occurrences["first_doc_id"].copy(),
            "doc_id": _get_fragment_doc_ids(block, candidates)[fragment_idx],
            "start": candidates.start[fragment_idx]
            + occurrences["offset"]
            - candidates.texts.offsets[row_idx],
            "length": occurrences["length"].astype(np.int64),
        }

    def _fragments(self, block: pa.Table) -> Fragments:
        texts = pc.if_else(block["doc_id"].is_valid(), block["text"], None)
        return Fragments.cut(Texts.of(texts), self.options.min_length, self.buckets)

    def _candidate_layout(self) -> np.dtype:
        fields = [
            ("start", "u4"),
            ("first_doc_id", "i8"),
            ("in_several", "?"),
            ("crowded", "?"),
            ("part", "u1"),
        ]
        return np.dtype([("content", content_dtype(self.options.min_length)), *fields])


def _select_candidate_fragments(
    fragments: Fragments, anchors: np.ndarray, hot_anchors: np.ndarray
) -> Fragments:
    candidates = fragments.take(fragments.has_anchor_in(anchors))
    return candidates.divided(
        np.where(candidates.has_anchor_in(hot_anchors), 1, candidates.windows)
    )


def _select_removal_occurrences(
    occurrences: dict[str, np.ndarray], candidates: np.ndarray
) -> np.ndarray:
    """Return the indices of the non-redundant occurrences needed for removal, ordered by fragment.

    If a repeat first appears before all of a block's copies of the fragment, it is removed from every copy.
    Otherwise it is removed only from the later copies, if any.
    """
    removes_all = (
        occurrences["first_doc_id"]
        < candidates["first_doc_id"][occurrences["fragment"]]
    )
    start = (2 * occurrences["fragment"] + removes_all) << 16 | occurrences["offset"]
    removable_idx = np.flatnonzero(
        removes_all | candidates["in_several"][occurrences["fragment"]]
    )
    order = removable_idx[
        np.argsort((start[removable_idx] << 16) - occurrences["length"][removable_idx])
    ]
    return order[
        run_start_mask(np.maximum.accumulate((start + occurrences["length"])[order]))
    ]


def _get_fragment_doc_ids(block: pa.Table, fragments: Fragments) -> np.ndarray:
    return np.repeat(
        block["doc_id"].fill_null(0).to_numpy(),
        fragments.texts.count_per_text(fragments.start),
    )


def _id_range_per_group(
    group_ids: np.ndarray, lower_ids: np.ndarray, upper_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum of ``lower_ids`` and the maximum of ``upper_ids`` per group. Group ids start at 0."""
    limits = np.iinfo(np.int64)
    n_groups = group_ids.max(initial=-1) + 1
    min_ids = np.full(n_groups, limits.max)
    max_ids = np.full(n_groups, limits.min)
    np.minimum.at(min_ids, group_ids, np.ascontiguousarray(lower_ids))
    np.maximum.at(max_ids, group_ids, np.ascontiguousarray(upper_ids))
    return min_ids, max_ids


def _match_records_by_kind(
    content_ids: np.ndarray, lookup_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Inner-join ``content_ids`` with ``lookup_ids`` and return the matching indices into each."""
    order = np.argsort(content_ids)
    sorted_idx, lookup_idx = find_matching_indices(content_ids[order], lookup_ids)
    return order[sorted_idx], lookup_idx


def _merge_spans(
    row_idx: np.ndarray, start: np.ndarray, length: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row, and return sorted row indices, starts and ends."""
    start = row_idx << 32 | start
    order = np.argsort(start)
    start, max_end = start[order], np.maximum.accumulate((start + length)[order])
    is_new_span = np.ones(len(start), bool)
    is_new_span[1:] = start[1:] > max_end[:-1]
    return (
        start[is_new_span] >> 32,
        start[is_new_span] & 0xFFFFFFFF,
        max_end[np.roll(is_new_span, -1)] & 0xFFFFFFFF,
    )
