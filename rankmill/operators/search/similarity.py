"""'More like this': find each article's nearest neighbours by TF-IDF cosine similarity."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, xxhash64

from rankmill.operators.grouping import top_k
from rankmill.operators.search.index import SearchIndex
from rankmill.operators.shards import (
    Shards,
    serialize_table,
    concat_ranges,
    run_starts,
    shard_count,
    deserialize_tables,
    positions_within_runs,
)
from rankmill.runtime.scratch import materialize
from rankmill.runtime.session import session_settings

_TOKENS_PER_SHARD = 4_000_000

_TIE_MARGIN = 1e-9

# Bins per sketch, and quantization steps for each bin's norm (rounded up). The margin covers float32 rounding error.
_SKETCH_BINS = 512
_SKETCH_STEPS = 254
_SKETCH_MARGIN = 1e-4

# Batch sizes: postings per side of a term bucket, buffered candidate pairs, and terms compared at once.
_LEFT_MEMBERS, _RIGHT_MEMBERS = 64, 1024
_MAX_PENDING_PAIRS = 20_000
_MAX_COMPARED_TERMS = 500_000

# A high file open cost makes Spark read each materialized shard in a separate task.
_FILE_PER_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.files.openCostInBytes": "1g",
}


def find_related_articles(
    index: SearchIndex, k: int = 5, min_similarity: float = 0.5
) -> DataFrame:
    """Return each article's ``k`` nearest neighbours as ``(article_id, related_id, similarity)``.

    Results are exact up to tie-breaking. The vectors are sharded, and each pair of shards is compared in one task.
    Candidate pairs grow quadratically with the corpus, so only each article's top ``k`` are stored or shuffled.
    """
    spark = index.docs.sparkSession
    corpus_size = index.articles

    def compare_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                tables = [
                    deserialize_tables(column.slice(row, 1))
                    for column in batch.columns
                    if column[row].is_valid
                ]
                yield _find_nearest_neighbours(
                    _ShardVectors(tables, corpus_size), k, min_similarity
                )

    shards = Shards(spark, shard_count(spark, index.tokens, _TOKENS_PER_SHARD))
    postings = index.weighted_postings().filter("weight > 0")
    postings = shards.dealt(
        postings.select("article_id", xxhash64("term").alias("bucket"), "tf", "df"),
        "article_id",
    )
    packed = materialize(
        postings.applyInArrow(_sort_by_document_frequency, "shard INT, parcel BINARY")
    )
    shard_pairs = packed.join(
        packed.toDF("other", "other_parcel").hint("shuffle_replicate_nl"),
        expr("shard <= other"),
    )
    shard_pairs = shard_pairs.selectExpr(
        "parcel", "if(shard = other, NULL, other_parcel) AS other_parcel"
    )
    with session_settings(spark, _FILE_PER_TASK_SETTINGS):
        neighbours = shard_pairs.mapInArrow(
            compare_shards, "article_id BIGINT, related_id BIGINT, similarity DOUBLE"
        )
        return materialize(
            top_k(
                neighbours, ["article_id"], [desc("similarity"), "related_id"], k
            ).drop("position")
        )


def _sort_by_document_frequency(parcels: pa.Table) -> pa.Table:
    order = [("article_id", "ascending"), ("df", "ascending"), ("bucket", "descending")]
    return pa.table(
        {
            "shard": parcels["shard"][:1],
            "parcel": [
                serialize_table(deserialize_tables(parcels["parcel"]).sort_by(order))
            ],
        }
    )


class _ShardVectors:
    """L2-normalized TF-IDF vectors for one or two shards, with articles and terms indexed from 0.

    An article's *suffix norm* at a term (``_reaches``) is the norm of its vector over that term and all more frequent
    ones. The cosine similarity of two articles is at most the product of their suffix norms at their rarest shared
    term. It is also at most the dot product of their *sketches*, which bin the terms and store the norm of each bin.
    """

    def __init__(self, shard_tables: list[pa.Table], corpus_size: int):
        postings = pa.concat_tables(shard_tables)
        self._firsts = run_starts(postings["article_id"].to_numpy())
        self._sizes = np.diff(self._firsts, append=len(postings))
        self.ids = postings["article_id"].take(self._firsts).to_numpy()
        self._border = len(shard_tables[0])
        self._owners = np.repeat(np.arange(len(self.ids), dtype=np.int32), self._sizes)
        self._terms = (
            postings["bucket"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        weights = postings["tf"].to_numpy() * np.log(
            corpus_size / postings["df"].to_numpy()
        )
        weights /= np.sqrt(np.add.reduceat(weights**2, self._firsts))[self._owners]
        self._reaches = np.empty(len(weights))
        self._sketches = np.empty((len(self.ids), _SKETCH_BINS), np.uint8)
        for article, (start, size) in enumerate(
            zip(self._firsts.tolist(), self._sizes.tolist())
        ):
            article_slice = slice(start, start + size)
            squares = weights[article_slice] ** 2
            self._reaches[article_slice] = np.sqrt(squares[::-1].cumsum()[::-1])
            bins = np.bincount(
                self._terms[article_slice] % _SKETCH_BINS, squares, _SKETCH_BINS
            )
            self._sketches[article] = np.ceil(_SKETCH_STEPS * np.sqrt(bins))
        self._is_shared = postings["df"].to_numpy() > 1
        keys = self._owners.astype(np.int64) << 32 | self._terms
        order = keys.argsort()
        self._keys = keys[order]
        self._weights = weights[order]

    def hopeful_pairs(
        self, min_similarity: float, thresholds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate pairs, across two shards or within one, that may meet either article's current threshold."""
        eligible = np.flatnonzero(self._is_shared & (self._reaches >= min_similarity))
        eligible = eligible[
            np.lexsort((-self._reaches[eligible], self._terms[eligible]))
        ]
        is_self_join = self._border == len(self._terms)
        left = eligible[eligible < self._border]
        right = left if is_self_join else eligible[eligible >= self._border]
        starts = run_starts(self._terms[left])
        spans = [
            self._terms[right].searchsorted(self._terms[left[starts]], side)
            for side in ("left", "right")
        ]
        buckets = np.column_stack(
            [starts, starts + np.diff(starts, append=len(left)), *spans]
        )
        buckets = buckets[spans[1] - spans[0] > is_self_join]
        buckets = buckets[
            self._reaches[left[buckets[:, 0]]] * self._reaches[right[buckets[:, 2]]]
            >= min_similarity
        ]
        for left_start, left_end, right_start, right_end in buckets.tolist():
            for row in range(left_start, left_end, _LEFT_MEMBERS):
                left_block = left[row : min(row + _LEFT_MEMBERS, left_end)]
                right_block = right[right_start:right_end]
                right_block = right_block[
                    self._reaches[right_block] * self._reaches[left_block[0]]
                    >= min_similarity
                ]
                for column in range(
                    row - left_start if is_self_join else 0,
                    len(right_block),
                    _RIGHT_MEMBERS,
                ):
                    yield self._within_bounds(
                        left_block,
                        right_block[column : column + _RIGHT_MEMBERS],
                        thresholds,
                    )

    def cosines(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute each pair's exact cosine similarity by looking up the shorter article's terms in the longer one."""
        shorter = np.where(self._sizes[left] <= self._sizes[right], left, right)
        longer, cosines = left + right - shorter, []
        for batch in np.split(
            np.arange(len(left)),
            run_starts(self._sizes[shorter].cumsum() // _MAX_COMPARED_TERMS)[1:],
        ):
            sizes = self._sizes[shorter[batch]]
            probe_indices = concat_ranges(self._firsts[shorter[batch]], sizes)
            probe_keys = self._keys[probe_indices] + np.repeat(
                (longer[batch] - shorter[batch]) << 32, sizes
            )
            positions = self._keys[:-1].searchsorted(probe_keys)
            matches = np.flatnonzero(self._keys[positions] == probe_keys)
            products = (
                self._weights[probe_indices[matches]]
                * self._weights[positions[matches]]
            )
            cosines.append(
                np.bincount(
                    np.repeat(np.arange(len(batch)), sizes)[matches],
                    products,
                    len(batch),
                )
            )
        return np.concatenate(cosines)

    def _within_bounds(
        self, left: np.ndarray, right: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        left_docs = self._owners[left]
        right_docs = self._owners[right]
        pair_thresholds = np.minimum(
            thresholds[left_docs][:, None], thresholds[right_docs]
        )
        is_candidate = (
            self._reaches[left][:, None] * self._reaches[right] >= pair_thresholds
        )
        if is_candidate.any():
            products = (
                self._sketches[left_docs].astype(np.float32)
                @ self._sketches[right_docs].astype(np.float32).T
            )
            is_candidate &= (
                products * ((1 + _SKETCH_MARGIN) / _SKETCH_STEPS**2) >= pair_thresholds
            )
        rows, columns = is_candidate.nonzero()
        return left_docs[rows], right_docs[columns]


def _find_nearest_neighbours(
    vectors: _ShardVectors, k: int, min_similarity: float
) -> pa.RecordBatch:
    """Find each article's ``k`` nearest neighbours within one task.

    An article's threshold rises to just above its k-th best similarity, so further duplicates are pruned early.
    """
    min_threshold = min_similarity - _TIE_MARGIN
    size = len(vectors.ids)
    thresholds = np.full(size, min_threshold)
    related = np.full((size, k), -1)
    similarities = np.full((size, k), -np.inf)

    def update_top_k(pairs: list[tuple[np.ndarray, np.ndarray]]) -> None:
        low, high = np.sort(np.hstack(pairs).astype(np.int64), axis=0)
        low, high = np.divmod(np.unique(low * size + high), size)
        cosines = vectors.cosines(low, high)
        left = np.append(low, high)
        right = np.append(high, low)
        cosines = np.tile(cosines, 2)
        is_new = (
            (cosines >= min_similarity)
            & (left != right)
            & (related[left] != right[:, None]).all(axis=1)
        )
        affected = np.unique(left[is_new])
        left = np.append(left[is_new], affected.repeat(k))
        right = np.append(right[is_new], related[affected])
        cosines = np.append(cosines[is_new], similarities[affected])
        order = np.lexsort((right, -cosines, left))
        top_indices = order[positions_within_runs(left[order]) < k].reshape(-1, k)
        related[affected], similarities[affected] = (
            right[top_indices],
            cosines[top_indices],
        )
        thresholds[affected] = np.maximum(
            min_threshold, similarities[affected, -1] + _TIE_MARGIN
        )

    pending, pending_count = [], 0
    for pairs in vectors.hopeful_pairs(min_threshold, thresholds):
        if len(pairs[0]):
            pending.append(pairs)
            pending_count += len(pairs[0])
        if pending_count >= _MAX_PENDING_PAIRS:
            update_top_k(pending)
            pending, pending_count = [], 0
    if pending:
        update_top_k(pending)
    filled_slots = (related >= 0).nonzero()
    columns = [
        vectors.ids[filled_slots[0]],
        vectors.ids[related[filled_slots]],
        similarities[filled_slots],
    ]
    return pa.record_batch(columns, ["article_id", "related_id", "similarity"])
