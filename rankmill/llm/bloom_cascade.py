"""Exact set membership using a Bloom filter cascade (Larisch et al., 2017).

Level 0 holds the member keys. Level 1 holds level 0's false positives from the universe, level 2 holds level 1's
false positives among the member keys, and so on until a level has none. A key in the universe is then a member if
and only if it passes an odd number of levels before the first rejection.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, bit_or, count

from rankmill.llm.batches import (
    Texts,
    get_value_lengths,
    build_list_array,
    mix64,
    lengths_to_offsets,
)
from rankmill.runtime.scratch import materialize_with_metrics

MAX_CASCADE_BYTES = 512 * 2**20

# n probes give a false positive rate of about 2 ** -n. Each level is a Spark job, so trade some space for fewer levels.
_MIN_PROBES = 6

# A level's hash seed, number of probes, and bit array stored as 64-bit words.
CascadeLevel = tuple[int, int, np.ndarray]


def build_cascade(
    members: DataFrame, universe: DataFrame, max_bytes: int = MAX_CASCADE_BYTES
) -> list[CascadeLevel]:
    """Build a cascade separating the ``key`` strings of ``members`` from the rest of ``universe``; keys may repeat.

    Its size is linear in the members and logarithmic in the universe. Raises ``ValueError`` above ``max_bytes``.
    """
    included, num_keys = _materialize_and_count(members.select("key").distinct())
    excluded = universe.select("key")
    # Size the first level to produce about as many false positives as true positives.
    num_probes = (
        max(_MIN_PROBES, int(math.log2(1 + excluded.count() / num_keys)))
        if num_keys
        else 0
    )
    levels: list[CascadeLevel] = []
    while num_keys:
        num_words = math.ceil(num_keys * num_probes / math.log(2) / 64)
        if 8 * num_words + sum(bits.nbytes for *_, bits in levels) > max_bytes:
            raise ValueError(
                f"the cascade needs more than {max_bytes} bytes; apply the list in several parts"
            )
        levels.append(_build_bloom_filter(included, len(levels), num_probes, num_words))
        false_positives = _apply_bloom_filter(excluded, levels[-1]).distinct()
        if len(levels) == 1:
            false_positives = false_positives.join(included, "key", "left_anti")
        excluded, num_probes = included, _MIN_PROBES
        included, num_keys = _materialize_and_count(false_positives)
    return levels


def make_key_filter(
    spark: SparkSession, levels: Sequence[CascadeLevel]
) -> Callable[[Column], Column]:
    """Return a UDF that filters an array of keys to the cascade's members. All keys must come from its universe."""
    broadcast_levels = spark.sparkContext.broadcast(list(levels))

    def filter_members(key_lists: pa.Array) -> pa.Array:
        keys = key_lists.flatten()
        is_member = np.zeros(len(keys), bool)
        candidates = np.arange(len(keys))
        for level in broadcast_levels.value:
            candidates = candidates[_might_contain(keys.take(candidates), level)]
            is_member[candidates] ^= True
        return build_list_array(
            np.diff(
                lengths_to_offsets(is_member)[
                    lengths_to_offsets(get_value_lengths(key_lists))
                ]
            ),
            keys.filter(is_member),
        )

    return arrow_udf(filter_members, "array<string>")


def _materialize_and_count(keys: DataFrame) -> tuple[DataFrame, int]:
    materialized, metrics = materialize_with_metrics(keys, keys=count("*"))
    return materialized, metrics["keys"]


def _build_bloom_filter(
    members: DataFrame, seed: int, num_probes: int, num_words: int
) -> CascadeLevel:
    def emit_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for word_indices, bit_masks in _iter_probe_bits(
                batch["key"], seed, num_probes, num_words
            ):
                yield pa.record_batch({"word": word_indices, "bit": bit_masks})

    words = (
        members.mapInArrow(emit_bits, "word BIGINT, bit BIGINT")
        .groupBy("word")
        .agg(bit_or("bit"))
        .toArrow()
    )
    bits = np.zeros(num_words, np.int64)
    bits[words[0].to_numpy()] = words[1].to_numpy()
    return seed, num_probes, bits


def _apply_bloom_filter(keys: DataFrame, level: CascadeLevel) -> DataFrame:
    broadcast_level = keys.sparkSession.sparkContext.broadcast(level)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.filter(_might_contain(batch["key"], broadcast_level.value))
            for batch in batches
        )

    return keys.mapInArrow(filter_batches, keys.schema)


def _might_contain(keys: pa.Array, level: CascadeLevel) -> np.ndarray:
    seed, num_probes, bits = level
    matches = np.ones(len(keys), bool)
    for word_indices, bit_masks in _iter_probe_bits(keys, seed, num_probes, len(bits)):
        matches &= (bits[word_indices] & bit_masks) != 0
    return matches


def _iter_probe_bits(
    keys: pa.Array, seed: int, num_probes: int, num_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word indices and bit masks of all keys, once per probe."""
    texts = Texts.of(keys)
    hashes = texts.hashes(texts.offsets[:-1], texts.offsets[1:], seed)
    for _ in range(num_probes):
        hashes = mix64(hashes)
        bit_indices = (hashes % (64 * num_words)).astype(np.int64)
        yield bit_indices >> 6, 1 << (bit_indices & 63)
