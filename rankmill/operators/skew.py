"""Skew-aware joins that keep partitions balanced when one key has a large share of the rows."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from rankmill.runtime.scratch import materialize
from rankmill.runtime.session import parallelism, get_shuffle_partitions
from rankmill.sources.tables import broadcast_limit, stored_bytes

# A key is hot if its row count exceeds both this setting and half the average rows per partition.
MIN_HOT_ROWS_SETTING = "spark.rankmill.minHotKeyRows"
DEFAULT_MIN_HOT_ROWS = 100_000

_SAMPLES_PER_HOT_KEY = 100

# Maximum number of keys to push down as a scan filter, which skips most of a table sorted by that key.
_MAX_PUSHDOWN_KEYS = 100

# Maximum number of 64-bit words in a Bloom filter, and the number of bits each key sets within one word.
_BLOOM_FILTER_WORDS = 2**20
_BLOOM_FILTER_BITS_PER_KEY = 4

# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 * 2**20


@dataclass(frozen=True)
class Salting:
    """Spreads each hot value of ``keys`` over ``salts`` tasks. Affects partitioning only, never the join result."""

    keys: Sequence[str]
    hot_hashes: Sequence[int] = ()
    salts: int = 1

    @property
    def join_keys(self) -> list[str]:
        """The join keys for the outputs of ``scatter`` and ``replicate``."""
        return [*self.keys, "_salt"] if self.hot_hashes else list(self.keys)

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Salt each row of a hot key by hashing its content, so that task retries are deterministic."""
        if not self.hot_hashes:
            return rows
        return rows.withColumn(
            "_salt", pmod(F.hash(*rows.columns), self._salts_of_key())
        )

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row of a hot key once per salt value."""
        if not self.hot_hashes:
            return rows
        return rows.withColumn(
            "_salt", explode(sequence(lit(0), self._salts_of_key() - 1))
        )

    def _salts_of_key(self) -> Column:
        return when(
            xxhash64(*self.keys).isin(list(self.hot_hashes)), self.salts
        ).otherwise(1)


def plan_salting(
    rows: DataFrame, keys: Sequence[str], most_per_key: float = math.inf
) -> Salting:
    """Detect hot keys from a sample. There are at most two per partition, which bounds what the driver collects."""
    spark = rows.sparkSession
    min_hot_rows = _min_hot_rows(spark)
    if most_per_key <= min_hot_rows:
        return Salting(keys)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_hot_rows)
    sampled_keys = rows.select(xxhash64(*keys).alias("key")).sample(fraction, seed=0)
    return _salt_hot_keys(
        sampled_keys.withColumn("load", lit(1)), keys, min_hot_rows * fraction
    )


def plan_pair_salting(
    rows: DataFrame, partners: DataFrame, keys: Sequence[str]
) -> Salting:
    """Detect hot keys in a join's output from the product of their row counts on both sides."""
    left, right = (
        side.groupBy(xxhash64(*keys).alias("key")).count() for side in (rows, partners)
    )
    loads = left.join(right.toDF("key", "partners"), "key").selectExpr(
        "key", "double(count) * partners AS load"
    )
    return _salt_hot_keys(loads, keys, _min_hot_rows(rows.sparkSession))


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a materialized table's file size is within the session's broadcast threshold."""
    return stored_bytes(table) <= broadcast_limit(table.sparkSession)


def join_skewed(
    rows: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed ``rows`` to the materialized ``lookup``. ``how`` must be an inner or left-sided join.

    The lookup is broadcast if its measured size allows it. Otherwise both sides are shuffled, with hot keys salted.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), keys, how)
    salting = plan_salting(rows, keys)
    return join_shuffled(
        salting.scatter(rows), salting.replicate(lookup), salting.join_keys, how
    ).drop("_salt")


def join_many(
    rows: DataFrame, partners: DataFrame, keys: str | Sequence[str]
) -> DataFrame:
    """Run a many-to-many join of ``rows`` and the materialized ``partners``, with evenly partitioned output.

    As in ``join_skewed``, ``partners`` is broadcast if it fits; each key's rows are then spread over all partitions.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if fits_broadcast(partners):
        return rows.repartition(
            get_shuffle_partitions(rows.sparkSession), *rows.columns
        ).join(broadcast(partners), keys)
    salting = plan_pair_salting(rows, partners, keys)
    # Repartition explicitly: Spark would coalesce partitions by input size, which does not predict output size.
    salted = salting.scatter(rows).repartition(
        get_shuffle_partitions(rows.sparkSession), *salting.join_keys
    )
    return join_shuffled(salted, salting.replicate(partners), salting.join_keys).drop(
        "_salt"
    )


def apply_bloom_filter(rows: DataFrame, filter_keys: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key is in ``filter_keys``, plus some false positives, without shuffling the rows.

    The keys are broadcast as a Bloom filter of bounded size, so more keys only raise the false positive rate.
    """
    return rows.join(*_build_bloom_filter(filter_keys, key), "left_semi")


def semi_join_keys(
    table: DataFrame, filter_keys: DataFrame, key: str, exactly: bool = True
) -> DataFrame:
    """Return the rows of a large materialized table whose key is in ``filter_keys``, scanning the table once.

    Small key sets are pushed down to the scan. Larger ones are broadcast if they fit; otherwise only rows that pass a
    Bloom filter are shuffled, and adaptive execution splits skewed partitions. With ``exactly=False``, larger key sets
    use only the Bloom filter, which never shuffles the table but may return false positives.
    """
    keys = filter_keys.select(key).distinct()
    if len(key_rows := keys.take(_MAX_PUSHDOWN_KEYS + 1)) <= _MAX_PUSHDOWN_KEYS:
        return table.filter(col(key).isin([value for (value,) in key_rows]))
    if not exactly:
        return apply_bloom_filter(table, keys, key)
    keys = materialize(_cast_key_to_match(table, keys, key))
    rows = table if fits_broadcast(keys) else apply_bloom_filter(table, keys, key)
    return rows.join(keys, key, "left_semi").select(*table.columns)


def anti_join_keys(table: DataFrame, excluded_keys: DataFrame, key: str) -> DataFrame:
    """Return the rows of a large materialized table whose key is not in the materialized ``excluded_keys``.

    Only rows that pass a Bloom filter on those keys are shuffled.
    """
    keys = _cast_key_to_match(table, excluded_keys, key)
    if fits_broadcast(keys):
        return table.join(broadcast(keys), key, "left_anti").select(*table.columns)
    bloom_filter = _build_bloom_filter(keys, key)
    possible_matches = table.join(*bloom_filter, "left_semi")
    return table.join(*bloom_filter, "left_anti").unionByName(
        possible_matches.join(keys, key, "left_anti")
    )


def join_sparse(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run ``join_skewed`` for rows that match little of a large materialized table, prefiltered to avoid a full shuffle."""
    if not fits_broadcast(table):
        table = materialize(semi_join_keys(table, rows, key))
    return join_skewed(rows, table, key, how)


def join_shuffled(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join of two large inputs. Spark underestimates exploded rows and might broadcast them."""
    return left.join(right.hint("merge"), list(keys), how)


def repartition_if_small(table: DataFrame, *keys: str) -> DataFrame:
    """Repartition a materialized table across all cores if it is too small to yield one file split per core."""
    cores = parallelism(table.sparkSession)
    return (
        table.repartition(cores, *keys)
        if stored_bytes(table) < cores * _MIN_SPLIT_BYTES
        else table
    )


def _build_bloom_filter(filter_keys: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """Build a Bloom filter on the keys and return its broadcast words and the join condition that tests membership."""
    word_index = pmod(xxhash64(key), lit(_BLOOM_FILTER_WORDS))
    offsets = (
        f"int(shiftright(xxhash64(`{key}`), {58 - 6 * bit}) & 63)"
        for bit in range(_BLOOM_FILTER_BITS_PER_KEY)
    )
    bitmask = expr(" | ".join(f"shiftleft(1L, {offset})" for offset in offsets))
    words = materialize(
        filter_keys.groupBy(word_index.alias("_word")).agg(
            bit_or(bitmask).alias("_bits")
        )
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return broadcast(words), might_contain


def _cast_key_to_match(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    # Equal values of different types have different hashes.
    return rows.select(col(key).try_cast(table.schema[key].dataType).alias(key))


def _min_hot_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))


def _salt_hot_keys(loads: DataFrame, keys: Sequence[str], min_load: float) -> Salting:
    """Build a salting plan from ``(key, load)`` rows, where ``key`` is the hash of the join keys."""
    max_hot_keys = 2 * get_shuffle_partitions(loads.sparkSession)
    totals = dict(
        loads.rollup("key")
        .agg(F.sum("load").alias("load"))
        .orderBy(desc("load"))
        .take(max_hot_keys + 1)
    )
    threshold = max(min_load, totals.pop(None, 0) / max_hot_keys)
    hot_keys = {key: load for key, load in totals.items() if load > threshold}
    return (
        Salting(keys, list(hot_keys), math.ceil(2 * max(hot_keys.values()) / threshold))
        if hot_keys
        else Salting(keys)
    )
