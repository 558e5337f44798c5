"""Personalized PageRank for all source articles at once, used to recommend related articles.

A source's ranks are the visit frequencies of random walks that start there and continue with probability ``damping``.
One unit of weight per source is propagated along the links at each step. Weight that would split into parts smaller
than ``grain`` is instead sent in units of ``grain`` to evenly spaced targets from a random offset. This systematic
sampling is unbiased and bounds the work per source regardless of graph size and out-degree.

Each source generates hundreds of visits, so they are compressed by column and shuffled only once: the receiving
shard aggregates them and emits only its local top k for each source.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from rankmill.functions.hashes import xxhash64
from rankmill.operators.graph.links import LinkGraph
from rankmill.operators.grouping import union_all
from rankmill.operators.ranking.pagerank import RankOptions
from rankmill.operators.shards import (
    Shards,
    compress_numbers,
    decompress_numbers,
    pack_rows,
    concat_ranges,
    run_starts,
    shard_count,
    deserialize_tables,
    positions_within_runs,
)
from rankmill.runtime.iteration import iterating, run_to_end
from rankmill.runtime.scratch import checkpoint, materialize

WEIGHT_RESOLUTION = 1 / 128

# Walks are truncated once at most this fraction of all visits remains.
_UNVISITED_SHARE = 0.02

# Sizing estimates: an article's cost to its shard, measured in links, and the approximate maximum visits per source.
_LINKS_PER_ARTICLE = 32
_VISITS_PER_SOURCE = 600

# A task deserializes one batch of sources at a time, with about this many visits across all steps.
_VISITS_PER_BATCH = 2_000_000

_VISIT_DTYPES = {"sources": np.int64, "articles": np.int64, "weights": np.float64}
_MESSAGE_SCHEMA = pa.schema(
    [
        ("shard", pa.int32()),
        ("batch", pa.int32()),
        *((name, pa.binary()) for name in _VISIT_DTYPES),
    ]
)
_RESULT_SCHEMA = (
    "source_id BIGINT, article_id BIGINT, rank_estimate DOUBLE, position INT"
)

# Parallel arrays of source ids, visited article ids and weights.
Visits = tuple[np.ndarray, np.ndarray, np.ndarray]


def estimate_personalized_ranks(
    graph: LinkGraph,
    k: int = 10,
    damping: float = RankOptions.damping,
    grain: float = WEIGHT_RESOLUTION,
) -> DataFrame:
    """Return the top ``k`` other articles per source as ``(source_id, article_id, rank_estimate, position)``."""
    size = graph.edges + _LINKS_PER_ARTICLE * graph.nodes
    message_schema = from_arrow_schema(_MESSAGE_SCHEMA)
    shards = Shards(graph.spark, shard_count(graph.spark, size))
    pages = graph.table.where("outdeg > 0").select(
        "article_id", "targets", shards.of("article_id").alias("shard")
    )
    num_batches = math.ceil(
        _VISITS_PER_SOURCE * graph.nodes / shards.count / _VISITS_PER_BATCH
    )
    batch_bounds = pages.approxQuantile(
        "article_id",
        [batch / num_batches for batch in range(num_batches)] or [0.0],
        0.001,
    )
    with iterating(graph.spark, size, shards.count) as loop:
        pages = loop.pin(checkpoint(pack_rows(pages)), "shard")
        initial_visits = pages.groupBy("shard").applyInArrow(
            lambda held: _start_walks(shards.keys, batch_bounds, held), message_schema
        )
        visits_by_step = [loop.pin(checkpoint(initial_visits), "shard")]
        for step in range(math.ceil(math.log(_UNVISITED_SHARE, damping)) - 1):
            cogrouped = (
                visits_by_step[-1]
                .groupBy("shard")
                .cogroup(pages.toDF("home", "parcel").groupBy("home"))
            )
            next_visits = cogrouped.applyInArrow(
                partial(_advance_walks, shards.keys, damping, grain, step),
                message_schema,
            )
            visits_by_step.append(run_to_end(loop.pin(next_visits, "shard")))
        grouped_visits = union_all(visits_by_step).groupBy("shard", "batch")
        local_top_k = grouped_visits.applyInArrow(
            lambda arrived: _select_local_top_k(shards.keys, k, arrived), message_schema
        )
        by_source = local_top_k.repartition(shards.count, "shard").groupBy(
            "shard", "batch"
        )
        return materialize(
            by_source.applyInArrow(
                lambda arrived: _merge_rank_estimates(k, arrived), _RESULT_SCHEMA
            )
        )


def _start_walks(
    shards: list[int], batch_bounds: list[float], pages: pa.Table
) -> pa.Table:
    ids = np.sort(deserialize_tables(pages["parcel"])["article_id"].to_numpy())
    batches = np.searchsorted(batch_bounds, ids, "right")
    messages = []
    for batch in np.unique(batches):
        sources = ids[batches == batch]
        messages += _serialize_visits(
            shards, batch, (sources, sources, np.ones(len(sources))), sources
        )
    return pa.Table.from_pylist(messages, _MESSAGE_SCHEMA)


def _advance_walks(
    shards: list[int],
    damping: float,
    grain: float,
    step: int,
    arrived: pa.Table,
    held: pa.Table,
) -> pa.Table:
    """Propagate visit weights one hop. With a sampling stride of 1, every target receives its exact contribution."""
    if not (len(arrived) and len(held)):
        return _MESSAGE_SCHEMA.empty_table()
    pages = deserialize_tables(held["parcel"]).sort_by("article_id")
    messages = []
    ids = pages["article_id"].to_numpy()
    targets = pc.list_flatten(pages["targets"]).to_numpy()
    outdegs = pc.list_value_length(pages["targets"]).to_numpy()
    target_offsets = outdegs.cumsum() - outdegs
    for batch in arrived["batch"].unique():
        sources, articles, weights = _deserialize_visits(
            arrived.filter(pc.equal(arrived["batch"], batch))
        )
        rows = ids[:-1].searchsorted(articles)
        outdeg = outdegs[rows]
        damped_weights = damping * weights
        stride = np.maximum(grain * outdeg / damped_weights, 1.0)
        # Derive the offset in [0, 1) from a hash so that task retries are deterministic.
        random_offset = xxhash64(sources, articles, f"step {step}") % 2**30 / 2**30
        sample_counts = np.ceil(outdeg / stride - random_offset).astype(np.int64) * (
            ids[rows] == articles
        )
        visit_idx = np.repeat(np.arange(len(rows)), sample_counts)
        positions = (
            concat_ranges(np.zeros_like(sample_counts), sample_counts)
            + random_offset[visit_idx]
        ) * stride[visit_idx]
        sampled_targets = targets[
            target_offsets[rows][visit_idx]
            + np.minimum(positions.astype(np.int64), outdeg[visit_idx] - 1)
        ]
        contribs = np.where(stride > 1, grain, damped_weights / outdeg)
        messages += _serialize_visits(
            shards,
            batch.as_py(),
            (sources[visit_idx], sampled_targets, contribs[visit_idx]),
            sampled_targets,
        )
    return pa.Table.from_pylist(messages, _MESSAGE_SCHEMA)


def _select_local_top_k(shards: list[int], k: int, arrived: pa.Table) -> pa.Table:
    """Keep the shard's top ``k`` other articles per source. Remaining weight goes to the source to preserve the total."""
    sources, articles, weights = visits = _deserialize_visits(arrived)
    top_idx = _top_k_indices(visits, k)
    remapped_articles = sources.copy()
    remapped_articles[top_idx] = articles[top_idx]
    pruned = _aggregate_visits((sources, remapped_articles, weights))
    return pa.Table.from_pylist(
        list(_serialize_visits(shards, arrived["batch"][0].as_py(), pruned, pruned[0])),
        _MESSAGE_SCHEMA,
    )


def _merge_rank_estimates(k: int, arrived: pa.Table) -> pa.Table:
    sources, articles, weights = _deserialize_visits(arrived)
    starts = run_starts(sources)
    estimates = weights / np.repeat(
        np.add.reduceat(weights, starts), np.diff(starts, append=len(sources))
    )
    top_idx = _top_k_indices((sources, articles, estimates), k)
    columns = [
        sources[top_idx],
        articles[top_idx],
        estimates[top_idx],
        positions_within_runs(sources[top_idx]).astype(np.int32) + 1,
    ]
    return pa.table(columns, ["source_id", "article_id", "rank_estimate", "position"])


def _top_k_indices(aggregated_visits: Visits, k: int) -> np.ndarray:
    """Return the indices of each source's top ``k`` other articles by descending weight, breaking ties by id."""
    sources, articles, weights = aggregated_visits
    order = np.lexsort((-weights, sources))
    order = order[(sources != articles)[order]]
    return order[positions_within_runs(sources[order]) < k]


def _aggregate_visits(visits: Visits) -> Visits:
    order = np.lexsort(visits[1::-1])
    sources, articles, weights = (column[order] for column in visits)
    starts = run_starts(sources, articles)
    return sources[starts], articles[starts], np.add.reduceat(weights, starts)


def _serialize_visits(
    shards: list[int], batch: int, visits: Visits, keys: np.ndarray
) -> Iterator[dict]:
    """Hash-partition visits by ``keys`` into compressed messages. Source ids should be sorted and are delta-encoded."""
    shard_idx = xxhash64(keys) % len(shards)
    order = np.argsort(shard_idx.astype(np.min_scalar_type(len(shards))), kind="stable")
    for part in np.split(order, run_starts(shard_idx[order]))[1:]:
        sources, articles, weights = (column[part] for column in visits)
        columns = map(
            compress_numbers, (np.diff(sources, prepend=0), articles, weights)
        )
        yield dict(
            zip(_MESSAGE_SCHEMA.names, (shards[shard_idx[part[0]]], batch, *columns))
        )


def _deserialize_visits(messages: pa.Table) -> Visits:
    source_deltas, articles, weights = (
        [decompress_numbers(value, dtype) for value in messages[name].to_pylist()]
        for name, dtype in _VISIT_DTYPES.items()
    )
    return _aggregate_visits(
        tuple(
            map(
                np.concatenate,
                ([part.cumsum() for part in source_deltas], articles, weights),
            )
        )
    )
