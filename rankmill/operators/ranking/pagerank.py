"""PageRank: the stationary distribution of a random surfer over the articles.

In each iteration an article distributes ``damping`` times its rank equally among its targets. The remaining mass,
including the entire rank of dangling articles, is distributed uniformly over the teleport set.

An iteration is one Spark job with one shuffle. Articles are partitioned into shards once, and their links stay there.
Each shard pre-aggregates contributions by target, so an article linked from a third of the corpus receives one value
per shard. Likewise, a list page sends one value per shard for all targets that only such pages link to.
Target ids never change, so they are sent only once. The update is linear, so after the first iteration only rank
deltas are shuffled, and these compress better as the ranks converge.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    lit,
    struct,
    transform,
    udf,
)

from rankmill.functions.arrays import double_array_literal
from rankmill.operators.graph.links import LinkGraph
from rankmill.operators.grouping import union_all
from rankmill.operators.ranking.steps import (
    LAYOUT_SCHEMA,
    STATE_SCHEMA,
    Step,
    find_places,
    lay_out,
)
from rankmill.operators.shards import Shards, shard_count
from rankmill.runtime.iteration import hint_shuffle_hash, iterating
from rankmill.runtime.scratch import checkpoint, materialize
from rankmill.sources.tables import SCHEMAS, empty_table

# Approximate limit on the values in a shard: one per link, plus a few per article and walk.
_VALUES_PER_SHARD = 8_000_000
_VALUES_PER_RANK = 3

# Contributions are quantized to this fraction of the minimum possible rank, preserving about 12 significant digits.
RANK_PRECISION = 2.0**-43

# Upper bound on the quantization step as a fraction of the total rank, however small the graph is.
_MAX_QUANTIZATION_STEP = 2.0**-60

_TOTAL_COLUMNS = ("deltas", "dangling")


@dataclass(frozen=True)
class RankOptions:
    """Damping factor and stopping criteria: an L1 delta of at most ``epsilon``, or the iteration limit."""

    damping: float = 0.85
    epsilon: float = 1e-8
    max_iterations: int = 100
    min_iterations: int = 1
    checkpoint_every: int = 10

    def __post_init__(self):
        if not (0 <= self.damping <= 1 and self.epsilon >= 0):
            raise ValueError(
                f"damping must be from 0 to 1 and epsilon at least 0: {self}"
            )
        if min(self.max_iterations, self.min_iterations, self.checkpoint_every) < 1:
            raise ValueError(f"numbers of steps must be at least 1: {self}")

    def stops_at(self, deltas: Sequence[float]) -> bool:
        """Return whether the given per-iteration deltas meet the stopping criteria."""
        converged = len(deltas) >= self.min_iterations and deltas[-1] <= self.epsilon
        return converged or len(deltas) >= self.max_iterations

    def within_total_error(self, error: float) -> "RankOptions":
        """Return options that stop once the L1 distance to the converged ranks is guaranteed to be within ``error``.

        Each delta is at most ``damping`` times the previous one, so a geometric series bounds the remaining error.
        """
        return replace(self, epsilon=error * (1 - self.damping) / self.damping)


@dataclass(frozen=True)
class Ranking:
    """Ranks ``(article_id, page_rank)`` and the L1 delta of each iteration that produced them."""

    ranks: DataFrame
    deltas: list[float] = field(default_factory=list)

    def trace(self) -> DataFrame:
        """Return the convergence history as ``(iteration, delta)`` rows."""
        deltas_df = self.ranks.sparkSession.tvf.posexplode(
            double_array_literal(self.deltas)
        )
        return deltas_df.selectExpr("pos + 1 AS iteration", "col AS delta")


@dataclass(frozen=True)
class Walk:
    """Configuration of one PageRank computation, in terms of columns of the graph table.

    ``landing`` flags the teleport set, which defaults to all articles. ``outdeg`` counts the targets included in the
    walk. Rows where both are null are excluded, so an article may have different rows for different walks.
    ``start`` holds the initial weights, which default to uniform over the teleport set, and ``deltas`` holds the
    deltas of any earlier iterations that produced them.
    """

    options: RankOptions = RankOptions()
    landing: str | None = None
    outdeg: str = "outdeg"
    start: str | None = None
    deltas: Sequence[float] = ()
    precision: float = RANK_PRECISION

    def follows_from(self, other: "Walk") -> bool:
        """Return whether this walk's deltas equal those of ``other`` scaled by ``damping_ratio ** iteration``.

        This holds for walks that start from the teleport distribution and differ only in their damping factor.
        """
        same_except_damping = (
            replace(self, options=replace(self.options, damping=other.options.damping))
            == other
        )
        return same_except_damping and self.start is None


def pagerank(
    graph: LinkGraph,
    options: RankOptions = RankOptions(),
    start: Ranking | None = None,
    on_checkpoint: Callable[[Ranking], None] | None = None,
) -> Ranking:
    """Run PageRank until it converges or reaches the iteration limit.

    ``start`` is a previous ranking to resume from. Missing articles start at 1/N, and ranks are normalized to sum to 1.
    """
    if start is None:
        return run_batched_pagerank(graph, [Walk(options)], on_checkpoint)[0]
    walk = Walk(options, start="start", deltas=start.deltas)
    return run_batched_pagerank(
        with_initial_ranks(graph, get_initial_ranks(graph, start.ranks)),
        [walk],
        on_checkpoint,
    )[0]


def get_initial_ranks(graph: LinkGraph, previous_ranks: DataFrame) -> DataFrame:
    """Return ``(article_id, start)`` with each article's previous rank, defaulting to 1/N."""
    known_ranks = previous_ranks.selectExpr("article_id", "page_rank AS start")
    return (
        graph.table.select("article_id")
        .join(known_ranks, "article_id", "left")
        .fillna(1 / max(graph.nodes, 1), ["start"])
    )


def with_initial_ranks(graph: LinkGraph, initial_ranks: DataFrame) -> LinkGraph:
    """Append the output of ``get_initial_ranks`` to the graph as separate rows, since a join would shuffle the links."""
    return replace(graph, table=union_all([graph.table.drop("start"), initial_ranks]))


def run_batched_pagerank(
    graph: LinkGraph,
    walks: Sequence[Walk],
    on_checkpoint: Callable[[Ranking], None] | None = None,
) -> list[Ranking]:
    """Run several walks in shared passes over the links. Each walk stops independently."""
    if not graph.nodes:
        return [
            Ranking(empty_table(graph.spark, SCHEMAS["stored_ranks"]), [])
            for _ in walks
        ]
    num_values = graph.edges + _VALUES_PER_RANK * len(walks) * graph.nodes
    shards = Shards(
        graph.spark, shard_count(graph.spark, num_values, _VALUES_PER_SHARD)
    )

    with iterating(graph.spark, num_values, shards.count) as loop:
        layout = checkpoint(_build_shard_layout(graph, walks, shards))
        runs = [
            _WalkState(walk, totals)
            for walk, totals in zip(walks, _collect_initial_totals(layout))
        ]
        routing = udf(find_places, "MAP<INT, BINARY>", useArrow=True)(
            "ids", "arrivals"
        ).alias("places")
        routing = (
            hint_shuffle_hash(_shuffle_messages(layout))
            .join(layout, "shard")
            .select("shard", routing)
        )
        links = loop.pin(
            layout.select("shard", "links").join(hint_shuffle_hash(routing), "shard"),
            "shard",
        )
        step = _build_step(0, True, runs)
        state = checkpoint(
            _state(layout, partial(step.begin, [run.whole for run in runs]), "start")
        )
        while active_runs := [run for run in runs if run.result is None]:
            if step.is_saved:
                saved_ranks = loop.keep(
                    state.selectExpr("shard", "ranks AS saved"), "shard"
                )
            inputs = (
                hint_shuffle_hash(_shuffle_messages(state))
                .join(links, "shard")
                .join(hint_shuffle_hash(saved_ranks), "shard")
            )
            previous_step, step = step, _build_step(
                step.number + 1,
                any(run.is_checkpoint_due() for run in active_runs),
                active_runs,
            )
            update_fn = partial(
                step.take, previous_step, [run.jump for run in active_runs]
            )
            sums = [
                F.sum(col(name)[row]).alias(f"{name}_{row}")
                for name in _TOTAL_COLUMNS
                for row in range(len(active_runs))
            ]
            state, totals = loop.advance(
                _state(inputs, update_fn, "places", "saved", "arrivals"),
                sums,
                step.is_saved,
            )
            for row, run in enumerate(active_runs):
                run.record(*(totals[f"{name}_{row}"] for name in _TOTAL_COLUMNS))
                if step.is_saved and on_checkpoint:
                    on_checkpoint(Ranking(run.ranks(state, layout), list(run.deltas)))
                if run.options.stops_at(run.deltas):
                    run.result = Ranking(
                        materialize(run.ranks(state, layout)), run.deltas
                    )
    return [run.result for run in runs]


class _WalkState:
    """Driver-side state of one walk. ``jump`` is what the next iteration adds to each article in the teleport set."""

    def __init__(self, walk: Walk, totals: Row):
        self.walk, self.options = walk, walk.options
        self.deltas = list(walk.deltas)
        self.result: Ranking | None = None
        self.number = totals.number
        self.whole = totals.whole or 1.0
        self._landings = max(totals.landings, 1)
        self.jump = (
            1 - self.options.damping * (1 - totals.dangling / self.whole)
        ) / self._landings
        # Ranks outside the teleport set have no common lower bound, so no fixed quantization step applies.
        min_rank = (
            (1 - self.options.damping) / self._landings
            if totals.landings == totals.members
            else 0.0
        )
        self.grain = min_rank and min(
            _MAX_QUANTIZATION_STEP,
            walk.precision * 2.0 ** math.floor(math.log2(min_rank)),
        )
        # With the default start, no rank drops below 1 - damping times its earlier value, so relative rounding is safe.
        use_relative_precision = (
            not self.grain
            and walk.precision
            and walk.start is None
            and self.options.damping < 1
        )
        self.bits = (
            math.ceil(-math.log2(walk.precision * (1 - self.options.damping)))
            if use_relative_precision
            else 0
        )

    def is_checkpoint_due(self) -> bool:
        """Return whether the next iteration should be checkpointed."""
        return (len(self.deltas) + 1) % self.options.checkpoint_every == 0

    def record(self, delta: float, dangling_delta: float) -> None:
        """Record an iteration's L1 delta and update the teleport term from the change in dangling mass."""
        self.deltas.append(delta)
        self.jump = self.options.damping * dangling_delta / self._landings

    def ranks(self, state: DataFrame, layout: DataFrame) -> DataFrame:
        """Return ``(article_id, page_rank)`` for the articles included in this walk."""
        walk_ranks = state.select("shard", col("ranks")[self.number].alias("ranks"))
        ranks_with_ids = (
            hint_shuffle_hash(walk_ranks).join(layout, "shard").select("ids", "ranks")
        )
        return ranks_with_ids.mapInArrow(_decode_rank_batches, SCHEMAS["stored_ranks"])


def _build_shard_layout(
    graph: LinkGraph, walks: Sequence[Walk], shards: Shards
) -> DataFrame:
    teleport_flags = [
        col(walk.landing) if walk.landing else lit(True) for walk in walks
    ]
    walk_columns = {
        "landing": teleport_flags,
        "start": [
            col(walk.start) if walk.start else flag
            for walk, flag in zip(walks, teleport_flags)
        ],
        "outdeg": [col(walk.outdeg) for walk in walks],
    }
    pages = graph.table.select(
        col("article_id").cast("bigint"),
        array_compact("targets").cast("array<bigint>").alias("targets"),
        *(
            array(*(value.cast("double") for value in values)).alias(name)
            for name, values in walk_columns.items()
        ),
    )
    partitioned = pages.withColumn("shard", shards.of("article_id")).repartition(
        shards.count, "shard"
    )
    with_target_shards = partitioned.withColumn(
        "homes", transform("targets", shards.of)
    )
    return with_target_shards.groupBy("shard").applyInArrow(lay_out, LAYOUT_SCHEMA)


def _collect_initial_totals(layout: DataFrame) -> list[Row]:
    """Sum the per-shard totals and return one row per walk, in walk order."""
    totals = layout.selectExpr("posexplode(totals) AS (number, total)").select(
        "number", "total.*"
    )
    return sorted(
        totals.groupBy("number")
        .agg(*(F.sum(name).alias(name) for name in totals.columns[1:]))
        .collect()
    )


def _build_step(
    iteration: int, is_checkpoint: bool, runs: Sequence[_WalkState]
) -> Step:
    walk_indices = [run.number for run in runs]
    dampings = [run.options.damping for run in runs]
    by_damping_desc = sorted(range(len(runs)), key=lambda row: -dampings[row])
    reference_rows = [
        next(
            (
                other
                for other in by_damping_desc
                if run.walk.follows_from(runs[other].walk)
            ),
            row,
        )
        for row, run in enumerate(runs)
    ]
    quantization_steps = [run.grain for run in runs]
    bits = [run.bits for run in runs]
    return Step(
        iteration,
        is_checkpoint,
        walk_indices,
        dampings,
        quantization_steps,
        reference_rows,
        bits,
    )


def _shuffle_messages(state: DataFrame) -> DataFrame:
    """Group messages and their senders by receiving shard, returning ``(shard, arrivals)``."""
    outgoing = state.selectExpr("shard AS sender", "inline(parcels)").withColumnRenamed(
        "receiver", "shard"
    )
    incoming = collect_list(struct("sender", "parcel")).alias("arrivals")
    return outgoing.repartition("shard").groupBy("shard").agg(incoming)


def _state(df: DataFrame, state_fn: Callable[..., tuple], *columns: str) -> DataFrame:
    state = udf(lambda *values: state_fn(*values), STATE_SCHEMA, useArrow=True)(
        "shard", "links", *columns
    )
    return df.select("shard", state.alias("state")).select("shard", "state.*")


def _decode_rank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.to_pylist():
            ids = np.frombuffer(shard["ids"], np.int64)
            ranks = np.frombuffer(shard["ranks"])
            yield pa.record_batch({"article_id": ids, "page_rank": ranks}).filter(
                ~np.isnan(ranks)
            )
