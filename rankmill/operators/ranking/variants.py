"""PageRank variants: warm start, damping sweep, TrustRank and approximate ranking."""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rankmill.operators.graph.links import LinkGraph
from rankmill.operators.grouping import union_all
from rankmill.operators.ranking.pagerank import (
    RankOptions,
    Walk,
    pagerank,
    run_batched_pagerank,
    get_initial_ranks,
    with_initial_ranks,
)
from rankmill.runtime.scratch import materialize, materialize_with_metrics


def refresh_ranks(
    graph: LinkGraph, previous_ranks: DataFrame, options: RankOptions = RankOptions()
) -> DataFrame:
    """Warm-start PageRank from previous ranks, returning ``(article_id, start_rank, page_rank, iterations)``."""
    initial_ranks, metrics = materialize_with_metrics(
        get_initial_ranks(graph, previous_ranks), total=F.sum("start")
    )
    (ranking,) = run_batched_pagerank(
        with_initial_ranks(graph, initial_ranks), [Walk(options, start="start")]
    )
    normalized = initial_ranks.select(
        "article_id", (col("start") / (metrics["total"] or 1.0)).alias("start_rank")
    )
    return normalized.join(ranking.ranks, "article_id").withColumn(
        "iterations", lit(len(ranking.deltas))
    )


def run_damping_sweep(
    graph: LinkGraph, dampings: Sequence[float], options: RankOptions = RankOptions()
) -> DataFrame:
    """Run PageRank for each damping factor, returning ``(article_id, page_rank, damping, iterations)``.

    The walks share each pass over the links and stop independently.
    """
    rankings = run_batched_pagerank(
        graph, [Walk(replace(options, damping=damping)) for damping in dampings]
    )
    return union_all(
        ranking.ranks.withColumns(
            {"damping": lit(float(damping)), "iterations": lit(len(ranking.deltas))}
        )
        for damping, ranking in zip(dampings, rankings)
    )


def compute_trust_rank(
    graph: LinkGraph, trusted: DataFrame, options: RankOptions = RankOptions()
) -> DataFrame:
    """Compute each article's PageRank and its TrustRank (``trust``), which teleports only to the ``trusted`` ids."""
    trust_flags = trusted.selectExpr("article_id", "true AS is_trusted")
    table = materialize(
        graph.with_columns(trust_flags).table.fillna(False, ["is_trusted"])
    )
    trust, baseline = run_batched_pagerank(
        replace(graph, table=table),
        [Walk(options, landing="is_trusted"), Walk(options)],
    )
    return (
        table.select("article_id", "is_trusted")
        .join(trust.ranks.withColumnRenamed("page_rank", "trust"), "article_id")
        .join(baseline.ranks, "article_id")
        .selectExpr("*", "try_divide(trust, page_rank) AS trust_ratio")
    )


def estimate_ranks(
    graph: LinkGraph, total_error: float = 0.02, loop_error: float = 0.04
) -> DataFrame:
    """Return ``(article_id, rank_estimate)`` using only as many iterations as the error tolerances require.

    ``total_error`` bounds the L1 error. A link farm or closed loop is too small to show in that total, and its relative
    error shrinks only by the damping factor per iteration, so ``loop_error`` sets a minimum number of iterations.
    """
    options = RankOptions().within_total_error(total_error)
    options = replace(
        options, min_iterations=math.ceil(math.log(loop_error, options.damping))
    )
    return pagerank(graph, options).ranks.withColumnRenamed(
        "page_rank", "rank_estimate"
    )
