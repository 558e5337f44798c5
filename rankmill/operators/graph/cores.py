"""K-core decomposition of the link graph.

Each article's core estimate starts at its degree and is lowered to the h-index of its neighbours' estimates until
convergence (Montresor, De Pellegrini and Miorandi, "Distributed k-core decomposition", 2013).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    least,
    map_entries,
    map_from_entries,
    sort_array,
    struct,
    when,
)

from rankmill.operators.graph.components import label_components
from rankmill.operators.graph.links import (
    LinkGraph,
    count_neighbours,
    get_neighbour_pairs,
)
from rankmill.operators.graph.routes import RoutingTable, to_bidirectional
from rankmill.operators.skew import join_skewed
from rankmill.runtime.iteration import hint_shuffle_hash, iterating
from rankmill.runtime.scratch import materialize, materialize_with_metrics


def core_numbers(graph: LinkGraph) -> DataFrame:
    """Return ``(article_id, neighbours, core)``, treating the graph as undirected.

    All articles in a chain of degree-2 nodes share a core number, so each chain is first contracted to one node.
    Updates then cross a chain of any length in one iteration. A cycle of degree-2 nodes is removed by the
    contraction and assigned core number 2.
    """
    pairs = materialize(get_neighbour_pairs(graph).drop("is_mutual"))
    degrees = materialize(count_neighbours(pairs))
    chain_nodes = degrees.filter("neighbours = 2").select("article_id")
    chain_links = pairs
    for endpoint in pairs.columns:
        chain_links = join_skewed(
            chain_links, chain_nodes.toDF(endpoint), endpoint, "left_semi"
        )
    chain_links, metrics = materialize_with_metrics(chain_links, links=count("*"))
    chain_labels = label_components(chain_nodes, chain_links, metrics["links"])
    contracted = pairs
    for endpoint in pairs.columns:
        contracted = join_skewed(
            contracted, chain_labels.toDF(endpoint, "run"), endpoint, "left"
        )
        contracted = contracted.withColumn(endpoint, coalesce("run", endpoint)).drop(
            "run"
        )
    cores = _compute_core_numbers(
        graph, materialize(contracted.filter("source_id != target_id"))
    )
    members = degrees.join(chain_labels, "article_id", "left").withColumn(
        "label", coalesce("label", "article_id")
    )
    article_cores = join_skewed(
        members, cores.toDF("label", "core"), "label", "left"
    ).fillna(2, ["core"])
    return (
        graph.with_columns(article_cores)
        .table.select("article_id", "neighbours", "core")
        .fillna(0)
    )


def _compute_core_numbers(graph: LinkGraph, pairs: DataFrame) -> DataFrame:
    """Return materialized ``(article_id, core)`` rows for the endpoints of ``pairs``. A pair may occur twice.

    After the first iteration, an article only messages its neighbours when its estimate decreases. Each article
    keeps a histogram (``tally``) of its neighbours' lower estimates, so a hub's state grows with the number of
    distinct estimates rather than with its degree.
    """
    count_delta = F.sum("holders").alias("holders")
    histogram_delta = map_from_entries(
        collect_list(struct("estimate", "holders"))
    ).alias("news")
    has_updates = isnotnull("news")
    next_histogram = when(has_updates, _updated_histogram()).otherwise(col("tally"))
    next_core = {
        "earlier": col("core"),
        "core": when(has_updates, _neighbour_h_index()).otherwise(col("core")),
    }
    metric_exprs = [count_if(col("core") < col("earlier")).alias("lowered")]

    with iterating(graph.spark, 2 * graph.edges) as loop:
        to_neighbours = RoutingTable(loop, to_bidirectional(pairs), graph.nodes)
        state = count_neighbours(pairs).selectExpr(
            "*", "neighbours AS core", "map(0L, 0L) AS tally"
        )
        changes = state.selectExpr("article_id", "core AS estimate", "1 AS holders")
        while True:
            messages = (
                to_neighbours.send(changes)
                .groupBy("article_id", "estimate")
                .agg(count_delta)
            )
            state = state.join(
                hint_shuffle_hash(messages.groupBy("article_id").agg(histogram_delta)),
                "article_id",
                "left",
            )
            state = (
                state.withColumn("tally", next_histogram)
                .withColumns(next_core)
                .drop("news")
            )
            state, metrics = loop.advance(state, metric_exprs)
            if not metrics["lowered"]:
                break
            changes = state.filter("core < earlier").selectExpr(
                "article_id", "stack(2, core, 1, earlier, -1) AS (estimate, holders)"
            )
    return materialize(state.select("article_id", "core"))


def _updated_histogram() -> Column:
    """Apply the deltas in ``news`` to ``tally``, keeping only non-empty bins below the current core estimate."""
    return expr(
        """map_filter(map_zip_with(tally, news, (estimate, held, change) -> nvl(held, 0) + nvl(change, 0)),
                      (estimate, holders) -> estimate < core AND holders > 0)"""
    )


def _neighbour_h_index() -> Column:
    """Return the h-index: the largest k such that k neighbours have an estimate of at least k.

    Each histogram bin caps k at the greater of its estimate and the number of neighbours with a higher estimate.
    """

    def tighten_bound(acc: Column, entry: Column) -> Column:
        count_above = acc.above - entry.value
        return struct(
            count_above.alias("above"),
            least(acc.core, greatest(entry.key, count_above)).alias("core"),
        )

    initial = struct(col("neighbours").alias("above"), "core")
    return aggregate(sort_array(map_entries("tally")), initial, tighten_bound).core
