"""HITS hub and authority scores, and shortest paths to the most linked article."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, count_if, desc, lit, struct

from rankmill.operators.graph.links import LinkGraph, with_in_degrees
from rankmill.operators.graph.routes import (
    RoutingTable,
    backwards,
    join_on_pointer,
    forwards,
)
from rankmill.operators.grouping import union_all
from rankmill.operators.skew import join_skewed
from rankmill.runtime.iteration import Loop, hint_shuffle_hash, iterating
from rankmill.runtime.scratch import materialize, materialize_with_metrics

# Each pass multiplies scores by at most the link count, so this many unnormalized passes cannot overflow a double.
_PASSES_PER_SCALING = 5

# Depth limit for the breadth-first search. Few articles are further away, and most of those are on chains.
_MAX_BFS_LEVELS = 6


def hubs_and_authorities(graph: LinkGraph, passes: int = 20) -> DataFrame:
    """Return HITS scores ``(article_id, hub, authority)``, with each score column normalized to sum to 1."""
    score_sum = F.sum("score").alias("score")
    with iterating(graph.spark, graph.edges) as loop:
        to_targets, to_sources = (
            RoutingTable(loop, orient(graph.links()), graph.nodes)
            for orient in (forwards, backwards)
        )

        def propagate(scores: DataFrame, routes: RoutingTable) -> DataFrame:
            return routes.send(scores).groupBy("article_id").agg(score_sum)

        def normalize(scores: DataFrame) -> DataFrame:
            scores, metrics = loop.advance(scores, [score_sum])
            return scores.withColumn("score", col("score") / (metrics["score"] or 1.0))

        hubs = graph.table.selectExpr("article_id", "1D AS score")
        for iteration in range(1, passes):
            hubs = propagate(propagate(hubs, to_targets), to_sources)
            if iteration % _PASSES_PER_SCALING == 0:
                hubs = normalize(hubs)
        authorities = normalize(propagate(hubs, to_targets))
        hubs = normalize(propagate(authorities, to_sources))
    scored = graph.with_columns(hubs.toDF("article_id", "hub"))
    scored = scored.with_columns(authorities.toDF("article_id", "authority"))
    return scored.table.select("article_id", "hub", "authority").fillna(
        0, ["hub", "authority"]
    )


def clicks_to_hub(graph: LinkGraph) -> DataFrame:
    """Return shortest paths to the article with the highest in-degree, adding its id as ``hub_id``."""
    hub = (
        with_in_degrees(graph)
        .orderBy(desc("indeg"), "article_id")
        .select("article_id")
        .first()
    )
    hub_id = hub.article_id if hub else 0
    paths = find_shortest_paths_to(graph, hub_id)
    return paths.select(
        "article_id", lit(hub_id).cast("bigint").alias("hub_id"), "clicks", "next_id"
    )


def find_shortest_paths_to(graph: LinkGraph, destination_id: int) -> DataFrame:
    """Return ``(article_id, clicks, next_id)``: each article's distance and next hop to the destination.

    Ties for the next hop go to the lowest id. A breadth-first search over reversed links resolves nearby articles,
    and only the rest go through distance relaxation. Both values are null if there is no path.
    """
    pages = graph.table.select("article_id", "targets")
    is_destination = col("article_id") == destination_id
    path_dfs = [
        pages.filter(is_destination).selectExpr(
            "article_id", "0 AS clicks", "bigint(NULL) AS next_id"
        )
    ]
    with iterating(graph.spark, graph.edges) as loop:
        levels = _search_breadth_first(
            loop, pages.filter(~is_destination), path_dfs[0], graph.nodes
        )
        bfs_paths, metrics = materialize_with_metrics(levels, depth=F.max("clicks"))
    path_dfs.append(bfs_paths)
    if metrics["depth"] == _MAX_BFS_LEVELS:
        unvisited = pages.filter("size(targets) > 0").join(
            union_all(path_dfs), "article_id", "left_anti"
        )
        path_dfs.append(
            _relax_distances(
                unvisited,
                bfs_paths.filter(col("clicks") == _MAX_BFS_LEVELS).drop("next_id"),
            )
        )
    return pages.select("article_id").join(union_all(path_dfs), "article_id", "left")


def _relax_distances(unvisited: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return shortest paths for the ``unvisited`` pages that can reach the frontier in any number of hops.

    Each page's distance is relaxed against those of its targets until convergence. Pages on a chain also use pointer
    jumping: ``ahead`` points ``span`` hops away, and the span doubles until the chain branches or ends, which takes
    O(log n) steps.
    """
    pages = union_all([unvisited, frontier])
    pages, counts = materialize_with_metrics(
        pages, pages=count("*"), links=F.sum(array_size("targets"))
    )
    links = pages.selectExpr("article_id AS source_id", "explode(targets) AS target_id")
    state = pages.selectExpr(
        "article_id",
        "clicks",
        "if(array_size(targets) = 1, targets[0], article_id) AS ahead",
        "if(array_size(targets) = 1, 1D, 0D) AS span",
        "clicks >= 0 AS is_new",
    )
    with iterating(pages.sparkSession, counts["links"] or 0) as loop:
        to_sources, changed = (
            RoutingTable(loop, backwards(links), counts["pages"]),
            True,
        )
        while changed:
            messages = (
                to_sources.send(state.filter("is_new"))
                .groupBy("article_id")
                .agg(F.min("clicks").alias("offer"))
            )
            lookup = state.selectExpr(
                "article_id AS ahead", "struct(clicks, ahead, span) AS beyond"
            )
            next_state = join_on_pointer(
                loop,
                state.join(hint_shuffle_hash(messages), "article_id", "left"),
                lookup,
                "ahead",
                counts["pages"],
            )
            min_distance = (
                "least(clicks, offer + 1, try_cast(span + beyond.clicks AS INT))"
            )
            next_state = next_state.selectExpr(
                "article_id",
                f"{min_distance} AS clicks",
                "beyond.ahead AS ahead",
                "span + beyond.span AS span",
                f"{min_distance} IS DISTINCT FROM clicks AS is_new",
            )
            state, metrics = loop.advance(
                next_state, [count_if("is_new").alias("changed")]
            )
            changed = metrics["changed"]
    distances = materialize(
        state.filter("clicks IS NOT NULL").selectExpr(
            "article_id AS target_id", "clicks"
        )
    )
    next_hop = F.min(struct("clicks", "target_id"))
    return (
        join_skewed(links, distances, "target_id")
        .groupBy(col("source_id").alias("article_id"))
        .agg((next_hop.clicks + 1).alias("clicks"), next_hop.target_id.alias("next_id"))
    )


def _search_breadth_first(
    loop: Loop, pages: DataFrame, frontier: DataFrame, article_count: int
) -> DataFrame:
    """Return shortest paths for the ``pages`` that can reach the frontier within ``_MAX_BFS_LEVELS`` hops."""
    links = pages.selectExpr("article_id AS source_id", "explode(targets) AS target_id")
    to_sources = RoutingTable(loop, backwards(links), article_count)
    path_aggs = [
        (F.min("clicks") + 1).alias("clicks"),
        F.min("sender_id").alias("next_id"),
    ]
    unvisited, levels = pages.select("article_id"), []
    for _ in range(_MAX_BFS_LEVELS):
        messages = to_sources.send(frontier).groupBy("article_id").agg(*path_aggs)
        state, metrics = loop.advance(
            unvisited.join(hint_shuffle_hash(messages), "article_id", "left"),
            [count("clicks").alias("reached")],
        )
        frontier = state.filter("clicks IS NOT NULL")
        unvisited = state.filter("clicks IS NULL").drop("clicks", "next_id")
        levels.append(frontier)
        if not metrics["reached"]:
            break
    return union_all(levels)
