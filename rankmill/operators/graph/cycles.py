"""Strongly connected components and rank sink detection."""

from collections.abc import Iterator
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, max_by, when

from rankmill.operators.graph.components import (
    LINKS_PER_TASK,
    label_within_partitions,
    assign_group_ids,
    random_priority,
)
from rankmill.operators.graph.links import LinkGraph
from rankmill.operators.graph.routes import (
    RoutingTable,
    to_bidirectional,
    join_on_pointer,
)
from rankmill.operators.grouping import union_all
from rankmill.operators.shards import shard_count
from rankmill.operators.skew import join_skewed
from rankmill.runtime.iteration import Loop, hint_shuffle_hash, iterating
from rankmill.runtime.scratch import materialize, materialize_with_metrics
from rankmill.runtime.session import parallelism
from rankmill.sources.tables import empty_table

_COLOUR_COLUMNS = ["ancestor", "descendant"]

# Enable pointer jumping after this many steps, since colours that are still changing are on long paths.
_STEPS_WITHOUT_JUMPS = 8


def find_strong_components(
    graph: LinkGraph, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return ``(article_id, component_id, component_size)`` for the strongly connected components.

    Articles with the same colour as both ancestor and descendant form a component, which resolves the giant
    component. No cycle spans colour classes, so the remaining classes are independent subproblems: small ones are
    solved within a partition, and those with more than ``links_per_task`` links are recoloured.
    """
    # A label is an article id when ``colouring`` is 0, and otherwise a random priority from that colouring round.
    label_dfs = [
        empty_table(graph.spark, "article_id BIGINT, label BIGINT, colouring INT")
    ]
    links = graph.links()
    link_count = graph.edges
    colouring_round = 0
    while link_count:
        colouring_round += 1
        colours = _propagate_colours(links, link_count, graph.nodes, colouring_round)
        resolved = colours.filter("ancestor = descendant").selectExpr(
            "article_id", "ancestor AS label"
        )
        class_links = materialize(
            _filter_same_colour_links(links, colours.filter("ancestor != descendant"))
        )
        is_large = col("count") > links_per_task
        class_sizes, metrics = materialize_with_metrics(
            class_links.groupBy(*_COLOUR_COLUMNS).count(),
            large=F.sum(when(is_large, col("count"))),
            small=F.sum(when(~is_large, col("count"))),
        )
        class_links = join_skewed(class_links, class_sizes, _COLOUR_COLUMNS)
        num_partitions = max(
            parallelism(graph.spark), (metrics["small"] or 0) // links_per_task + 1
        )
        small_classes = class_links.filter(~is_large).repartition(
            num_partitions, *_COLOUR_COLUMNS
        )
        label_dfs.append(resolved.withColumn("colouring", lit(colouring_round)))
        label_dfs.append(
            label_within_partitions(small_classes, _find_strong_component_roots, seed=0)
        )
        links = class_links.filter(is_large).select("source_id", "target_id")
        link_count = metrics["large"]
    members = graph.with_columns(union_all(label_dfs)).table.selectExpr(
        "article_id",
        "coalesce(label, article_id) AS label",
        "coalesce(colouring, 0) AS colouring",
    )
    return assign_group_ids(materialize(members), ["colouring", "label"], "component")


def rank_sinks(graph: LinkGraph, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """Return the strong components, with ``is_sink`` marking multi-article components that have no outgoing links."""
    members = materialize(find_strong_components(graph, links_per_task))
    links = members.filter("component_size > 1").join(graph.table, "article_id")
    links = links.selectExpr("component_id", "explode(targets) AS article_id")
    outgoing_links = join_skewed(
        links, members.select("article_id", "component_id"), links.columns, "left_anti"
    )
    non_sinks = materialize(
        outgoing_links.selectExpr("component_id", "true AS leaks").distinct()
    )
    return join_skewed(members, non_sinks, "component_id", "left").selectExpr(
        *members.columns, "component_size > 1 AND leaks IS NULL AS is_sink"
    )


def _propagate_colours(
    links: DataFrame, link_count: int, article_count: int, seed: int
) -> DataFrame:
    """Return each linked article's minimum random priority among its ancestors and among its descendants."""
    is_forward = col("is_forward")
    priority = random_priority("article_id", seed)
    message_columns = [
        when(is_forward, col("ancestor")).alias("from_source"),
        when(~is_forward, col("descendant")).alias("from_target"),
        *(
            lit(None).cast("bigint").alias(f"far_{pointer}")
            for pointer in ("upstream", "downstream")
        ),
    ]

    def init_pointer(direction: Column) -> Column:
        return when(
            count_if(direction) == 1, max_by("receiver_id", direction)
        ).otherwise(col("article_id"))

    # Most steps update few colours and are dominated by task overhead, so keep the task count low.
    with iterating(
        links.sparkSession,
        2 * link_count,
        shard_count(links.sparkSession, 2 * link_count),
    ) as loop:
        to_neighbours = RoutingTable(loop, to_bidirectional(links), article_count)
        pointers = init_pointer(~is_forward).alias("upstream"), init_pointer(
            is_forward
        ).alias("downstream")
        state = to_bidirectional(links).groupBy("article_id").agg(*pointers)
        state = state.withColumns(
            {"ancestor": priority, "descendant": priority, "is_new": lit(True)}
        )
        for step in count():
            messages = to_neighbours.send(state.filter("is_new")).select(
                "article_id", *message_columns
            )
            if step >= _STEPS_WITHOUT_JUMPS:
                messages = union_all(
                    [messages, *_jump_pointers(loop, state, article_count)]
                )
            updates = messages.groupBy("article_id").agg(
                *(F.min(name).alias(name) for name in messages.columns[1:])
            )
            state = state.join(
                hint_shuffle_hash(updates), "article_id", "left"
            ).selectExpr(
                "article_id",
                "coalesce(far_upstream, upstream) AS upstream",
                "coalesce(far_downstream, downstream) AS downstream",
                "least(ancestor, from_source) AS ancestor",
                "least(descendant, from_target) AS descendant",
                "from_source < ancestor OR from_target < descendant AS is_new",
            )
            state, metrics = loop.advance(state, [count_if("is_new").alias("changed")])
            if not metrics["changed"]:
                return materialize(state.select("article_id", *_COLOUR_COLUMNS))


def _jump_pointers(
    loop: Loop, state: DataFrame, article_count: int
) -> Iterator[DataFrame]:
    """Yield pointer-jumping messages that give each article the colour and pointer of the articles it points to.

    Pointers follow a chain until it branches or ends. This contracts a chain in O(log n) steps, after which a
    colour crosses it in a single step. Articles that point to themselves are skipped.
    """
    directions = [
        ("upstream", "ancestor", "from_source"),
        ("downstream", "descendant", "from_target"),
    ]
    for pointer, colour, message in directions:
        lookup = state.selectExpr(
            f"article_id AS {pointer}",
            f"{colour} AS {message}",
            f"{pointer} AS far_{pointer}",
        )
        chain_nodes = state.filter(col(pointer) != col("article_id")).select(
            "article_id", pointer
        )
        yield join_on_pointer(loop, chain_nodes, lookup, pointer, article_count).drop(
            pointer
        )


def _filter_same_colour_links(links: DataFrame, colours: DataFrame) -> DataFrame:
    coloured_links = links.join(
        colours.withColumnRenamed("article_id", "source_id"), "source_id"
    )
    targets = colours.withColumnRenamed("article_id", "target_id")
    return join_skewed(coloured_links, targets, targets.columns, "left_semi")


def _find_strong_component_roots(
    sources: np.ndarray, targets: np.ndarray, size: int
) -> np.ndarray:
    """Return the minimum node index in each node's strong component, running the colouring algorithm in memory."""
    roots = np.arange(size)
    while len(sources):
        ancestor = _find_min_ancestors(sources, targets, size)
        descendant = _find_min_ancestors(targets, sources, size)
        is_resolved = ancestor == descendant
        roots = np.where(is_resolved, np.minimum(roots, ancestor), roots)
        is_same_class = (ancestor[sources] == ancestor[targets]) & (
            descendant[sources] == descendant[targets]
        )
        is_active = is_same_class & ~is_resolved[sources]
        sources = sources[is_active]
        targets = targets[is_active]
    return roots


def _find_min_ancestors(
    sources: np.ndarray, targets: np.ndarray, size: int
) -> np.ndarray:
    min_ancestors = np.arange(size)
    while (needs_update := min_ancestors[sources] < min_ancestors[targets]).any():
        np.minimum.at(
            min_ancestors, targets[needs_update], min_ancestors[sources[needs_update]]
        )
        min_ancestors = min_ancestors[min_ancestors]
    return min_ancestors
