"""Structural statistics for the link graph."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_list,
    count,
    count_if,
    desc,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
)

from rankmill.operators.graph.links import (
    LinkGraph,
    count_neighbours,
    get_neighbour_pairs,
    with_in_degrees,
)
from rankmill.operators.skew import join_skewed, repartition_if_small
from rankmill.runtime.scratch import materialize


def graph_stats(graph: LinkGraph) -> DataFrame:
    """Return one row with the graph's size, its dangling, orphan and isolated node counts, and its maximum degrees."""
    return with_in_degrees(graph).selectExpr(
        "count(*) AS nodes",
        "coalesce(sum(outdeg), 0) AS edges",
        "count_if(outdeg = 0) AS dangling",
        "count_if(indeg = 0) AS orphans",
        "count_if(outdeg = 0 AND indeg = 0) AS isolated",
        "coalesce(max(outdeg), 0) AS max_outdeg",
        "coalesce(max(indeg), 0) AS max_indeg",
    )


def build_link_profile(graph: LinkGraph) -> DataFrame:
    """Return each article's title, in-degree, out-degree, mutual link count and kind, such as orphan or dead end."""
    in_link_counts = (
        get_neighbour_pairs(graph)
        .selectExpr(
            "explode(if(is_mutual, array(source_id, target_id), array(target_id))) AS article_id",
            "is_mutual",
        )
        .groupBy("article_id")
        .agg(count("*").alias("indeg"), count_if("is_mutual").alias("mutual"))
    )
    article_stats = graph.with_columns(in_link_counts).table.fillna(
        0, ["indeg", "mutual"]
    )
    return article_stats.selectExpr(
        "article_id",
        "title",
        "indeg",
        "outdeg",
        "mutual",
        """CASE WHEN indeg = 0 AND outdeg = 0 THEN 'isolated'
                WHEN indeg = 0 THEN 'orphan'
                WHEN outdeg = 0 THEN 'dead_end'
                ELSE 'linked' END AS kind""",
    )


def compute_degree_distribution(graph: LinkGraph, ranks: DataFrame) -> DataFrame:
    """Return the article count, reverse cumulative count and mean rank for each in-degree and out-degree."""
    # The window input has one row per distinct degree, and a graph with E links has at most about sqrt(2E) of those.
    cumulative_count = F.sum("articles").over(
        Window.partitionBy("direction").orderBy(desc("degree"))
    )
    return (
        with_in_degrees(graph)
        .join(ranks, "article_id", "left")
        .selectExpr(
            "stack(2, 'in', indeg, 'out', outdeg) AS (direction, degree)",
            "coalesce(page_rank, 0) AS rank",
        )
        .groupBy("direction", "degree")
        .agg(count("*").alias("articles"), avg("rank").alias("mean_rank"))
        .select(
            "direction",
            "degree",
            "articles",
            cumulative_count.alias("at_least"),
            "mean_rank",
        )
    )


def count_triangles(graph: LinkGraph) -> DataFrame:
    """Return each article's degree, triangle count and clustering coefficient, treating the graph as undirected.

    Each edge is oriented towards its higher-degree endpoint. Hubs then have almost no outgoing edges, no adjacency
    list is longer than sqrt(2E), and each triangle is found exactly once by intersecting two lists.
    """
    pairs = materialize(get_neighbour_pairs(graph).drop("is_mutual"))
    degrees = materialize(count_neighbours(pairs))
    pairs = join_skewed(pairs, degrees.toDF("target_id", "target_degree"), "target_id")
    adjacency = materialize(
        pairs.join(degrees.toDF("source_id", "source_degree"), "source_id")
        .selectExpr(
            "*",
            "array(source_degree, source_id) < array(target_degree, target_id) AS is_upward",
        )
        .selectExpr(
            "if(is_upward, source_id, target_id) AS low_id",
            "if(is_upward, target_id, source_id) AS high_id",
        )
        .groupBy("low_id")
        .agg(collect_list("high_id").alias("higher"))
    )
    edges = repartition_if_small(adjacency, "low_id").selectExpr(
        "low_id", "higher", "explode(higher) AS middle_id"
    )
    triangle_counts = (
        join_skewed(edges, adjacency.toDF("middle_id", "highest"), "middle_id")
        .selectExpr(
            "low_id",
            "middle_id",
            "explode(array_intersect(higher, highest)) AS high_id",
        )
        .selectExpr("explode(array(low_id, middle_id, high_id)) AS article_id")
        .groupBy("article_id")
        .agg(count("*").alias("triangles"))
    )
    article_stats = (
        graph.with_columns(degrees)
        .with_columns(triangle_counts)
        .table.fillna(0, ["neighbours", "triangles"])
    )
    return article_stats.selectExpr(
        "article_id",
        "neighbours",
        "triangles",
        "if(neighbours < 2, 0D, triangles / (double(neighbours) * (neighbours - 1) / 2)) AS clustering",
    )


def estimate_link_support(graph: LinkGraph, sketch_bits: int = 10) -> DataFrame:
    """Count the other articles that reach each article in one hop (exact) and within two and three hops (estimated).

    Each article propagates a HyperLogLog sketch of itself and the articles that reach it, so the work per link is
    constant regardless of cardinality. The standard error is about ``1.04 / sqrt(2^sketch_bits)``.
    """
    pages = repartition_if_small(
        graph.table.select("article_id", "targets"), "article_id"
    )
    receivers_expr = "explode(array_append(targets, article_id)) AS article_id"

    def propagate_sketches(
        sketches: DataFrame, input_col: str, output_col: str
    ) -> DataFrame:
        messages = pages.join(sketches, "article_id").selectExpr(
            input_col, receivers_expr
        )
        return messages.groupBy("article_id").agg(
            hll_union_agg(input_col).alias(output_col)
        )

    one_hop = materialize(
        pages.selectExpr("article_id AS source_id", receivers_expr)
        .groupBy("article_id")
        .agg(
            hll_sketch_agg("source_id", sketch_bits).alias("within_1"),
            (count("*") - 1).alias("indeg"),
        )
    )
    two_hop = materialize(propagate_sketches(one_hop, "within_1", "within_2"))
    support = one_hop.join(two_hop, "article_id").join(
        propagate_sketches(two_hop, "within_2", "within_3"), "article_id"
    )
    for previous_col, current_col in (("indeg", "within_2"), ("within_2", "within_3")):
        estimate = least(
            greatest(hll_sketch_estimate(current_col) - 1, previous_col),
            lit(graph.nodes - 1),
        )
        support = support.withColumn(current_col, estimate)
    return support.select("article_id", "indeg", "within_2", "within_3")
