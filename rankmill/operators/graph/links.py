"""The link graph, stored as one adjacency list per article without duplicates or self-links."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    conv,
    count,
    count_if,
    expr,
    lit,
    sha2,
    struct,
)

from rankmill.operators.skew import fits_broadcast, join_skewed, apply_bloom_filter
from rankmill.runtime.scratch import materialize, materialize_with_metrics
from rankmill.sources.layouts import format_graph_line

_HASH_HEX_DIGITS = 15


@dataclass(frozen=True)
class LinkGraph:
    """A materialized adjacency table ``(article_id, outdeg, targets, ...)`` with node, edge and dangling node counts.

    Each target list is bounded by the length of its input line. In-links have no such bound, so no operator
    collects them into a list.
    """

    table: DataFrame
    nodes: int
    edges: int
    dangling: int

    @property
    def spark(self) -> SparkSession:
        """The table's SparkSession."""
        return self.table.sparkSession

    def links(self) -> DataFrame:
        """Return the edge list, with one ``(source_id, target_id)`` row per link."""
        return self.table.selectExpr(
            "article_id AS source_id", "explode(targets) AS target_id"
        )

    def with_columns(self, attributes: DataFrame) -> "LinkGraph":
        """Return a copy of the graph with ``attributes`` left-joined on ``article_id``."""
        return replace(self, table=self.table.join(attributes, "article_id", "left"))


def raw_link_targets() -> Column:
    """Return the ``wanted`` column: distinct target ids, excluding self-links. The targets may not exist."""
    return expr("array_distinct(array_remove(links, article_id))").alias("wanted")


def materialize_graph(adjacency: DataFrame) -> LinkGraph:
    """Materialize and count ``(article_id, targets, ...)`` rows. Every target must have its own row."""
    table, counts = materialize_with_metrics(_with_outdeg(adjacency), **_graph_counts())
    return LinkGraph(table, **counts)


def count_graph(adjacency: DataFrame) -> LinkGraph:
    """Build a graph from already materialized rows. Unlike ``materialize_graph``, this only computes the counts."""
    table = _with_outdeg(adjacency)
    return LinkGraph(table, *table.agg(*_graph_counts().values()).first())


def find_broken_links(
    pages: DataFrame, known_articles: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return ``(article_id, target_id)`` for each ``wanted`` target that is missing from ``known_articles``.

    If the known ids are too many to broadcast, the missing ones are found first, and only links to them are shuffled.
    """
    links = pages.selectExpr(
        "article_id", "explode(wanted) AS target_id", *extra_columns
    )
    known_ids = known_articles.selectExpr("article_id AS target_id")
    if fits_broadcast(known_ids):
        return join_skewed(links, known_ids, "target_id", "left_anti")
    all_ids = links.selectExpr("target_id", "false AS is_known").union(
        known_ids.selectExpr("*", "target_id IS NOT NULL")
    )
    missing = (
        all_ids.groupBy("target_id")
        .agg(F.max("is_known").alias("is_known"))
        .filter("NOT is_known")
    )
    # Wrap the id in a struct to make the join null-safe.
    join_key = struct(col("target_id").cast("bigint").alias("id")).alias("_target")
    missing = materialize(missing.select(join_key))
    candidates = apply_bloom_filter(links.select("*", join_key), missing, "_target")
    return join_skewed(candidates, missing, "_target", "left_semi").select(
        "target_id", "article_id", *extra_columns
    )


def resolve_targets(pages: DataFrame, known_articles: DataFrame) -> DataFrame:
    """Add ``targets``: the sorted ``wanted`` ids in ``known_articles``. Only the few broken links are regrouped."""
    broken = (
        find_broken_links(pages, known_articles)
        .groupBy("article_id")
        .agg(collect_list("target_id").alias("broken"))
    )
    return pages.join(broken, "article_id", "left").selectExpr(
        *pages.columns,
        "sort_array(if(broken IS NULL, wanted, array_except(wanted, broken))) AS targets"
    )


def build_graph(articles: DataFrame, *extra_columns: str) -> LinkGraph:
    """Build the link graph without duplicate, self or broken links, retaining ``extra_columns`` in its table."""
    pages = materialize(
        articles.select("article_id", raw_link_targets(), *extra_columns)
    )
    return materialize_graph(resolve_targets(pages, pages).drop("wanted"))


def compute_in_degrees(graph: LinkGraph) -> DataFrame:
    """Return ``(article_id, indeg)`` for articles with at least one in-link."""
    targets = graph.table.selectExpr("explode(targets) AS article_id")
    return targets.groupBy("article_id").agg(count("*").alias("indeg"))


def with_in_degrees(graph: LinkGraph) -> DataFrame:
    """Return the graph's table with an ``indeg`` column added."""
    return graph.with_columns(compute_in_degrees(graph)).table.fillna(0, ["indeg"])


def get_neighbour_pairs(graph: LinkGraph) -> DataFrame:
    """Return one ``(source_id, target_id, is_mutual)`` row per undirected edge, oriented along one of its links."""
    return (
        graph.links()
        .selectExpr(
            "source_id",
            "least(source_id, target_id) AS low_id",
            "greatest(source_id, target_id) AS high_id",
        )
        .groupBy("low_id", "high_id")
        .agg(
            F.min("source_id").alias("source_id"), (count("*") == 2).alias("is_mutual")
        )
        .selectExpr(
            "source_id",
            "if(source_id = low_id, high_id, low_id) AS target_id",
            "is_mutual",
        )
    )


def count_neighbours(pairs: DataFrame) -> DataFrame:
    """Return undirected degrees ``(article_id, neighbours)`` from the output of ``get_neighbour_pairs``."""
    endpoints = pairs.selectExpr("explode(array(source_id, target_id)) AS article_id")
    return endpoints.groupBy("article_id").agg(count("*").alias("neighbours"))


def graph_fingerprint(graph: LinkGraph) -> DataFrame:
    """Return a single-row fingerprint of the graph that is independent of record order and file layout."""
    record_hash = conv(
        sha2(format_graph_line(), 256).substr(1, _HASH_HEX_DIGITS), 16, 10
    ).cast("bigint")
    exact_sum = F.sum(col("hash").cast("decimal(38, 0)"))
    return (
        graph.table.withColumn("hash", record_hash)
        .agg(
            count("*").alias("nodes"),
            F.sum("outdeg").alias("edges"),
            bit_xor("hash").alias("hash_xor"),
            (exact_sum % 16**_HASH_HEX_DIGITS).cast("bigint").alias("hash_sum"),
        )
        .fillna(0)
    )


def _with_outdeg(adjacency: DataFrame) -> DataFrame:
    extra_columns = [
        name
        for name in adjacency.columns
        if name not in ("article_id", "outdeg", "targets")
    ]
    return adjacency.selectExpr(
        "article_id", "bigint(size(targets)) AS outdeg", "targets", *extra_columns
    )


def _graph_counts() -> dict[str, Column]:
    edges = coalesce(F.sum("outdeg"), lit(0))
    return {
        "nodes": count("*"),
        "edges": edges,
        "dangling": count_if(col("outdeg") == 0),
    }
