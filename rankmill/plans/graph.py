"""Queries on the link graph."""

from pyspark.sql import DataFrame, SparkSession

from rankmill.jobs.ranking import write_link_graph
from rankmill.operators.graph import (
    cocitation,
    communities,
    components,
    cores,
    cycles,
    hubs,
    links,
    lookalikes,
    reports,
)
from rankmill.plans.inputs import DataFolder


def build_link_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned link graph to graph/ and report its counts."""
    data = DataFolder(spark, data_dir)
    return write_link_graph(data.articles(), data.output(output)).table


def graph_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a single-row fingerprint of the graph, so that two builds can be compared without moving data."""
    return links.graph_fingerprint(DataFolder(spark, data_dir).graph())


def graph_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the graph's size and structure."""
    return reports.graph_stats(DataFolder(spark, data_dir).graph())


def article_link_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each article's in-links, out-links and reciprocal links, and flag orphans and dead ends."""
    return reports.build_link_profile(DataFolder(spark, data_dir).graph("title"))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree and out-degree distributions, with the mean stored rank per degree."""
    data = DataFolder(spark, data_dir)
    return reports.compute_degree_distribution(data.graph(), data.table("stored_ranks"))


def link_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles per article; densely connected neighbours are a sign of a link farm."""
    return reports.count_triangles(DataFolder(spark, data_dir).graph())


def approx_link_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many articles can reach each article within two and three hops."""
    return reports.estimate_link_support(DataFolder(spark, data_dir).graph())


def cocited_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five articles most often co-cited with each article."""
    return cocitation.find_cocited_articles(DataFolder(spark, data_dir).graph())


def lookalike_link_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of articles with near-duplicate sets of link targets."""
    return lookalikes.lookalike_link_sets(DataFolder(spark, data_dir).graph())


def hub_authority_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hub and authority scores for each article."""
    return hubs.hubs_and_authorities(DataFolder(spark, data_dir).graph())


def clicks_to_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path distance and next hop from each article to the most linked article."""
    return hubs.clicks_to_hub(DataFolder(spark, data_dir).graph())


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's core number in the k-core decomposition of the graph."""
    return cores.core_numbers(DataFolder(spark, data_dir).graph())


def link_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of articles that link mostly to each other."""
    return communities.detect_communities(DataFolder(spark, data_dir).graph())


def weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components, to identify isolated subgraphs."""
    return components.weak_components(DataFolder(spark, data_dir).graph())


def rank_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components and flag rank sinks: cyclic components with no outgoing links."""
    return cycles.rank_sinks(DataFolder(spark, data_dir).graph())
