"""Reports on top-ranked articles, rank contributions and the staleness of stored ranks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    row_number,
)

from rankmill.functions.numbers import score_desc_order
from rankmill.operators.graph.links import LinkGraph, compute_in_degrees
from rankmill.operators.grouping import with_running_totals, top_k
from rankmill.operators.ranking.pagerank import RankOptions
from rankmill.runtime.scratch import materialize, materialize_with_metrics


def get_top_articles(graph: LinkGraph, ranks: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` articles by rank with their titles, degrees and position by in-degree."""
    order = score_desc_order("page_rank", "article_id")
    top_ranks = (
        ranks.orderBy(*order)
        .limit(k)
        .withColumn("position", row_number().over(Window.orderBy(*order)))
    )
    top_ranks = broadcast(materialize(top_ranks))
    degrees = materialize(compute_in_degrees(graph))
    pages = graph.table.drop("targets").join(top_ranks, "article_id")
    top_degrees = degrees.join(top_ranks, "article_id", "left_semi")
    top_articles = materialize(
        pages.join(top_degrees, "article_id", "left").fillna(0, ["indeg"])
    )
    # A top article without in-links has no in-degree row but still needs a position.
    counts = degrees.selectExpr("indeg", "1 AS count").union(
        top_articles.selectExpr("indeg", "0 AS count")
    )
    counts = counts.groupBy("indeg").agg(F.sum("count").alias("count"))
    by_indeg = with_running_totals(counts, [], [desc("indeg")], at_least=col("count"))
    return top_articles.join(by_indeg, "indeg").selectExpr(
        "position",
        "article_id",
        "title",
        "page_rank",
        "indeg",
        "outdeg",
        "1 + at_least - count AS indeg_position",
    )


def compute_link_contributions(
    ranked_pages: DataFrame, damping: float = RankOptions.damping
) -> DataFrame:
    """Return each link's contribution as ``(source_id, article_id, share)``, given a graph table with ``page_rank``."""
    contribution = damping * coalesce("page_rank", lit(0)) / col("outdeg")
    return ranked_pages.select(
        col("article_id").alias("source_id"),
        explode("targets").alias("article_id"),
        contribution.alias("share"),
    )


def find_rank_contributors(graph: LinkGraph, ranks: DataFrame, k: int = 5) -> DataFrame:
    """Return each article's top ``k`` in-links by contribution, with their fraction of its total incoming rank."""
    contributions = compute_link_contributions(graph.with_columns(ranks).table)
    top_contributors = top_k(
        contributions, ["article_id"], score_desc_order("share", "source_id"), k
    )
    return top_contributors.join(
        _sum_contributions(contributions), "article_id"
    ).selectExpr(
        "article_id",
        "position",
        "source_id",
        "share",
        "try_divide(share, received) AS fraction",
    )


def apply_rank_step(
    graph: LinkGraph, ranks: DataFrame, damping: float = RankOptions.damping
) -> DataFrame:
    """Normalize ranks to sum to 1 and run one iteration, returning ``(article_id, old_rank, received, new_rank, delta)``."""
    num_articles = max(graph.nodes, 1)
    pages, input_metrics = materialize_with_metrics(
        graph.with_columns(ranks).table, total=F.sum("page_rank")
    )
    old_rank = (
        coalesce("page_rank", lit(0)) / input_metrics["total"]
        if input_metrics["total"]
        else lit(1 / num_articles)
    )
    pages = pages.withColumn("page_rank", old_rank)
    updated, received_metrics = materialize_with_metrics(
        pages.join(
            _sum_contributions(compute_link_contributions(pages, damping)),
            "article_id",
            "left",
        ).selectExpr(
            "article_id", "page_rank AS old_rank", "coalesce(received, 0) AS received"
        ),
        total=F.sum("received"),
    )
    updated = updated.withColumn(
        "new_rank",
        col("received") + (1 - (received_metrics["total"] or 0)) / num_articles,
    )
    (delta,) = updated.selectExpr("coalesce(sum(abs(new_rank - old_rank)), 0)").first()
    return updated.withColumn("delta", lit(delta))


def _sum_contributions(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("article_id").agg(F.sum("share").alias("received"))
