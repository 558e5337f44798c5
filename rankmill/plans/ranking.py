"""Queries that compute or explain PageRank."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rankmill.jobs import ranking
from rankmill.operators.corpus.reviews import get_latest_verdicts
from rankmill.operators.ranking import personalized, positions, reports, variants
from rankmill.operators.ranking.pagerank import pagerank
from rankmill.plans.inputs import DataFolder
from rankmill.sources import folders, layouts

SWEPT_DAMPINGS = (0.5, 0.7, 0.85, 0.95)


def rank_articles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run PageRank on the corpus until convergence and write graph/, ranks/ and convergence/."""
    data = DataFolder(spark, data_dir)
    return ranking.rank_articles(data.articles(), data.output(output)).ranking.ranks


def resume_ranking(
    spark: SparkSession, data_dir: str, output: str | None = None, stop_after: int = 15
) -> DataFrame:
    """Simulate recovery: stop PageRank early, resume it, and return the second run's initial and final ranks."""
    data = DataFolder(spark, data_dir)
    output = data.output(output)
    save_folder = folders.join(output, "saves")
    ranking.rank_articles(
        data.articles(), output, save_folder=save_folder, stop_after=stop_after
    )
    run = ranking.rank_articles(data.articles(), output, save_folder=save_folder)
    if run.resumed_from:
        initial_ranks = run.resumed_from.ranks.select(
            "article_id", lit(len(run.resumed_from.deltas)), "page_rank"
        )
    else:
        initial_ranks = run.graph.table.select(
            "article_id", lit(0), lit(1 / max(run.graph.nodes, 1))
        )
    return initial_ranks.toDF("article_id", "resumed_from", "saved_rank").join(
        run.ranking.ranks, "article_id"
    )


def convergence_trace(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the rank delta of each iteration to convergence/."""
    data = DataFolder(spark, data_dir)
    folder = folders.join(data.output(output), "convergence")
    trace = pagerank(data.graph()).trace()
    layouts.write_convergence(trace, folder)
    return trace


def rank_step_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how stale the stored ranks are by applying one PageRank iteration on the current graph."""
    data = DataFolder(spark, data_dir)
    return reports.apply_rank_step(data.graph(), data.table("stored_ranks"))


def top_ranked_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 articles by PageRank with their titles and link counts."""
    graph = DataFolder(spark, data_dir).graph("title")
    return reports.get_top_articles(graph, pagerank(graph).ranks)


def damping_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for each damping factor in ``SWEPT_DAMPINGS``."""
    sweep = variants.run_damping_sweep(
        DataFolder(spark, data_dir).graph(), SWEPT_DAMPINGS
    )
    return sweep.selectExpr(
        "int(rint(100 * damping)) AS damping_pct",
        "article_id",
        "page_rank",
        "iterations",
    )


def damping_position_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's change in position when the damping factor drops from 0.85 to 0.7."""
    damping_factors = (0.85, 0.7)
    sweep = variants.run_damping_sweep(
        DataFolder(spark, data_dir).graph(), damping_factors
    )
    shifts = positions.position_shift(sweep, *damping_factors)
    return shifts.toDF(
        "article_id", "rank_085", "position_085", "rank_070", "position_070", "shift"
    )


def rank_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a position to each stored rank and measure rank concentration."""
    return positions.rank_positions(DataFolder(spark, data_dir).table("stored_ranks"))


def rank_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five inbound links that contribute the most to each article's stored rank."""
    data = DataFolder(spark, data_dir)
    return reports.find_rank_contributors(data.graph(), data.table("stored_ranks"))


def trust_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TrustRank, seeded with pages reviewed as non-spam, to detect rank from untrusted sources."""
    data = DataFolder(spark, data_dir)
    return variants.compute_trust_rank(
        data.graph(),
        get_latest_verdicts(data.table("page_reviews")).filter("NOT is_spam"),
    )


def approx_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate PageRank within a stated error, using a fraction of the iterations."""
    return variants.estimate_ranks(DataFolder(spark, data_dir).graph())


def personalized_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate personalized PageRank for each article and recommend its top ten other articles."""
    return personalized.estimate_personalized_ranks(DataFolder(spark, data_dir).graph())
