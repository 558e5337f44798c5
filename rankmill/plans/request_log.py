"""Queries over the search service's request log."""

from pyspark.sql import DataFrame, SparkSession

from rankmill.operators import request_log
from rankmill.operators.search import completions, spelling
from rankmill.plans.inputs import DataFolder
from rankmill.sources import folders
from rankmill.sources.tables import write_table


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact daily median, p95 and maximum latency against the latency limit."""
    return request_log.compute_daily_latency(
        DataFolder(spark, data_dir).table("search_requests")
    )


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles by the number of terms in the query."""
    return request_log.estimate_latency_quantiles(
        DataFolder(spark, data_dir).table("search_requests")
    )


def approx_frequent_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the searches that are frequent enough to be worth caching."""
    return request_log.find_frequent_searches(
        DataFolder(spark, data_dir).table("search_requests")
    )


def article_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the request log against the index to measure each article's impressions and result positions."""
    data = DataFolder(spark, data_dir)
    return request_log.article_exposure(
        data.table("search_requests"), data.ranked_index()
    )


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most common indexed term at edit distance 1 for each out-of-vocabulary query term."""
    data = DataFolder(spark, data_dir)
    return spelling.suggest_spellings(data.table("search_requests"), data.index().terms)


def query_completions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the autocomplete table: for each prefix, the five most popular searches that return results."""
    data = DataFolder(spark, data_dir)
    folder = folders.join(data.output(output), "completions")
    return write_table(
        completions.build_query_completions(
            data.table("search_requests"), data.index()
        ),
        folder,
    )
