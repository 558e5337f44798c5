"""Queries that validate the outputs of past runs against their ground truth files."""

from pyspark.sql import DataFrame, SparkSession

from rankmill.jobs import comparison
from rankmill.operators.runs import lines, ranks, records, results
from rankmill.plans.inputs import DataFolder
from rankmill.sources import folders
from rankmill.sources.tables import read_table, write_table


def check_rank_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the malformed, duplicate, missing, extra and incorrect entries in each run's rank file."""
    return ranks.check_rank_values(read_table(spark, data_dir, "run_lines"))


def check_rank_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run's ranks are sorted in descending order and sum to one."""
    return ranks.check_rank_order(read_table(spark, data_dir, "run_lines"))


def rank_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the articles whose rank in a run differs from the ground truth."""
    return ranks.find_rank_differences(read_table(spark, data_dir, "run_lines"))


def check_search_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each run's search results per query and write its passed and total query counts to summary/."""
    data = DataFolder(spark, data_dir)
    output = data.output(output)
    verdicts = write_table(
        results.check_search_results(data.table("run_lines")),
        folders.join(output, "verdicts"),
    )
    write_table(results.count_passed_queries(verdicts), folders.join(output, "summary"))
    return verdicts


def check_graph_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's graph file with the ground truth line by line."""
    return records.check_graph_records(read_table(spark, data_dir, "run_lines"))


def check_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run's reported graph and iteration counts against the ground truth and its convergence trace."""
    return records.check_run_counts(read_table(spark, data_dir, "run_lines"))


def malformed_output_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the malformed lines in rank and search result files."""
    return lines.find_malformed_lines(read_table(spark, data_dir, "run_lines"))


def score_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply all checks to each run, write the differences, and return its per-part and total scores."""
    data = DataFolder(spark, data_dir)
    return comparison.score_runs(data.table("run_lines"), data.output(output))
