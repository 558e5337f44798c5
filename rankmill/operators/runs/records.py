"""Validation checks for graph files and the counts printed by a run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnull,
    least,
    max_by,
    min_by,
    regexp_extract,
    when,
)

from rankmill.functions import ColumnOrName
from rankmill.functions.text import is_blank, trim_whitespace
from rankmill.operators.grouping import with_row_number
from rankmill.operators.runs.lines import (
    GRAPH_FILES,
    ITERATION_FILES,
    STATS_FILES,
    filter_lines_by_files,
    join_findings_to_runs,
)
from rankmill.sources.layouts import GRAPH_COUNT_PREFIXES, ITERATIONS_PREFIX


def check_graph_records(lines: DataFrame) -> DataFrame:
    """Compare each run's graph file to the ground truth: count missing and extra lines and find the first mismatch."""
    graph_lines = filter_lines_by_files(lines, GRAPH_FILES)
    truth = col("truth")
    produced = col("produced")
    counts = (
        graph_lines.groupBy("run_id", "line_text")
        .agg(
            count_if("is_truth").alias("truth"),
            count_if(~col("is_truth")).alias("produced"),
        )
        .groupBy("run_id")
        .agg(
            F.sum(truth).alias("truth_lines"),
            F.sum(produced).alias("produced_lines"),
            F.sum(truth - least(truth, produced)).alias("missing_lines"),
            F.sum(produced - least(truth, produced)).alias("extra_lines"),
        )
    )
    findings = join_findings_to_runs(
        lines, counts, _find_first_differences(graph_lines)
    ).fillna(0, counts.columns)
    return findings.withColumn("passed", isnull("first_difference"))


def check_run_counts(lines: DataFrame) -> DataFrame:
    """Validate the graph counts and the iteration count printed by each run.

    The printed iteration count must equal the number of logged iterations. It may differ from the expected count
    by one, because the final rank delta is close to the convergence threshold.
    """
    is_graph_count = col("line_text").rlike(rf"\A({'|'.join(GRAPH_COUNT_PREFIXES)})")
    stats = _find_first_differences(
        filter_lines_by_files(lines, STATS_FILES).filter(
            col("is_truth") | is_graph_count
        )
    )

    in_truth, in_trace, in_log = (
        col("file_name") == name for name in (*ITERATION_FILES, STATS_FILES[1])
    )
    expected = _extract_count(trim_whitespace("line_text"))
    printed = _extract_count("line_text", ITERATIONS_PREFIX)
    iterations = (
        lines.filter(in_truth | in_trace | in_log)
        .groupBy("run_id")
        .agg(
            min_by(
                expected, when(in_truth & ~is_blank("line_text"), col("line_id"))
            ).alias("expected"),
            max_by(printed, when(in_log & printed.isNotNull(), col("line_id"))).alias(
                "printed"
            ),
            count_if(in_trace).alias("logged"),
        )
    )
    return join_findings_to_runs(lines, stats, iterations).selectExpr(
        "run_id",
        "first_difference IS NULL AS stats_ok",
        "expected AS expected_iterations",
        "printed AS printed_iterations",
        "coalesce(logged, 0) AS logged_iterations",
        "coalesce(printed = logged AND abs(printed - expected) <= 1, false) AS convergence_ok",
    )


def _extract_count(text: ColumnOrName, prefix: str = "") -> Column:
    return regexp_extract(text, rf"\A{prefix}([0-9]{{1,18}})\z", 1).try_cast("bigint")


def _find_first_differences(lines: DataFrame) -> DataFrame:
    """Return the first line number where expected and produced lines differ, for each run with a mismatch."""
    numbered = with_row_number(
        lines.drop("file_name"), ["run_id", "is_truth"], ["line_id"], "line_no"
    )
    unmatched = (
        numbered.groupBy("run_id", "line_no", "line_text").count().filter("count = 1")
    )
    return unmatched.groupBy("run_id").agg(F.min("line_no").alias("first_difference"))
