"""Jobs that compare an output file, or a folder of part files, with the ground truth and log the results."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rankmill.operators.runs import lines as run_lines
from rankmill.operators.runs import ranks, records, results, scores
from rankmill.runtime.scratch import materialize
from rankmill.sources import folders
from rankmill.sources.line_files import read_lines
from rankmill.sources.tables import write_table

logger = logging.getLogger(__name__)

MAX_EXAMPLES_SHOWN = 20

# Maps each output file name to the folder of part files that this library's jobs write instead.
_PART_FOLDERS = {
    "graph.txt": "graph",
    "ranks.txt": "ranks",
    "convergence.txt": "convergence",
    "search.txt": "results",
}


def compare_ranks(
    spark: SparkSession,
    expected_path: str,
    actual_path: str,
    check_values: bool = True,
    check_order: bool = True,
) -> bool:
    """Check that ranks match the expected values (``check_values``), and are sorted and sum to 1 (``check_order``)."""
    lines_df = _read_run(spark, run_lines.RANK_FILES, [expected_path, actual_path])
    check_results = []
    if check_values:
        check_results.append(_report_check(ranks.check_rank_values(lines_df))["passed"])
        _print_mismatches(ranks.find_rank_differences(lines_df).orderBy("article_id"))
    if check_order:
        check_results.append(_report_check(ranks.check_rank_order(lines_df))["passed"])
    return _report_outcome(all(check_results))


def compare_search(spark: SparkSession, expected_path: str, actual_path: str) -> bool:
    """Check that every ground truth query has the expected hits and no output line is malformed."""
    lines_df = _read_run(spark, run_lines.SEARCH_FILES, [expected_path, actual_path])
    check_df = materialize(results.check_search_results(lines_df))
    num_failed = _print_mismatches(
        check_df.filter("verdict != 'pass'").orderBy("query_text")
    )
    actual_df = lines_df.filter(col("file_name") == run_lines.SEARCH_FILES[1])
    num_malformed = _print_mismatches(
        run_lines.find_malformed_lines(actual_df)
        .select("line_no", "reason")
        .orderBy("line_no")
    )
    _, num_passed, num_queries = results.count_passed_queries(check_df).first() or (
        0,
        0,
        0,
    )
    logger.info("QUERIES PASSED: %d/%d", num_passed, num_queries)
    return _report_outcome(not num_failed and not num_malformed)


def compare_graph(spark: SparkSession, expected_path: str, actual_path: str) -> bool:
    """Check that the output graph matches the ground truth line by line."""
    lines_df = _read_run(spark, run_lines.GRAPH_FILES, [expected_path, actual_path])
    return _report_outcome(
        _report_check(records.check_graph_records(lines_df))["passed"]
    )


def compare_counts(
    spark: SparkSession,
    expected_stats_path: str,
    log_path: str,
    expected_iterations_path: str,
    trace_path: str,
) -> bool:
    """Check the logged graph and iteration counts against the ground truth, and the latter against the run's trace."""
    file_names = run_lines.STATS_FILES + run_lines.ITERATION_FILES
    result = _report_check(
        records.check_run_counts(
            _read_run(
                spark,
                file_names,
                [expected_stats_path, log_path, expected_iterations_path, trace_path],
            )
        )
    )
    return _report_outcome(result["stats_ok"] and result["convergence_ok"])


def score_runs(lines_df: DataFrame, folder: str) -> DataFrame:
    """Apply every check to the runs, then write and return their ``scorecards/``.

    Diagnostics are written alongside: per-check results in ``checks/``, plus ``rank_differences/`` and
    ``malformed_lines/``.
    """
    checks = scores.CHECKS.items()
    check_results = {
        name: write_table(check(lines_df), folders.join(folder, "checks", name))
        for name, check in checks
    }
    failed_run_lines_df = lines_df.join(
        check_results["values"].filter("NOT passed"), "run_id", "left_semi"
    )
    write_table(
        ranks.find_rank_differences(failed_run_lines_df),
        folders.join(folder, "rank_differences"),
    )
    write_table(
        run_lines.find_malformed_lines(lines_df),
        folders.join(folder, "malformed_lines"),
    )
    return write_table(
        scores.build_scorecards(lines_df, check_results),
        folders.join(folder, "scorecards"),
    )


def score_run(
    spark: SparkSession, expected_folder: str, run_folder: str, report_folder: str
) -> bool:
    """Check that a run gets a full score. Missing files count as empty; ``ranks.txt`` may be a ``ranks/`` folder."""
    folders.check_no_overlap(spark, report_folder, expected_folder, run_folder)
    paths_by_name = {}
    for expected_file, actual_file in run_lines.FILE_PAIRS:
        locations = [
            (expected_file, expected_folder, expected_file),
            (actual_file, run_folder, actual_file),
        ]
        for name, folder, relative_path in [
            *locations,
            (actual_file, run_folder, _PART_FOLDERS.get(actual_file, actual_file)),
        ]:
            if folders.exists(spark, path := folders.join(folder, relative_path)):
                paths_by_name.setdefault(name, path)
    scorecard_df = score_runs(
        _read_run(spark, list(paths_by_name), list(paths_by_name.values())),
        report_folder,
    )
    return _report_outcome(_report_check(scorecard_df)["passed"])


def _read_run(
    spark: SparkSession, file_names: Sequence[str], paths: Sequence[str]
) -> DataFrame:
    """Read the files as run 0. A placeholder row keeps the run in the result even if all files are empty."""
    lines_df = spark.sql("SELECT 0L AS line_id, '' AS file_name, '' AS line_text")
    for name, path in zip(file_names, paths, strict=True):
        lines_df = lines_df.union(
            read_lines(spark, path).select("line_id", lit(name), "line_text")
        )
    return materialize(lines_df.selectExpr("*", "0L AS run_id"))


def _report_check(check_df: DataFrame) -> dict:
    result = check_df.drop("run_id").first().asDict()
    logger.info(_format_fields(result))
    return result


def _print_mismatches(mismatches_df: DataFrame) -> int:
    examples = mismatches_df.drop("run_id").take(MAX_EXAMPLES_SHOWN)
    for example in examples:
        logger.info("  %s", _format_fields(example.asDict()))
    return len(examples)


def _format_fields(fields: dict) -> str:
    return ", ".join(f"{name}={value!r}" for name, value in fields.items())


def _report_outcome(passed: bool) -> bool:
    logger.info("COMPARE: %s", "PASS" if passed else "FAIL")
    return passed
