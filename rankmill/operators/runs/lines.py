"""Run output file names and tolerant line parsing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, size, when

from rankmill.functions.numbers import parse_integer, parse_number
from rankmill.functions.text import is_blank
from rankmill.operators.grouping import with_row_number
from rankmill.runtime.scratch import materialize
from rankmill.sources.layouts import line_fields

# File name pairs for a run: (ground truth, produced output).
GRAPH_FILES = ("graph.truth", "graph.txt")
RANK_FILES = ("ranks.truth", "ranks.txt")
SEARCH_FILES = ("search.truth", "search.txt")
STATS_FILES = ("stats.truth", "run.log")
ITERATION_FILES = ("iterations.truth", "convergence.txt")
FILE_PAIRS = (GRAPH_FILES, RANK_FILES, SEARCH_FILES, STATS_FILES, ITERATION_FILES)

_LINE_COLUMNS = ["line_id", "run_id", "file_name", "is_truth"]


def filter_lines_by_files(lines: DataFrame, file_pair: tuple[str, str]) -> DataFrame:
    """Filter lines to a (truth, produced) file pair and add an ``is_truth`` flag."""
    return lines.filter(col("file_name").isin(*file_pair)).withColumn(
        "is_truth", col("file_name") == file_pair[0]
    )


def parse_rank_lines(lines: DataFrame) -> DataFrame:
    """Parse non-blank rank file lines into ``article_id`` and ``value``, setting ``reason`` on malformed lines."""
    typed_columns = {
        "article_id": parse_integer(get("fields", 0)),
        "value": parse_number(get("fields", 1)),
    }
    return (
        _split_lines(lines, RANK_FILES)
        .withColumns(typed_columns)
        .selectExpr(
            *_LINE_COLUMNS,
            *typed_columns,
            """CASE WHEN size(fields) != 2 THEN 'field_count'
                    WHEN article_id IS NULL THEN 'bad_id'
                    WHEN value IS NULL THEN 'bad_value' END AS reason""",
        )
    )


def parse_search_lines(lines: DataFrame) -> DataFrame:
    """Parse non-blank search result lines into typed columns, setting ``reason`` on malformed lines."""
    typed_columns = {
        "query_text": get("fields", 0),
        "position": when(size("fields") == 5, parse_integer(get("fields", 1))),
        "article_id": parse_integer(get("fields", 2)),
        "score": parse_number(get("fields", 3)),
        "title": get("fields", 4),
    }
    return (
        _split_lines(lines, SEARCH_FILES)
        .withColumns(typed_columns)
        .selectExpr(
            *_LINE_COLUMNS,
            *typed_columns,
            """CASE WHEN size(fields) != 5 THEN 'field_count'
                    WHEN position IS NULL OR position < 0 THEN 'bad_position'
                    WHEN position = 0 THEN NULL
                    WHEN article_id IS NULL THEN 'bad_id'
                    WHEN score IS NULL THEN 'bad_value' END AS reason""",
        )
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines in rank and search files. ``line_no`` counts only a file's non-blank lines."""
    columns = ["line_id", "run_id", "file_name", "reason"]
    parsed = materialize(
        parse_rank_lines(lines)
        .select(*columns)
        .union(parse_search_lines(lines).select(*columns))
    )
    numbered = with_row_number(parsed, ["run_id", "file_name"], ["line_id"], "line_no")
    return numbered.filter("reason IS NOT NULL").select(
        "line_id", "run_id", "file_name", "line_no", "reason"
    )


def join_findings_to_runs(lines: DataFrame, *findings: DataFrame) -> DataFrame:
    """Left join each findings table to the distinct run IDs, returning one row per run."""
    runs = lines.select("run_id").distinct()
    for finding in findings:
        runs = runs.join(finding, "run_id", "left")
    return runs


def _split_lines(lines: DataFrame, file_pair: tuple[str, str]) -> DataFrame:
    return (
        filter_lines_by_files(lines, file_pair)
        .filter(~is_blank("line_text"))
        .withColumn("fields", line_fields())
    )
