"""Validation checks for search result files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, expr, max_by, struct

from rankmill.functions.numbers import is_close
from rankmill.operators.grouping import with_row_number
from rankmill.operators.runs.lines import parse_search_lines
from rankmill.operators.skew import join_skewed
from rankmill.runtime.scratch import materialize

_QUERY_KEYS = ["run_id", "query_text"]


def check_search_results(lines: DataFrame) -> DataFrame:
    """Return a verdict per run and ground truth query. Hits may be reordered only if their expected scores tie."""
    parsed = materialize(parse_search_lines(lines)).filter("position IS NOT NULL")
    is_hit = expr("position > 0 AND reason IS NULL")
    is_truth = col("is_truth")
    queries = parsed.groupBy(*_QUERY_KEYS).agg(
        bool_or(is_truth).alias("is_asked"),
        bool_or(~is_truth).alias("is_answered"),
        count_if(is_truth & is_hit).alias("expected_hits"),
        count_if(~is_truth & is_hit).alias("produced_hits"),
    )
    return (
        queries.filter("is_asked")
        .join(_find_hit_mismatches(parsed.filter(is_hit)), _QUERY_KEYS, "left")
        .selectExpr(
            *_QUERY_KEYS,
            "expected_hits",
            "produced_hits",
            """CASE WHEN NOT is_answered THEN 'no_answer'
                    WHEN bad_positions THEN 'bad_positions'
                    WHEN produced_hits != expected_hits THEN 'wrong_count'
                    WHEN wrong_score THEN 'wrong_score'
                    WHEN wrong_article THEN 'wrong_article'
                    WHEN wrong_title THEN 'wrong_title'
                    ELSE 'pass' END AS verdict""",
        )
    )


def count_passed_queries(verdicts: DataFrame) -> DataFrame:
    """Aggregate the verdicts from ``check_search_results`` into ``(run_id, passed, total)``."""
    passed_count = count_if(col("verdict") == "pass")
    return verdicts.groupBy("run_id").agg(
        passed_count.alias("passed"), count("*").alias("total")
    )


def _find_hit_mismatches(hits: DataFrame) -> DataFrame:
    """Flag mismatches per query, comparing produced hits to expected hits both by position and by article."""
    sort_columns = ["position", "article_id", "score", "title", "line_id"]
    hits = materialize(
        with_row_number(hits, [*_QUERY_KEYS, "is_truth"], sort_columns, "place")
    )
    truth = hits.filter("is_truth")
    by_position = truth.selectExpr(
        *_QUERY_KEYS, "place", "article_id AS paired_id", "score AS paired_score"
    )
    by_article = truth.groupBy(*_QUERY_KEYS, "article_id").agg(
        max_by(struct("score", "title"), "place").alias("own")
    )
    is_score_tie = is_close("own.score", "paired_score").eqNullSafe(True)
    return (
        join_skewed(
            hits.filter("NOT is_truth"),
            materialize(by_article),
            [*_QUERY_KEYS, "article_id"],
            "left",
        )
        .join(by_position, [*_QUERY_KEYS, "place"], "left")
        .groupBy(*_QUERY_KEYS)
        .agg(
            bool_or(col("position") != col("place")).alias("bad_positions"),
            bool_or(~is_close("score", "paired_score")).alias("wrong_score"),
            bool_or((col("article_id") != col("paired_id")) & ~is_score_tie).alias(
                "wrong_article"
            ),
            bool_or(col("title") != col("own.title")).alias("wrong_title"),
        )
    )
