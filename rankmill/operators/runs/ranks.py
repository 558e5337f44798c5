"""Validation checks for rank files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, max_by, when

from rankmill.functions.numbers import RANK_SUM_TOLERANCE, is_close, tolerance
from rankmill.operators.grouping import with_row_number
from rankmill.operators.runs.lines import join_findings_to_runs, parse_rank_lines
from rankmill.operators.skew import join_skewed
from rankmill.runtime.scratch import materialize

_ARTICLE_KEYS = ["run_id", "article_id"]


def find_rank_differences(lines: DataFrame) -> DataFrame:
    """Return the articles whose produced ranks differ from the ground truth, with the type of difference."""
    compared = _compare_articles(materialize(parse_rank_lines(lines))).selectExpr(
        "* EXCEPT (wrong_lines)",
        """CASE WHEN produced_lines = 0 THEN 'missing'
                WHEN truth_rank IS NULL THEN 'extra'
                WHEN wrong_lines > 0 THEN 'wrong'
                WHEN produced_lines > 1 THEN 'duplicate' END AS difference""",
    )
    return compared.filter("difference IS NOT NULL")


def check_rank_values(lines: DataFrame) -> DataFrame:
    """Count the malformed, duplicate, missing, extra and incorrect entries in each run's rank file."""
    parsed = materialize(parse_rank_lines(lines))
    error_counts = (
        _compare_articles(parsed)
        .groupBy("run_id")
        .agg(
            count_if(col("produced_lines") > 1).alias("duplicate_ids"),
            count_if(col("produced_lines") == 0).alias("missing_ids"),
            count_if(isnull("truth_rank")).alias("extra_ids"),
            F.sum("wrong_lines").alias("wrong_values"),
        )
    )
    counts = join_findings_to_runs(
        lines, _count_lines(parsed).drop("rank_sum"), error_counts
    ).fillna(0)
    return counts.selectExpr(
        "*",
        "produced > 0 AND malformed + duplicate_ids + missing_ids + extra_ids + wrong_values = 0 AS passed",
    )


def check_rank_order(lines: DataFrame) -> DataFrame:
    """Check that each run's ranks are in descending order and sum to 1, both within tolerance."""
    parsed = materialize(parse_rank_lines(lines).filter("NOT is_truth"))
    produced = parsed.filter("reason IS NULL").select("run_id", "line_id", "value")
    # Pair adjacent lines: line n is the later value of pair n and the earlier value of pair n + 1.
    inversions = (
        with_row_number(produced, ["run_id"], ["line_id"], "n")
        .selectExpr(
            "run_id",
            "line_id",
            "stack(2, n, NULL, value, n + 1, value, NULL) AS (pair, earlier, later)",
        )
        .groupBy("run_id", "pair")
        .agg(*(F.max(name).alias(name) for name in ("earlier", "later", "line_id")))
        .filter(col("later") - col("earlier") > tolerance("earlier"))
        .groupBy("run_id")
        .agg(count("*").alias("inversions"), F.min("line_id").alias("first_inversion"))
    )
    counts = join_findings_to_runs(lines, _count_lines(parsed), inversions)
    sums_to_one = F.abs(col("rank_sum") - 1) <= RANK_SUM_TOLERANCE
    passed = expr("produced > 0 AND malformed = 0 AND inversions = 0") & sums_to_one
    return counts.fillna(
        0, ["produced", "malformed", "rank_sum", "inversions"]
    ).withColumn("passed", passed)


def _count_lines(parsed: DataFrame) -> DataFrame:
    return (
        parsed.filter("NOT is_truth")
        .groupBy("run_id")
        .agg(
            count_if(isnull("reason")).alias("produced"),
            count("reason").alias("malformed"),
            F.sum(when(isnull("reason"), col("value"))).alias("rank_sum"),
        )
    )


def _compare_articles(parsed: DataFrame) -> DataFrame:
    """Return the last expected and produced ranks and the produced and incorrect line counts per run and article."""
    valid_lines = parsed.filter("reason IS NULL")
    is_produced = ~col("is_truth")
    truth = (
        valid_lines.filter("is_truth")
        .groupBy(*_ARTICLE_KEYS)
        .agg(max_by("value", "line_id").alias("truth_rank"))
    )
    return (
        join_skewed(valid_lines, materialize(truth), _ARTICLE_KEYS, "left")
        .groupBy(*_ARTICLE_KEYS)
        .agg(
            F.max("truth_rank").alias("truth_rank"),
            max_by("value", when(is_produced, col("line_id"))).alias("produced_rank"),
            count_if(is_produced).alias("produced_lines"),
            count_if(is_produced & ~is_close("value", "truth_rank")).alias(
                "wrong_lines"
            ),
        )
    )
