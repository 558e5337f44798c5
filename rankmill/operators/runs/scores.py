"""Combine the results of all output checks into one scorecard per run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from rankmill.operators.runs import ranks, records, results
from rankmill.operators.runs.lines import RANK_FILES, join_findings_to_runs

# Maximum points for each part of a run.
POINTS = {
    "graph": 5,
    "stats": 5,
    "value": 10,
    "order": 5,
    "convergence": 5,
    "search": 15,
}

# Each check takes the DataFrame of run lines and is independent of the others.
CHECKS = {
    "graph": records.check_graph_records,
    "counts": records.check_run_counts,
    "values": ranks.check_rank_values,
    "order": ranks.check_rank_order,
    "search": results.check_search_results,
}


def build_scorecards(lines: DataFrame, findings: dict[str, DataFrame]) -> DataFrame:
    """Compute each run's per-part and total points from the results of ``CHECKS``.

    Search points are proportional to the queries passed, rounded down; all other parts are pass/fail. Convergence
    points are awarded only if the run wrote ranks.
    """
    outcomes = join_findings_to_runs(
        lines,
        findings["graph"].selectExpr("run_id", "passed AS graph"),
        findings["counts"].selectExpr("run_id", "stats_ok AS stats", "convergence_ok"),
        findings["values"].selectExpr("run_id", "passed AS value"),
        findings["order"].selectExpr("run_id", "passed AS `order`"),
        lines.filter(col("file_name") == RANK_FILES[1])
        .selectExpr("run_id", "true AS wrote_ranks")
        .distinct(),
        results.count_passed_queries(findings["search"]).toDF(
            "run_id", "queries_passed", "queries"
        ),
    ).withColumn("convergence", col("convergence_ok") & col("wrote_ranks"))
    points = {
        part: when(col(part), value).otherwise(0)
        for part, value in POINTS.items()
        if part != "search"
    }
    search_points = expr(
        f"int({POINTS['search']} * queries_passed DIV greatest(queries, 1))"
    )
    total = sum(points.values(), search_points)
    return outcomes.fillna(0, ["queries", "queries_passed"]).select(
        "run_id",
        *(part_points.alias(f"{part}_points") for part, part_points in points.items()),
        "queries",
        "queries_passed",
        search_points.alias("search_points"),
        total.alias("total_points"),
        (total == sum(POINTS.values())).alias("passed"),
    )
