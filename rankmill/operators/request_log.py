"""Reports on the search service's request log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    size,
    when,
)

from rankmill.functions import ColumnOrName
from rankmill.functions.numbers import is_finite
from rankmill.functions.text import query_key, terms
from rankmill.operators.grouping import with_running_totals
from rankmill.operators.search.index import SearchIndex
from rankmill.operators.search.matching import find_hits
from rankmill.operators.skew import join_skewed, repartition_if_small
from rankmill.runtime.scratch import materialize, materialize_with_metrics

LATENCY_LIMIT_MS = 200

# HyperLogLog sketches with 2^13 registers have a standard error of about 1.2%.
_SKETCH_BITS = 13


def is_answered() -> Column:
    """Return whether the request succeeded (HTTP 200)."""
    return col("status_code").eqNullSafe(200)


def is_timed() -> Column:
    """Return whether the request succeeded and has a finite, non-negative latency."""
    return is_answered() & (col("latency_ms") >= 0) & is_finite("latency_ms")


def deduplicate_requests(requests: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return one row per request with ``request_id`` and the given columns.

    Rows with the same id are exact duplicates, so a hash aggregate is enough to drop them.
    """
    return requests.select("request_id", *columns).distinct()


def summarize_timings(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute a column's exact ``count``, upper ``median``, nearest-rank ``p95`` and ``max`` for groups of any size."""
    histogram = materialize(df.groupBy(*keys, col(value_col).alias("value")).count())
    group_sizes = materialize(
        histogram.groupBy(*keys).agg(F.sum("count").alias("total"))
    )
    cumulative = join_skewed(
        with_running_totals(histogram, keys, ["value"], up_to=col("count")),
        group_sizes,
        keys,
    )

    def value_at(index_expr: str) -> Column:
        return F.min(when(col("up_to") > expr(index_expr), col("value")))

    return cumulative.groupBy(*keys).agg(
        F.max("total").alias("count"),
        value_at("total DIV 2").alias("median"),
        value_at("bround(0.95 * (total - 1))").alias("p95"),
        F.max("value").alias("max"),
    )


def compute_daily_latency(requests: DataFrame) -> DataFrame:
    """Compute the daily median, p95 and maximum latency of successful requests, and check p95 against the limit."""
    valid_requests = requests.filter(is_timed()).filter("requested_at IS NOT NULL")
    latencies = deduplicate_requests(
        valid_requests,
        col("requested_at").cast("date").alias("request_day"),
        "latency_ms",
    )
    summary = summarize_timings(latencies, ["request_day"], "latency_ms")
    summary = summary.toDF("request_day", "requests", "median_ms", "p95_ms", "max_ms")
    return summary.withColumn("within_limit", col("p95_ms") <= LATENCY_LIMIT_MS)


def estimate_latency_quantiles(requests: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate latency percentiles by query term count, using mergeable sketches with rank error ``1 / accuracy``."""
    return (
        deduplicate_requests(requests.filter(is_timed()), "query_text", "latency_ms")
        .groupBy(size(terms("query_text")).alias("term_count"))
        .agg(
            count("*").alias("requests"),
            percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy).alias("ms"),
        )
        .selectExpr(
            "term_count",
            "requests",
            "ms[0] AS p50_ms",
            "ms[1] AS p95_ms",
            "ms[2] AS p99_ms",
        )
    )


def find_frequent_searches(
    requests: DataFrame, inverse_support: int = 500
) -> DataFrame:
    """Find queries that make up at least ``1 / inverse_support`` of searches, with approximate distinct client counts.

    A heavy-hitter sketch yields at most ``2 * inverse_support`` candidates with no false negatives, so the long tail of
    rare queries is never shuffled, the broadcast is bounded, and only the candidates need a client sketch.
    """
    searches, metrics = materialize_with_metrics(
        deduplicate_requests(requests, "query_text", "client_id").select(
            query_key("query_text"), "client_id"
        ),
        searches=count_if(col("query_key") != ""),
    )
    searches = searches.filter("query_key != ''")
    candidates = searches.freqItems(["query_key"], 0.5 / inverse_support).selectExpr(
        "explode(query_key_freqItems) AS query_key"
    )
    client_count = hll_sketch_estimate(hll_sketch_agg("client_id", _SKETCH_BITS))
    return (
        searches.join(broadcast(candidates), "query_key", "left_semi")
        .groupBy("query_key")
        .agg(count("*").alias("requests"), client_count.alias("clients"))
        .filter(col("requests") * inverse_support >= metrics["searches"])
    )


def article_exposure(requests: DataFrame, index: SearchIndex) -> DataFrame:
    """Compute each article's impressions, top-result count, distinct clients and mean position in successful requests."""
    successful = deduplicate_requests(
        requests.filter(is_answered()), "query_text", "client_id"
    )
    query_counts = materialize(
        successful.groupBy(query_key("query_text"), "client_id").agg(
            count("*").alias("requests")
        )
    )
    impressions = join_skewed(
        repartition_if_small(query_counts, "query_key", "client_id"),
        find_hits(query_counts, index).drop("score"),
        "query_key",
    )
    request_count = col("requests")
    position = col("position")
    return impressions.groupBy("article_id").agg(
        F.sum(request_count).alias("impressions"),
        F.sum(when(position == 1, request_count).otherwise(0)).alias("first_places"),
        count_distinct("client_id").alias("clients"),
        (F.sum(position * request_count) / F.sum(request_count)).alias("mean_position"),
    )
