"""Search latency prediction from query terms and request hour."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    ln,
    log1p,
    size,
    when,
)

from rankmill.functions.arrays import array_sum
from rankmill.functions.clock import hour_start
from rankmill.functions.text import query_key
from rankmill.models.linear import fit_regression, is_held_out
from rankmill.operators.request_log import deduplicate_requests, is_timed
from rankmill.operators.search.index import SearchIndex
from rankmill.operators.search.queries import look_up_terms
from rankmill.operators.skew import join_skewed
from rankmill.runtime.scratch import materialize, materialize_with_metrics

# Smoothing pseudo-count: each hourly offset is estimated with this many extra zero-residual requests.
_HOUR_PRIOR_REQUESTS = 3

_REQUEST_COLUMNS = ["request_id", "latency_ms", "held_out"]


def predict_latency(requests: DataFrame, index: SearchIndex) -> DataFrame:
    """Return ``(request_id, latency_ms, held_out, predicted_ms)`` for answered requests with a positive latency.

    Log latency is regressed on the sizes of the posting lists that a query reads. The residuals are averaged per
    hour to capture service-wide slowdowns.
    """
    timed_requests = requests.filter(is_timed()).filter("latency_ms > 0")
    training_latency = when(~col("held_out"), col("latency_ms"))
    timed_requests, metrics = materialize_with_metrics(
        deduplicate_requests(
            timed_requests, "latency_ms", "query_text", hour_start("requested_at")
        ).select(
            "request_id",
            "latency_ms",
            is_held_out(col("request_id")),
            query_key("query_text"),
            "hour_start",
        ),
        fastest=F.min(training_latency),
        slowest=F.max(training_latency),
    )
    if metrics["fastest"] is None:
        return timed_requests.selectExpr(
            *_REQUEST_COLUMNS, "double(NULL) AS predicted_ms"
        )
    features = _with_posting_list_sizes(timed_requests, index)
    training = features.filter("NOT held_out")
    base_log_latency = fit_regression(
        training, _feature_columns(index.articles), ln("latency_ms")
    )
    offset = F.sum(ln("latency_ms") - base_log_latency) / (
        count("*") + _HOUR_PRIOR_REQUESTS
    )
    hourly_offsets = materialize(
        training.groupBy("hour_start").agg(offset.alias("offset"))
    )
    predicted = exp(base_log_latency + coalesce("offset", lit(0.0)))
    clipped = least(
        greatest(predicted, lit(metrics["fastest"])), lit(metrics["slowest"])
    )
    return join_skewed(features, hourly_offsets, "hour_start", "left").select(
        *_REQUEST_COLUMNS, clipped.alias("predicted_ms")
    )


def _with_posting_list_sizes(requests: DataFrame, index: SearchIndex) -> DataFrame:
    sizes = look_up_terms(requests, index.terms).select(
        "query_key",
        size("terms").alias("term_count"),
        array_sum("terms.df", "bigint").alias("postings"),
        array_min("terms.df").alias("rarest_df"),
    )
    return materialize(
        join_skewed(requests, materialize(sizes), "query_key", "left").fillna(
            0, sizes.columns[1:]
        )
    )


def _feature_columns(article_count: int) -> list[Column]:
    postings_per_article = col("postings") / max(article_count, 1)
    return [
        log1p("term_count"),
        col("term_count") == 0,
        log1p("postings"),
        log1p("rarest_df"),
        *(log1p(scale * postings_per_article) for scale in (1, 10, 100)),
    ]
