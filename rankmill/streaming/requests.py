"""Streaming jobs over search requests.

Requests may be delivered twice or arrive days late, so they are deduplicated by ID in Spark's state store, with no
watermark to drop late rows. A job restarted with the same folder resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    sequence,
    sort_array,
    struct,
    when,
    window,
)

from rankmill.functions.clock import hour_start, is_between, time_bucket_start
from rankmill.functions.text import query_key
from rankmill.operators.grouping import top_k, union_all
from rankmill.operators.request_log import LATENCY_LIMIT_MS, is_answered, is_timed
from rankmill.operators.search.index import SearchIndex
from rankmill.operators.search.matching import find_hits
from rankmill.operators.skew import join_skewed, semi_join_keys
from rankmill.runtime.scratch import materialize, materialize_with_metrics
from rankmill.sources import folders
from rankmill.sources.versioned import AppendTable, KeyedTable, LookupTable
from rankmill.streaming.feeds import LiveTable, start_batch_writer

MAX_SLOW_PERCENT = 5
SESSION_GAP_MINUTES = 30


def answer_requests(
    requests: DataFrame, index: SearchIndex, folder: str, interval: str | None = None
) -> LiveTable:
    """Append exactly one result ``(request_id, hits, article_ids, top_score)`` per request.

    The index is static, so results are cached by query key in ``searched/``, and only cache misses query the index.
    """
    spark = requests.sparkSession
    result_schema = "hits INT, article_ids ARRAY<BIGINT>, top_score DOUBLE"
    table = AppendTable(spark, folder, f"request_id BIGINT, {result_schema}")
    cache_table = LookupTable(
        spark,
        folders.join(folder, "searched"),
        f"query_key STRING, {result_schema}",
        "query_key",
    )

    def write_batch(batch_df: DataFrame, version: int) -> None:
        batch_df = materialize(batch_df)
        cached_results = materialize(
            semi_join_keys(cache_table.read(), batch_df, "query_key")
        )
        new_keys = (
            batch_df.select("query_key")
            .distinct()
            .join(cached_results, "query_key", "left_anti")
        )
        new_keys, metrics = materialize_with_metrics(new_keys, searches=count("*"))
        if metrics["searches"]:
            new_results = materialize(_search_query_keys(new_keys, index))
            cache_table.append(new_results, cache_table.next_version())
            cached_results = cached_results.union(new_results)
        table.append(join_skewed(batch_df, cached_results, "query_key"), version)

    return LiveTable(
        start_batch_writer(
            _deduplicate_with_query_key(requests), table, write_batch, interval
        ),
        table.read,
    )


def watch_latency(
    requests: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain hourly counts of failed and slow requests, setting ``alert`` when too many exceed the latency limit."""
    schema = (
        "hour_start TIMESTAMP_NTZ, requests BIGINT, failed BIGINT, timed BIGINT, slow BIGINT, max_ms DOUBLE, "
        "alert BOOLEAN"
    )
    table = KeyedTable(requests.sparkSession, folder, schema, ["hour_start"])
    latency = when(is_timed(), col("latency_ms"))
    hourly_stats = (
        _deduplicate_requests(
            requests.filter("requested_at IS NOT NULL"),
            "requested_at",
            "status_code",
            "latency_ms",
        )
        .groupBy(hour_start("requested_at"))
        .agg(
            count("*").alias("requests"),
            count_if(~is_answered()).alias("failed"),
            count(latency).alias("timed"),
            count_if(latency > LATENCY_LIMIT_MS).alias("slow"),
            F.max(latency).alias("max_ms"),
        )
        .withColumn("alert", 100 * col("slow") > MAX_SLOW_PERCENT * col("timed"))
    )
    return LiveTable(
        start_batch_writer(hourly_stats, table, table.upsert, interval, "update"),
        table.read,
    )


def track_trending(
    requests: DataFrame, folder: str, interval: str | None = None, k: int = 5
) -> LiveTable:
    """Maintain the ``k`` most frequent queries in each one-hour window, sliding every 15 minutes.

    Counts only increase, so a window's new top ``k`` come from its previous top ``k`` and the queries in the batch.
    """
    schema = (
        "window_start TIMESTAMP_NTZ, position INT, query_key STRING, requests BIGINT"
    )
    table = KeyedTable(requests.sparkSession, folder, schema, ["window_start"])
    searches = _deduplicate_with_query_key(
        requests.filter("requested_at IS NOT NULL"), "requested_at"
    )
    counts = searches.groupBy(
        window("requested_at", "1 hour", "15 minutes"), "query_key"
    ).count()
    counts = counts.selectExpr(
        "window.start AS window_start", "query_key", "count AS requests"
    )

    def get_top_queries(df: DataFrame) -> DataFrame:
        return top_k(df, ["window_start"], [desc("requests"), "query_key"], k)

    def write_batch(batch_df: DataFrame, version: int) -> None:
        batch_top_k = materialize(get_top_queries(batch_df.filter("query_key != ''")))
        previous_top_k = table.read(before=version).join(
            batch_top_k, "window_start", "left_semi"
        )
        candidates = union_all([previous_top_k, batch_top_k]).groupBy(
            "window_start", "query_key"
        )
        table.upsert(
            get_top_queries(candidates.agg(F.max("requests").alias("requests"))),
            version,
        )

    return LiveTable(
        start_batch_writer(counts, table, write_batch, interval, "update"), table.read
    )


def track_sessions(
    requests: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Sessionize requests by client, maintaining each session's request count and distinct query count.

    Spark's session window needs a watermark and sorts all of a client's requests in one task. Instead, requests are
    pre-aggregated into time buckets as long as the session gap, so no bucket spans two sessions. Even a busy client
    then has few rows per day, which are merged with its stored sessions and may bridge two of them.
    Only changed sessions are written; a session merged into another leaves a tombstone with null ``requests``.
    """
    spark = requests.sparkSession
    session_keys = ["client_id", "started_at"]
    schema = "client_id BIGINT, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, requests BIGINT, searches BIGINT"
    sessions_table = KeyedTable(
        spark, folders.join(folder, "sessions"), schema, session_keys
    )
    history_schema = "client_id BIGINT, slot TIMESTAMP_NTZ, query_key STRING"
    history_table = LookupTable(
        spark, folders.join(folder, "tried"), history_schema, "slot"
    )

    def write_batch(batch_df: DataFrame, version: int) -> None:
        batch_df = materialize(
            batch_df.withColumn(
                "slot", time_bucket_start("requested_at", SESSION_GAP_MINUTES)
            )
        )
        history_table.append(
            batch_df.filter("query_key != ''")
            .select("client_id", "slot", "query_key")
            .distinct(),
            version,
        )
        spans = batch_df.groupBy("client_id", "slot").agg(
            F.min("requested_at").alias("started_at"),
            F.max("requested_at").alias("ended_at"),
            count("*").alias("requests"),
        )
        clients = batch_df.select("client_id").distinct()
        stored_sessions = (
            sessions_table.read(before=version)
            .filter("requests > 0")
            .join(clients, "client_id", "left_semi")
        )
        changed_sessions, time_range = materialize_with_metrics(
            _merge_spans_into_sessions(union_all([stored_sessions, spans])),
            first=F.min(time_bucket_start("started_at", SESSION_GAP_MINUTES)).cast(
                "string"
            ),
            last=F.max("ended_at").cast("string"),
        )
        session_stats = _count_searches(
            changed_sessions,
            history_table.read().filter(is_between("slot", **time_range)),
        )
        tombstones = changed_sessions.selectExpr(
            "client_id",
            "explode(array_remove(stored_starts, started_at)) AS started_at",
        )
        sessions_table.upsert(union_all([session_stats, tombstones]), version)

    valid_requests = _deduplicate_with_query_key(
        requests.dropna(subset=["client_id", "requested_at"]),
        "client_id",
        "requested_at",
    )
    return LiveTable(
        start_batch_writer(valid_requests, sessions_table, write_batch, interval),
        lambda: sessions_table.read().filter("requests > 0"),
    )


def _search_query_keys(query_keys: DataFrame, index: SearchIndex) -> DataFrame:
    sorted_hits = sort_array(collect_list(struct("position", "article_id", "score")))
    hits_by_query = (
        find_hits(query_keys, index)
        .groupBy("query_key")
        .agg(sorted_hits.alias("found"))
    )
    return query_keys.join(hits_by_query, "query_key", "left").selectExpr(
        "query_key",
        "coalesce(array_size(found), 0) AS hits",
        "coalesce(found.article_id, array()) AS article_ids",
        "found[0].score AS top_score",
    )


def _merge_spans_into_sessions(spans: DataFrame) -> DataFrame:
    """Merge spans within the session gap and return the sessions that contain a new span (null ``searches``)."""
    client_window = Window.partitionBy("client_id").orderBy("started_at", "ended_at")
    previous_end = F.max("ended_at").over(
        client_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = make_dt_interval(mins=lit(SESSION_GAP_MINUTES))
    return (
        spans.withColumn("opens", col("started_at") > previous_end + gap)
        .withColumn("session_no", count_if("opens").over(client_window))
        .groupBy("client_id", "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("requests").alias("requests"),
            collect_list(when(isnotnull("searches"), col("started_at"))).alias(
                "stored_starts"
            ),
            bool_or(isnull("searches")).alias("is_changed"),
        )
        .filter("is_changed")
    )


def _count_searches(sessions: DataFrame, query_history: DataFrame) -> DataFrame:
    """Add ``searches``: the client's distinct query count in ``query_history`` over each session's time buckets."""
    session_keys = ["client_id", "started_at"]
    first_bucket = time_bucket_start("started_at", SESSION_GAP_MINUTES)
    buckets = sequence(
        first_bucket, "ended_at", make_dt_interval(mins=lit(SESSION_GAP_MINUTES))
    )
    session_queries = join_skewed(
        query_history,
        sessions.select(*session_keys, explode(buckets).alias("slot")),
        ["client_id", "slot"],
    )
    counts = session_queries.groupBy(*session_keys).agg(
        count_distinct("query_key").alias("searches")
    )
    return sessions.join(counts, session_keys, "left").fillna(0, ["searches"])


def _deduplicate_requests(requests: DataFrame, *columns: str) -> DataFrame:
    return requests.select("request_id", *columns).dropDuplicates(["request_id"])


def _deduplicate_with_query_key(requests: DataFrame, *columns: str) -> DataFrame:
    return _deduplicate_requests(requests, "query_text", *columns).select(
        "request_id", *columns, query_key("query_text")
    )
