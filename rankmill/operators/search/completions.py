"""Autocomplete table of popular queries by prefix."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    left,
    length,
    lit,
    lower,
    sequence,
)

from rankmill.functions.text import normalize_whitespace, query_key
from rankmill.operators.grouping import top_k
from rankmill.operators.request_log import deduplicate_requests
from rankmill.operators.search.index import SearchIndex
from rankmill.operators.search.matching import find_hits
from rankmill.operators.skew import join_skewed
from rankmill.runtime.scratch import materialize

# A query submitted by only one client is never suggested to others.
MIN_CLIENTS = 2


def build_query_completions(
    requests: DataFrame, index: SearchIndex, k: int = 5
) -> DataFrame:
    """Return ``(prefix, position, completion, clients, requests)``: the top ``k`` queries per prefix by client count.

    Completions are lowercased, whitespace-normalized queries. Only those matching at least one article are included.
    """
    popular_queries = materialize(
        deduplicate_requests(
            requests.filter("query_text IS NOT NULL"), "query_text", "client_id"
        )
        .groupBy(normalize_whitespace(lower("query_text")).alias("completion"))
        .agg(count_distinct("client_id").alias("clients"), count("*").alias("requests"))
        .filter(col("clients") >= MIN_CLIENTS)
        .select("*", query_key("completion"))
    )
    completions = join_skewed(
        popular_queries,
        find_hits(popular_queries, index, k=1),
        "query_key",
        "left_semi",
    ).drop("query_key")
    prefix_lengths = completions.withColumn(
        "typed", explode(sequence(lit(1), length("completion")))
    )
    prefixes = prefix_lengths.withColumn("prefix", left("completion", "typed"))
    top_completions = top_k(
        prefixes, ["prefix"], [desc("clients"), desc("requests"), "completion"], k
    )
    return top_completions.select(
        "prefix", "position", "completion", "clients", "requests"
    )
