"""Query deduplication and search planning.

Queries with the same terms share one ``query_key``. A *search* is one such key plus the dictionary entries for its
terms. Each search runs once, regardless of how many queries map to it.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, inline, sort_array, struct

from rankmill.functions.text import split_query_key, query_key, trim_whitespace
from rankmill.operators.grouping import with_row_number
from rankmill.operators.search.index import SearchIndex, with_band
from rankmill.operators.skew import join_skewed, join_sparse, semi_join_keys
from rankmill.runtime.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class SearchPlan:
    """The materialized ``look_up_terms`` result for a set of queries, and an index scan of their terms' ``postings``.

    ``ranks`` holds each article's ``page_rank``, or is None if the postings already include it.
    ``candidates`` sums the document frequency of each search's rarest term, which measures the total search cost.
    ``size`` is the number of postings.
    """

    table: DataFrame
    postings: DataFrame
    ranks: DataFrame | None
    count: int
    candidates: int
    size: int

    @cached_property
    def stored_postings(self) -> DataFrame:
        """The postings with ``page_rank`` and ``band``, materialized for searches that read them more than once."""
        if self.ranks is None:
            return materialize(with_band(self.postings))
        return materialize(
            with_band(join_sparse(materialize(self.postings), self.ranks, "article_id"))
        )


def deduplicate_queries(lines: DataFrame) -> DataFrame:
    """Deduplicate trimmed, non-blank lines into ``(query_text, first_line_id, line_count, query_key)``."""
    return (
        lines.groupBy(trim_whitespace("line_text").alias("query_text"))
        .agg(F.min("line_id").alias("first_line_id"), F.count("*").alias("line_count"))
        .filter("query_text != ''")
        .select("*", query_key("query_text"))
    )


def build_query_list(lines: DataFrame) -> DataFrame:
    """Return the distinct queries with their terms, numbered in order of first appearance."""
    return with_row_number(
        deduplicate_queries(lines), [], ["first_line_id"], "query_no"
    ).select(
        "query_text",
        "first_line_id",
        "query_no",
        "line_count",
        split_query_key("query_key").alias("terms"),
    )


def explode_query_terms(queries: DataFrame) -> DataFrame:
    """Return one ``(query_key, term)`` row per term of each distinct query key."""
    return (
        queries.select("query_key")
        .distinct()
        .withColumn("term", explode(split_query_key("query_key")))
    )


def look_up_terms(queries: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return ``(query_key, terms)`` for each distinct non-empty query key.

    ``terms`` is an array of ``(df, term, idf)`` structs, rarest first. Unknown terms have a ``df`` of 0.
    """
    term_stats = join_sparse(
        explode_query_terms(queries),
        dictionary.select("term", "df", "idf"),
        "term",
        "left",
    )
    sorted_terms = sort_array(collect_list(struct("df", "term", "idf")))
    return (
        term_stats.fillna(0, ["df"])
        .groupBy("query_key")
        .agg(sorted_terms.alias("terms"))
    )


def plan_searches(queries: DataFrame, index: SearchIndex) -> SearchPlan:
    """Build a search plan from any DataFrame with a ``query_key`` column."""
    searches, metrics = materialize_with_metrics(
        look_up_terms(queries, index.terms),
        count=F.count("*"),
        candidates=F.sum(col("terms")[0].df),
    )
    search_terms = searches.filter("terms[0].df > 0").select(inline("terms"))
    (posting_count,) = (
        search_terms.select("term", "df").distinct().agg(F.sum("df")).first()
    )
    postings = semi_join_keys(
        index.bare_postings.drop("token_count", "df", "weight"),
        search_terms,
        "term",
        exactly=False,
    )
    ranks = (
        None
        if "page_rank" in postings.columns
        else index.docs.select("article_id", "page_rank")
    )
    return SearchPlan(
        searches,
        postings,
        ranks,
        metrics["count"],
        metrics["candidates"] or 0,
        posting_count or 0,
    )


def join_results_to_queries(
    queries: DataFrame, results: DataFrame, *columns: str
) -> DataFrame:
    """Join the results for each ``query_key`` back to every ``query_text`` with that key."""
    return join_skewed(queries, materialize(results), "query_key").select(
        "query_text", *columns
    )
