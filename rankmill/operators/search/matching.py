"""Batch conjunctive (AND) search: find the articles containing all query terms and select the top hits.

An article's score is its rank times the sum of its weights for the query terms.
"""

import math
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    size,
    try_divide,
)

from rankmill.functions.arrays import array_sum
from rankmill.functions.numbers import TIE_LOWER_BOUND_FACTOR, score_desc_order
from rankmill.operators.grouping import top_k, union_all
from rankmill.operators.search.index import SearchIndex
from rankmill.operators.search.queries import SearchPlan, plan_searches
from rankmill.operators.search.sharded import best_with_all_terms, count_in_shards
from rankmill.operators.shards import MIN_SHARD_ROWS, shard_count
from rankmill.operators.skew import (
    fits_broadcast,
    join_many,
    join_shuffled,
    join_skewed,
)
from rankmill.runtime.scratch import materialize, materialize_with_metrics

HITS_PER_QUERY = 10

# Factor by which the posting list scan depth grows with each pass of a pruned search.
_DEPTH_GROWTH_FACTOR = 16

# Factor by which the article sample grows with each pass of a sharded search.
_SAMPLE_GROWTH_FACTOR = 8


def match_all_terms(
    searches: DataFrame, postings: DataFrame, extra_join_keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``(query_key, article_id, text_score, score)`` for every match of the materialized searches.

    Candidates come only from each search's rarest term, which avoids join fan-out on common terms. The remaining
    terms are looked up by article and term. Searches and postings must also match on ``extra_join_keys``.
    """
    keyed_searches = searches.filter("terms[0].df > 0").selectExpr(
        "*", "terms[0].term AS term"
    )
    join_keys = ["term", *extra_join_keys]
    single_term = keyed_searches.filter("size(terms) = 1")
    multi_term = keyed_searches.filter("size(terms) > 1")

    def find_candidates(
        join_fn: Callable[..., DataFrame], search_subset: DataFrame, *columns: str
    ) -> DataFrame:
        joined = join_fn(
            postings.select(*join_keys, "tf", "article_id", "page_rank"),
            search_subset,
            join_keys,
        )
        return joined.selectExpr(
            "query_key",
            "article_id",
            "page_rank",
            "tf * terms[0].idf AS text_score",
            *columns
        )

    other_terms = "inline(slice(terms, 2, size(terms)))"
    probes = find_candidates(
        join_many, multi_term, "size(terms) - 1 AS others", other_terms
    )
    lookup_terms = multi_term.drop("term").selectExpr("*", other_terms)
    lookup_postings = filter_postings_by_terms(
        postings, lookup_terms, ["term", *extra_join_keys]
    ).select("article_id", "term", "tf")
    multi_term_matches = (
        join_shuffled(probes, lookup_postings, ["article_id", "term"])
        .groupBy("query_key", "article_id", "page_rank", "text_score", "others")
        .agg(
            count("*").alias("held"),
            F.sum(col("tf") * col("idf")).alias("other_weights"),
        )
        .filter("held = others")
        .selectExpr(
            "query_key",
            "article_id",
            "page_rank",
            "text_score + other_weights AS text_score",
        )
    )
    matches = find_candidates(join_skewed, single_term).union(multi_term_matches)
    return matches.selectExpr(
        "query_key", "article_id", "text_score", "page_rank * text_score AS score"
    )


def count_matches(plan: SearchPlan) -> DataFrame:
    """Return ``(query_key, matches)`` for searches with matches. Single-term counts come from the term dictionary."""
    single_term_counts = plan.table.filter("size(terms) = 1").selectExpr(
        "query_key", "terms[0].df AS matches"
    )
    multi_term = plan.table.filter("size(terms) > 1 AND terms[0].df > 0")
    return single_term_counts.union(
        count_in_shards(multi_term, plan.postings, plan.size)
    )


def filter_postings_by_terms(
    postings: DataFrame, query_terms: DataFrame, join_keys: Sequence[str] = ("term",)
) -> DataFrame:
    """Filter postings to the terms in ``query_terms``, which must come directly from a materialized table."""
    terms = query_terms.select(*join_keys).distinct()
    if fits_broadcast(query_terms):
        return postings.join(broadcast(terms), list(join_keys), "left_semi")
    return join_skewed(postings, materialize(terms), join_keys, "left_semi")


def select_top_hits(matches: DataFrame, k: int = HITS_PER_QUERY) -> DataFrame:
    """Return the top ``k`` matches per search by ``score``, with their ``position``. Ties are broken by article ID."""
    return top_k(matches, ["query_key"], score_desc_order("score", "article_id"), k)


def find_hits(
    queries: DataFrame,
    index: SearchIndex,
    k: int = HITS_PER_QUERY,
    budget: int | None = None,
) -> DataFrame:
    """Return materialized hits ``(query_key, article_id, score, position)`` for each distinct query key.

    ``budget`` is passed to ``find_exact_hits`` and defaults to the corpus token count.
    """
    return find_exact_hits(
        plan_searches(queries, index), k, index.tokens if budget is None else budget
    ).drop("text_score")


def find_exact_hits(plan: SearchPlan, k: int, budget: int) -> DataFrame:
    """Compute and materialize the exact top ``k`` hits per search, as ranked by ``select_top_hits``.

    A join is used when there are few postings and the candidate count exceeds neither ``budget`` nor the posting
    count. Otherwise the candidate count grows with queries times articles, so sharded scoring is used instead.
    Both strategies give the same result.
    """
    if plan.candidates <= min(budget, plan.size) and plan.size <= MIN_SHARD_ROWS:
        return materialize(
            select_top_hits(match_all_terms(plan.table, plan.stored_postings), k)
        )
    rows, row_count = plan.postings, plan.size
    if plan.ranks is not None:
        rows = union_all([rows, plan.ranks])
        row_count = row_count + plan.ranks.count()
    return _find_hits_by_shard(plan.table.filter("terms[0].df > 0"), rows, row_count, k)


def find_hits_with_pruning(
    plan: SearchPlan, k: int, first_depth: float, pruning_factor: float = 1.0
) -> DataFrame:
    """Score candidates in descending band order, stopping once no remaining article can enter the top ``k``.

    An article's score is at most ``2 ** band`` times the sum of the search's IDFs. Each pass scans the next bands
    for every active search, up to a total of about ``depth`` postings of its rarest term. The band is part of the
    join key, so other postings are never joined. Results are exact unless ``pruning_factor`` exceeds 1, which allows
    skipping articles that could outscore a hit by at most that factor.
    """
    postings = plan.stored_postings
    bands = _bands_descending(postings)

    def select_bands(min_depth: float, max_depth: float) -> Column:
        def should_scan(entry: Column) -> Column:
            postings_above = entry.share_above * col("terms")[0].df
            return (
                (postings_above >= min_depth)
                & (postings_above < max_depth)
                & (2**entry.band >= col("bar"))
            )

        return F.filter(bands, should_scan).band

    threshold = try_divide(
        col("score") * (pruning_factor * TIE_LOWER_BOUND_FACTOR), array_sum("terms.idf")
    )
    active_searches = plan.table.filter("terms[0].df > 0").withColumn("bar", lit(0.0))
    hits, scanned_depth, depth = [], 0.0, first_depth
    while True:
        search_bands = materialize(
            active_searches.withColumn(
                "band", explode(select_bands(scanned_depth, depth))
            )
        )
        matches = match_all_terms(search_bands, postings, ["band"])
        hits = [
            materialize(
                select_top_hits(union_all([matches, *hits]).drop("position"), k)
            )
        ]
        kth_hits = hits[0].filter(col("position") == k).select("query_key", "score")
        active_searches = active_searches.join(
            kth_hits, "query_key", "left"
        ).withColumn("bar", coalesce(threshold, lit(0.0)))
        active_searches, metrics = materialize_with_metrics(
            active_searches.filter(size(select_bands(depth, math.inf)) > 0).drop(
                "score"
            ),
            searches=count("*"),
        )
        if not metrics["searches"]:
            return hits[0]
        scanned_depth = depth
        depth = depth * max(_DEPTH_GROWTH_FACTOR, plan.count / metrics["searches"])


def _find_hits_by_shard(
    searches: DataFrame,
    rows: DataFrame,
    row_count: int,
    k: int,
    sample_modulus: int = 1,
) -> DataFrame:
    """Materialize the top ``k`` hits per search from ``rows``, which cover about 1 in ``sample_modulus`` articles.

    Without a threshold, every shard emits up to ``k`` hits per search. When there are many shards, a sample of the
    articles is searched first and its ``k``-th score becomes the threshold for the rest. This keeps the number of
    emitted hits roughly constant regardless of corpus size.
    """
    spark, prior_hits = rows.sparkSession, []
    if shard_count(spark, row_count) > 2 * shard_count(
        spark, row_count // _SAMPLE_GROWTH_FACTOR
    ):
        is_sampled = (
            pmod(F.hash("article_id"), lit(sample_modulus * _SAMPLE_GROWTH_FACTOR)) == 0
        )
        sample_hits = _find_hits_by_shard(
            searches,
            rows.filter(is_sampled),
            row_count // _SAMPLE_GROWTH_FACTOR,
            k,
            sample_modulus * _SAMPLE_GROWTH_FACTOR,
        )
        threshold = (col("score") * TIE_LOWER_BOUND_FACTOR).alias("least_score")
        searches = searches.join(
            sample_hits.filter(col("position") == k).select("query_key", threshold),
            "query_key",
            "left",
        )
        rows = rows.filter(~is_sampled)
        prior_hits = [sample_hits.drop("position")]
    return materialize(
        select_top_hits(
            union_all([best_with_all_terms(searches, rows, row_count, k), *prior_hits]),
            k,
        )
    )


def _bands_descending(postings: DataFrame) -> Column:
    """Return a literal array of bands in descending order, each with the fraction of postings in higher bands.

    The range of a double limits the array to about 2,100 bands.
    """
    bands, counts = zip(
        *sorted(postings.groupBy("band").count().collect() or [(0, 1)], reverse=True)
    )
    fractions_above = [
        count_above / sum(counts) for count_above in accumulate(counts[:-1], initial=0)
    ]
    return arrays_zip(
        lit(list(bands)).alias("band"), lit(fractions_above).alias("share_above")
    )
