"""BM25 search: match any query term and normalize scores by article length."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    log1p,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from rankmill.functions.arrays import array_sum
from rankmill.functions.numbers import TIE_LOWER_BOUND_FACTOR, score_desc_order
from rankmill.operators.grouping import top_k, union_all
from rankmill.operators.search.index import SearchIndex
from rankmill.operators.search.matching import HITS_PER_QUERY, select_top_hits
from rankmill.operators.search.queries import (
    join_results_to_queries,
    look_up_terms,
    explode_query_terms,
)
from rankmill.operators.search.sharded import best_with_any_term
from rankmill.operators.skew import join_many, join_shuffled, join_skewed
from rankmill.runtime.scratch import materialize, materialize_with_metrics

# BM25 parameters k1 and b.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75

# Number of bands used to bucket a term's gains (score contributions), from 0 to its maximum.
_GAIN_BANDS = 32


def bm25_search(
    queries: DataFrame, index: SearchIndex, k: int = HITS_PER_QUERY
) -> DataFrame:
    """Return the exact top ``k`` articles per query: ``(query_text, position, article_id, matched_terms, score)``.

    When queries rarely share terms, they are joined with the postings. Otherwise the candidate count grows with
    queries times articles, so sharded scoring is used instead. Both strategies give the same result.
    """
    query_terms = explode_query_terms(queries)
    gains, gain_metrics = materialize_with_metrics(
        compute_term_gains(index, query_terms), size=count("*")
    )
    searches, search_metrics = materialize_with_metrics(
        look_up_terms(queries, index.terms),
        probes=F.sum(array_sum("terms.df", "bigint") * size("terms")),
    )
    if (search_metrics["probes"] or 0) <= index.tokens:
        scored = _score_by_join(query_terms, gains, k)
    else:
        scored = best_with_any_term(searches, gains, gain_metrics["size"], k)
    return join_results_to_queries(
        queries,
        select_top_hits(scored, k),
        "position",
        "article_id",
        "matched_terms",
        "score",
    )


def _score_by_join(query_terms: DataFrame, gains: DataFrame, k: int) -> DataFrame:
    """Return ``(query_key, article_id, matched_terms, score)`` for articles that could be in the top ``k``.

    Each candidate is scored on the term that selected it plus all terms with a lower maximum gain. If several terms
    select the same article, the one with the highest maximum gain yields the full score, which is also the largest.
    """
    candidate_keys = ["query_key", "place", "article_id"]
    candidates = select_candidates_by_band(query_terms, gains, k).filter("gain >= need")
    probes = candidates.select(*candidate_keys, explode("weaker").alias("term"))
    scored = (
        union_all([candidates, join_shuffled(probes, gains, ["article_id", "term"])])
        .groupBy(*candidate_keys)
        .agg(
            count("*").cast("int").alias("matched_terms"), F.sum("gain").alias("score")
        )
    )
    return (
        top_k(
            scored, ["query_key", "place"], score_desc_order("score", "article_id"), k
        )
        .groupBy("query_key", "article_id")
        .agg(
            F.max("matched_terms").alias("matched_terms"), F.max("score").alias("score")
        )
    )


def compute_term_gains(index: SearchIndex, query_terms: DataFrame) -> DataFrame:
    """Return ``(term, article_id, gain)``: each query term's score contribution to each article containing it."""
    df, tf = col("df"), col("tf")
    idf = log1p((index.articles - df + 0.5) / (df + 0.5)).alias("rarity")
    term_idfs = index.terms.join(
        query_terms.select("term").distinct(), "term", "left_semi"
    ).select("term", idf)
    relative_length = col("token_count") / (
        index.tokens / index.articles if index.tokens else 1.0
    )
    saturated_tf = (
        (SATURATION + 1)
        * tf
        / (tf + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * relative_length))
    )
    postings = join_skewed(index.postings, materialize(term_idfs), "term")
    return postings.select(
        "term", "article_id", (col("rarity") * saturated_tf).alias("gain")
    )


def select_candidates_by_band(
    query_terms: DataFrame, gains: DataFrame, k: int
) -> DataFrame:
    """Select the postings that could produce a top ``k`` hit for each query, using MaxScore-style pruning.

    ``place`` is the term's index in ascending order of maximum gain, and ``weaker`` lists the terms before it.

    Scoring every match would replicate a common term's postings for each query that uses it. Instead, the ``k``-th
    highest gain of a single term sets a score threshold (``bar``). An article is a candidate only if the gain of one
    of its terms, plus the maximum gains of all ``weaker`` terms, meets that threshold. The gain's band is part of
    the join key, so a query is never joined with postings in bands below its minimum required gain (``need``).
    """
    kth_gain = (
        F.max(when(col("position") == k, col("gain")).otherwise(0.0))
        * TIE_LOWER_BOUND_FACTOR
    )
    top_gains = top_k(gains, ["term"], [desc("gain")], k)
    bounds = materialize(
        top_gains.groupBy("term").agg(
            F.max("gain").alias("best"), kth_gain.alias("kth")
        )
    )
    lower_gain_terms = F.slice("terms", 1, "place")
    thresholds = (
        join_skewed(query_terms, bounds, "term")
        .groupBy("query_key")
        .agg(
            F.max("kth").alias("bar"),
            sort_array(collect_list(struct("best", "term"))).alias("terms"),
        )
        .selectExpr("*", "posexplode(terms) AS (place, entry)")
        .withColumns(
            {
                "need": col("bar") - array_sum(lower_gain_terms.best),
                "weaker": lower_gain_terms.term,
            }
        )
        .select("query_key", "place", "entry.*", "need", "weaker")
        .filter("need <= best")
    )
    thresholds = thresholds.withColumn(
        "band", explode(sequence(_band("need"), lit(_GAIN_BANDS)))
    )
    banded_gains = join_skewed(gains, bounds, "term").select(
        "term", "article_id", "gain", _band("gain").alias("band")
    )
    return join_many(banded_gains, materialize(thresholds), ["term", "band"])


def _band(gain_column: str) -> Column:
    return floor(_GAIN_BANDS * (greatest(gain_column, lit(0.0)) / col("best")))
