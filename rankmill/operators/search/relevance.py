"""Evaluate search quality against graded relevance judgments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, log1p, log2, max_by

from rankmill.functions.numbers import score_desc_order
from rankmill.functions.text import terms, trim_whitespace
from rankmill.operators.grouping import top_k
from rankmill.operators.search.index import SearchIndex
from rankmill.operators.search.matching import HITS_PER_QUERY
from rankmill.operators.skew import join_skewed, join_sparse
from rankmill.runtime.scratch import materialize

_PAIR_KEYS = ["query_text", "article_id"]


def build_graded_pairs(grades: DataFrame, index: SearchIndex) -> DataFrame:
    """Materialize the latest valid grade for each query-article pair, enriched with features from the index.

    ``first_grade_id`` identifies the pair's earliest valid row. ``held_terms``, ``text_score`` and ``log_tf`` are
    aggregated over the ``query_terms`` that occur in the article.
    """
    latest = (
        grades.withColumn("query_text", trim_whitespace("query_text"))
        .filter("grade BETWEEN 0 AND 3 AND query_text != ''")
        .groupBy(*_PAIR_KEYS)
        .agg(
            max_by("grade", "grade_id").alias("grade"),
            F.min("grade_id").alias("first_grade_id"),
        )
    )
    pairs = materialize(
        join_sparse(latest, index.docs, "article_id").withColumn(
            "query_terms", terms("query_text")
        )
    )
    pair_terms = pairs.selectExpr(*_PAIR_KEYS, "explode(query_terms) AS term")
    pair_terms = materialize(
        join_sparse(pair_terms, index.terms.select("term", "idf"), "term")
    )
    match_features = (
        join_skewed(
            index.postings.select("article_id", "term", "tf"),
            pair_terms,
            ["article_id", "term"],
        )
        .groupBy(*_PAIR_KEYS)
        .agg(
            count("*").alias("held_terms"),
            F.sum(col("tf") * col("idf")).alias("text_score"),
            F.sum(log1p("tf")).alias("log_tf"),
        )
    )
    return materialize(
        pairs.join(match_features, _PAIR_KEYS, "left").fillna(
            0, ["held_terms", "text_score", "log_tf"]
        )
    )


def compute_ndcg(pairs: DataFrame, k: int = HITS_PER_QUERY) -> DataFrame:
    """Compute NDCG@k per query from ``build_graded_pairs``, with PageRank (``ndcg``) and without (``ndcg_text``)."""
    pairs = pairs.selectExpr(
        "*", "held_terms > 0 AND held_terms = size(query_terms) AS is_match"
    )
    scores = pairs.selectExpr(
        *_PAIR_KEYS,
        "grade",
        "is_match",
        "stack(3, 'ranked', page_rank * text_score, 'text', text_score, 'ideal', double(grade)) AS (ordering, value)",
    ).filter("is_match OR ordering = 'ideal'")
    gain = (F.pow(2.0, "grade") - 1) / log2(col("position") + 1)
    dcgs = (
        F.sum(gain * (col("ordering") == name).cast("int")).alias(name)
        for name in ("ranked", "text", "ideal")
    )
    top_results = top_k(
        scores, ["query_text", "ordering"], score_desc_order("value", "article_id"), k
    )
    counts = pairs.groupBy("query_text").agg(
        count("*").alias("graded"), count_if("is_match").alias("matched")
    )
    return counts.join(
        top_results.groupBy("query_text").agg(*dcgs), "query_text"
    ).selectExpr(
        *counts.columns,
        "try_divide(ranked, ideal) AS ndcg",
        "try_divide(text, ideal) AS ndcg_text",
    )
