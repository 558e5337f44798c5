"""Learning-to-rank model that fits text, title and PageRank weights to graded relevance judgments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, col, greatest, lit, log1p, size

from rankmill.functions.text import terms
from rankmill.models.linear import fit_regression, is_held_out
from rankmill.operators.search.index import SearchIndex
from rankmill.operators.search.relevance import build_graded_pairs
from rankmill.operators.skew import join_skewed
from rankmill.runtime.scratch import materialize


def score_graded_pairs(grades: DataFrame, index: SearchIndex) -> DataFrame:
    """Return ``(query_text, article_id, grade, held_out, model_score)``, holding out whole queries by first grade id."""
    pairs = build_graded_pairs(grades, index)
    query_split = materialize(
        pairs.groupBy("query_text").agg(is_held_out(F.min("first_grade_id")))
    )
    pairs = join_skewed(pairs, query_split, "query_text")
    predicted_grade = fit_regression(
        pairs.filter("NOT held_out"), _feature_columns(index.articles), col("grade")
    )
    return pairs.select(
        "query_text",
        "article_id",
        "grade",
        "held_out",
        predicted_grade.alias("model_score"),
    )


def _feature_columns(article_count: int) -> list[Column]:
    query_size = greatest(size("query_terms"), lit(1))
    return [
        col("held_terms") / query_size,
        col("held_terms") == query_size,
        log1p("text_score"),
        col("log_tf") / query_size,
        size(array_intersect("query_terms", terms("title"))) / query_size,
        log1p(col("page_rank") * article_count),
        log1p("token_count"),
    ]
