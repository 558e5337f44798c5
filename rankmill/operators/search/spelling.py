"""Spelling suggestions for query terms that are missing from the index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, expr, length, min_by, struct

from rankmill.functions.text import terms
from rankmill.operators.request_log import deduplicate_requests
from rankmill.operators.skew import join_skewed, repartition_if_small
from rankmill.runtime.scratch import materialize

# Edit variants of a term, with '?' as a single-character wildcard. Terms never contain a literal '?'.
_IDENTITY_EXPR = "array(term)"
_SUBSTITUTIONS_EXPR = (
    "transform(sequence(1, length(term)), place -> overlay(term, '?', place, 1))"
)
_INSERTIONS_EXPR = (
    "transform(sequence(1, length(term) + 1), place -> overlay(term, '?', place, 0))"
)
_DELETIONS_EXPR = (
    "transform(sequence(1, length(term)), place -> overlay(term, '', place, 1))"
)


def suggest_spellings(requests: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return each unknown query term with its request count and the most common indexed term at edit distance 1.

    Terms are joined on wildcard variants instead of being compared pairwise. A variant matches at most one indexed
    term per letter of the alphabet, so the join stays linear.
    """
    query_counts = (
        deduplicate_requests(requests, "query_text").groupBy("query_text").count()
    )
    query_terms = query_counts.withColumn("term", explode(terms("query_text")))
    unknown = (
        query_terms.groupBy("term")
        .agg(F.sum("count").alias("requests"))
        .join(dictionary, "term", "left_anti")
    )
    unknown = materialize(unknown)
    # Skip terms with no counterpart of similar length, to avoid generating many long variants for pasted blobs.
    lengths = materialize(
        _get_candidate_lengths(unknown).intersect(_get_candidate_lengths(dictionary))
    )

    def explode_variants(terms_df: DataFrame, *variant_exprs: str) -> DataFrame:
        comparable = join_skewed(
            terms_df.withColumn("length", length("term")),
            lengths,
            "length",
            "left_semi",
        )
        return comparable.withColumn("form", explode(concat(*map(expr, variant_exprs))))

    query_variants = materialize(
        explode_variants(
            unknown, _SUBSTITUTIONS_EXPR, _INSERTIONS_EXPR, _DELETIONS_EXPR
        ).select("form", "term")
    )
    index_variants = explode_variants(
        repartition_if_small(dictionary.select("term", "df"), "term"),
        _IDENTITY_EXPR,
        _SUBSTITUTIONS_EXPR,
    )
    suggestions = (
        join_skewed(
            index_variants.selectExpr("form", "term AS suggestion", "df"),
            query_variants,
            "form",
        )
        .groupBy("term")
        .agg(
            min_by("suggestion", struct(-col("df"), "suggestion")).alias("suggestion"),
            F.max("df").alias("suggestion_df"),
        )
    )
    return unknown.join(suggestions, "term", "left")


def _get_candidate_lengths(terms_df: DataFrame) -> DataFrame:
    return terms_df.selectExpr(
        "explode(sequence(length(term) - 1, length(term) + 1)) AS length"
    ).distinct()
