"""Inverted index mapping each term to the articles that contain it, with TF-IDF weights."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    length,
    lit,
    ln,
    log2,
    size,
)

from rankmill.functions.arrays import array_sum
from rankmill.functions.numbers import score_desc_order
from rankmill.functions.text import term_counts
from rankmill.operators.grouping import top_k
from rankmill.operators.skew import fits_broadcast, join_skewed
from rankmill.runtime.scratch import materialize, materialize_with_metrics
from rankmill.sources.tables import broadcast_limit

DOC_COLUMNS = [
    "article_id",
    "page_rank",
    "has_rank",
    "title",
    "token_count",
    "term_count",
]
POSTING_COLUMNS = [
    "term",
    "tf",
    "article_id",
    "page_rank",
    "token_count",
    "top_tf",
    "band",
]
BASE_POSTING_COLUMNS = ["term", "tf", "article_id", "top_tf"]

# Band for unranked articles; 2 ** _MIN_BAND underflows to 0.
_MIN_BAND = -2000

# Upper bounds on term length and dictionary row size for ordinary words.
_MAX_WORD_LENGTH = 32
_WORD_ROW_BYTES = 64


@dataclass(frozen=True)
class SearchIndex:
    """Materialized document, posting and term tables, plus corpus totals.

    ``postings`` has one row per term and article, never a list per term. It denormalizes the article's rank, length
    and maximum term frequency (``top_tf``); see also ``with_band``. A saved index stores rank and length only in
    ``docs`` and joins them to ``stored_postings`` on demand. ``terms`` is the term dictionary.
    """

    docs: DataFrame
    postings: DataFrame
    terms: DataFrame
    articles: int
    tokens: int
    stored_postings: DataFrame | None = None

    @property
    def bare_postings(self) -> DataFrame:
        """Postings with at least ``BASE_POSTING_COLUMNS``, read without joining ``docs``."""
        return self.postings if self.stored_postings is None else self.stored_postings

    def weighted_postings(self, bare: bool = False) -> DataFrame:
        """Return the postings (``bare_postings`` if ``bare``) with ``df`` and ``weight = tf * ln(N / df)``.

        A few terms account for most postings. If the dictionary is too large to broadcast, the common terms that
        fit are still broadcast, and only the remaining postings are shuffled.
        """
        postings, columns = (
            (self.bare_postings, BASE_POSTING_COLUMNS)
            if bare
            else (self.postings, POSTING_COLUMNS)
        )
        if "weight" in postings.columns:
            return postings
        postings = postings.select(*columns)
        terms = self.terms.select("term", "df", "idf")
        max_broadcast_terms = broadcast_limit(terms.sparkSession) // _WORD_ROW_BYTES
        if fits_broadcast(terms) or max_broadcast_terms <= 0:
            joined = join_skewed(postings, terms, "term")
        else:
            # Document frequencies sum to at most the token count, so fewer than ``max_broadcast_terms`` terms qualify.
            is_common = (col("df") > self.tokens / max_broadcast_terms) & (
                length("term") <= _MAX_WORD_LENGTH
            )
            common_terms = broadcast(terms.filter(is_common))
            remaining_postings = postings.join(common_terms, "term", "left_anti")
            joined = postings.join(common_terms, "term").unionByName(
                join_skewed(remaining_postings, terms, "term")
            )
        return joined.selectExpr(*columns, "df", "tf * idf AS weight")


def assemble_index(
    docs: DataFrame,
    bare: DataFrame,
    terms: DataFrame,
    article_count: int,
    token_count: int,
) -> SearchIndex:
    """Build an index from postings with ``BASE_POSTING_COLUMNS``, joining article ranks and lengths from ``docs``."""
    joined = with_band(
        bare.join(docs.select("article_id", "page_rank", "token_count"), "article_id")
    )
    postings = joined.select(
        *POSTING_COLUMNS, *bare.drop(*BASE_POSTING_COLUMNS).columns
    )
    return SearchIndex(docs, postings, terms, article_count, token_count, bare)


def inverse_document_frequency(article_count: int | Column) -> Column:
    """Return the unsmoothed inverse document frequency, ``ln(article_count / df)``, as ``idf``."""
    return ln(article_count / col("df")).alias("idf")


def count_terms(articles: DataFrame) -> DataFrame:
    """Replace ``body`` with its term ``counts``, and add ``token_count``, ``term_count`` and ``top_tf``."""
    stat_columns = {
        "token_count": array_sum("counts.tf", "bigint"),
        "term_count": size("counts").cast("bigint"),
        "top_tf": coalesce(array_max("counts.tf"), lit(0)),
    }
    return (
        articles.withColumn("counts", term_counts("body"))
        .withColumns(stat_columns)
        .drop("body")
    )


def compute_article_stats(
    articles: DataFrame, ranks: DataFrame | None = None
) -> DataFrame:
    """Return ``DOC_COLUMNS`` and the ``count_terms`` columns for each article. Missing ranks default to 0."""
    return count_terms(
        with_ranks(articles.select("article_id", "title", "body"), ranks)
    )


def with_ranks(df: DataFrame, ranks: DataFrame | None) -> DataFrame:
    """Add each article's ``page_rank`` (0 if missing) and a ``has_rank`` flag."""
    if ranks is None:
        ranked = df.selectExpr("*", "double(NULL) AS page_rank")
    else:
        ranked = df.join(ranks.select("article_id", "page_rank"), "article_id", "left")
    return ranked.withColumn("has_rank", isnotnull("page_rank")).fillna(
        0, ["page_rank"]
    )


def build_postings(article_stats: DataFrame) -> DataFrame:
    """Build postings with ``POSTING_COLUMNS`` from the materialized output of ``compute_article_stats``."""
    return with_band(article_stats).select(inline("counts"), *POSTING_COLUMNS[2:])


def with_band(df: DataFrame, max_tf_column: str = "top_tf") -> DataFrame:
    """Add ``band`` such that ``page_rank * max_tf_column <= 2 ** band``, which bounds the article's scores."""
    band = ceil(log2(col("page_rank") * col(max_tf_column)))
    return df.withColumn("band", coalesce(band, lit(_MIN_BAND)).cast("int"))


def partition_for_lookup(postings: DataFrame) -> DataFrame:
    """Sort postings for writing, so each file covers a narrow term range and a common term spans several files."""
    return postings.orderBy("term", "article_id")


def build_term_dictionary(postings: DataFrame, article_count: int) -> DataFrame:
    """Compute each term's document frequency, total and maximum term frequency, and IDF."""
    counts = postings.groupBy("term").agg(
        count("*").alias("df"),
        F.sum("tf").alias("occurrences"),
        F.max("tf").alias("max_tf"),
    )
    return counts.select("*", inverse_document_frequency(article_count))


def corpus_totals() -> dict[str, Column]:
    """Return the aggregate expressions over ``docs`` that compute the ``SearchIndex`` corpus totals."""
    return {"articles": count("*"), "tokens": coalesce(F.sum("token_count"), lit(0))}


def build_index(articles: DataFrame, ranks: DataFrame | None = None) -> SearchIndex:
    """Index the article bodies. Each is tokenized once, and only the dictionary's partial counts are shuffled."""
    article_stats, totals = materialize_with_metrics(
        compute_article_stats(articles, ranks), **corpus_totals()
    )
    postings = build_postings(article_stats)
    terms = materialize(build_term_dictionary(postings, totals["articles"]))
    return SearchIndex(article_stats.select(*DOC_COLUMNS), postings, terms, **totals)


def extract_keywords(index: SearchIndex, k: int = 5) -> DataFrame:
    """Return the top ``k`` terms per article by TF-IDF weight."""
    weights = index.weighted_postings().select("article_id", "term", "tf", "weight")
    top_terms = top_k(weights, ["article_id"], score_desc_order("weight", "term"), k)
    return top_terms.select("article_id", "position", "term", "tf", "weight")


def summarize_terms(postings: DataFrame, docs: DataFrame) -> DataFrame:
    """Aggregate ``(term, article_id, weight)`` postings by term: count, ID range, total weight and maximum score."""
    return (
        postings.join(docs, "article_id")
        .groupBy("term")
        .agg(
            count("*").alias("postings"),
            F.min("article_id").alias("min_id"),
            F.max("article_id").alias("max_id"),
            F.sum("weight").alias("weight_sum"),
            F.max(col("page_rank") * col("weight")).alias("best_score"),
        )
    )
