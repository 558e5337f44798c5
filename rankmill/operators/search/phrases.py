"""Token sequence matching over article text, for phrase queries and unlinked title mentions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    count,
    explode,
    struct,
)

from rankmill.functions.text import split_query_key, tokens
from rankmill.operators.search.index import inverse_document_frequency
from rankmill.operators.search.matching import (
    HITS_PER_QUERY,
    select_top_hits,
    filter_postings_by_terms,
)
from rankmill.operators.search.queries import join_results_to_queries
from rankmill.operators.skew import (
    fits_broadcast,
    join_shuffled,
    join_skewed,
    apply_bloom_filter,
)
from rankmill.runtime.scratch import materialize, materialize_with_metrics


def as_phrase(text_column: str) -> Column:
    """Tokenize the text and join the tokens with spaces, preserving their order."""
    return array_join(tokens(text_column), " ")


def find_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Count phrase occurrences per article, returning ``(article_id, phrase, occurrences)``.

    Both inputs must be materialized: ``texts`` with a ``tokens`` column, and ``phrases`` with distinct, non-empty
    ``phrase`` values.

    Every unigram and bigram is joined against the phrase prefixes, which fully resolves phrases of one or two
    tokens. For longer phrases the join yields the candidate lengths to slice at that position, so each position is
    checked once per length, regardless of how many phrases share the prefix.
    """
    prefixes = phrases.selectExpr(
        "substring_index(phrase, ' ', 2) AS opening",
        "size(split(phrase, ' ')) AS length",
    )
    ngrams = texts.selectExpr(
        "article_id", "tokens", "posexplode(tokens) AS (place, word)"
    ).selectExpr(
        "article_id",
        "place",
        "stack(2, word, concat(word, ' ', get(tokens, place + 1))) AS opening",
    )
    prefixes = materialize(prefixes.distinct())
    if not fits_broadcast(prefixes):
        # Very few n-grams match a phrase prefix, so filter out the rest before the join shuffles them.
        ngrams = materialize(apply_bloom_filter(ngrams, prefixes, "opening"))
    prefix_matches = materialize(join_skewed(ngrams, prefixes, "opening"))
    candidate_spans = (
        prefix_matches.filter("length > 2")
        .groupBy("article_id")
        .agg(collect_list(struct("place", "length")).alias("cuts"))
    )
    candidate_phrases = (
        texts.join(candidate_spans, "article_id")
        .selectExpr("article_id", "tokens", "inline(cuts)")
        .filter("place + length <= size(tokens)")
        .selectExpr(
            "article_id", "array_join(slice(tokens, place + 1, length), ' ') AS phrase"
        )
    )
    matches = prefix_matches.filter("length <= 2").selectExpr(
        "article_id", "opening AS phrase"
    )
    matches = matches.unionByName(
        join_skewed(candidate_phrases, phrases.select("phrase"), "phrase", "left_semi")
    )
    return matches.groupBy("article_id", "phrase").agg(count("*").alias("occurrences"))


def search_phrases(
    queries: DataFrame, articles: DataFrame, ranks: DataFrame, k: int = HITS_PER_QUERY
) -> DataFrame:
    """Return the top ``k`` articles containing each query's tokens as an exact phrase, scored as in ``search``."""
    queries = queries.select("query_text", as_phrase("query_text").alias("query_key"))
    phrases = materialize(queries.selectExpr("query_key AS phrase").distinct()).filter(
        "phrase != ''"
    )
    ranked = articles.join(ranks, "article_id", "left").fillna(0, ["page_rank"])
    texts, corpus_metrics = materialize_with_metrics(
        ranked.select("article_id", "page_rank", tokens("body").alias("tokens")),
        articles=count("*"),
    )
    phrase_terms = explode(array_distinct(split_query_key("phrase"))).alias("term")
    term_scores = _compute_term_scores(
        texts, phrases.select(phrase_terms), corpus_metrics["articles"]
    )
    scored = (
        join_shuffled(
            find_phrases(texts, phrases).select("*", phrase_terms),
            term_scores,
            ["article_id", "term"],
        )
        .groupBy(col("phrase").alias("query_key"), "article_id", "occurrences")
        .agg(F.sum("score").alias("score"))
    )
    return join_results_to_queries(
        queries,
        select_top_hits(scored, k),
        "position",
        "article_id",
        "occurrences",
        "score",
    )


def find_unlinked_mentions(articles: DataFrame) -> DataFrame:
    """Return ``(source_id, target_id, mentions)`` for unlinked mentions of another article's unambiguous title."""
    texts = materialize(
        articles.select(
            "article_id",
            "links",
            as_phrase("title").alias("phrase"),
            tokens("body").alias("tokens"),
        )
    )
    unique_titles = materialize(
        texts.filter("phrase != ''")
        .groupBy("phrase")
        .agg(F.min("article_id").alias("target_id"), count("*").alias("bearers"))
        .filter("bearers = 1")
        .drop("bearers")
    )
    return (
        join_skewed(
            find_phrases(texts.select("article_id", "tokens"), unique_titles),
            unique_titles,
            "phrase",
        )
        .join(texts.select("article_id", "links"), "article_id")
        .filter("target_id != article_id AND NOT array_contains(links, target_id)")
        .selectExpr("article_id AS source_id", "target_id", "occurrences AS mentions")
    )


def _compute_term_scores(
    texts: DataFrame, query_terms: DataFrame, article_count: int
) -> DataFrame:
    """Return ``(article_id, term, score)`` for the query terms only, where the score is rank times TF-IDF weight."""
    occurrences = filter_postings_by_terms(
        texts.selectExpr("article_id", "page_rank", "explode(tokens) AS term"),
        query_terms,
    )
    postings = materialize(
        occurrences.groupBy("article_id", "page_rank", "term").agg(
            count("*").alias("tf")
        )
    )
    dictionary = (
        postings.groupBy("term")
        .agg(count("*").alias("df"))
        .select("term", inverse_document_frequency(article_count))
    )
    scores = join_skewed(postings, materialize(dictionary), "term")
    return scores.selectExpr("article_id", "term", "page_rank * tf * idf AS score")
