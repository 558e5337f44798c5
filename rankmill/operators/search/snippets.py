"""Extract the passage that best matches the query terms for each search hit."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    desc,
    explode,
    greatest,
    lit,
    posexplode,
    size,
    split,
)

from rankmill.functions.text import normalize_whitespace, split_query_key, tokens
from rankmill.operators.grouping import first_per_group
from rankmill.operators.search.index import SearchIndex
from rankmill.operators.search.matching import find_hits
from rankmill.operators.search.queries import join_results_to_queries
from rankmill.operators.skew import (
    join_many,
    join_skewed,
    semi_join_keys,
    repartition_if_small,
)
from rankmill.runtime.scratch import materialize

PASSAGE_WORDS = 20

_HIT_KEYS = ["query_key", "position", "article_id"]


def extract_snippets(
    queries: DataFrame,
    index: SearchIndex,
    articles: DataFrame,
    length: int = PASSAGE_WORDS,
) -> DataFrame:
    """Return ``(query_text, position, article_id, first_word, terms_shown, snippet)`` for every hit.

    Passages of ``length`` consecutive words are ranked by distinct terms matched, then by matching words, then by
    earliest start. Each matched article is split and tokenized once, regardless of how many queries return it.
    """
    hits = find_hits(queries, index)
    texts = semi_join_keys(articles.select("article_id", "body"), hits, "article_id")
    texts = materialize(
        texts.select(
            "article_id", split(normalize_whitespace("body"), " ").alias("words")
        )
    )
    term_positions = (
        repartition_if_small(texts, "article_id")
        .select("article_id", posexplode("words").alias("place", "word"))
        .select("article_id", "place", explode(tokens("word")).alias("term"))
    )
    query_terms = materialize(
        hits.select(*_HIT_KEYS, explode(split_query_key("query_key")).alias("term"))
    )
    # The best passage starts the text or ends on a matching word; otherwise an earlier one would score at least as well.
    passage_window = (
        Window.partitionBy(*_HIT_KEYS).orderBy("place").rangeBetween(1 - length, 0)
    )
    passages = join_many(term_positions, query_terms, ["article_id", "term"]).select(
        *_HIT_KEYS,
        greatest(col("place") + 2 - length, lit(1)).alias("first_word"),
        size(collect_set("term").over(passage_window)).alias("terms_shown"),
        size(collect_set("place").over(passage_window)).alias("words_shown"),
    )
    best = materialize(
        first_per_group(
            passages,
            _HIT_KEYS,
            [desc("terms_shown"), desc("words_shown"), "first_word"],
        )
    )
    snippet = array_join(F.slice("words", col("first_word"), length), " ")
    snippets = (
        join_skewed(best, texts, "article_id")
        .withColumn("snippet", snippet)
        .drop("words")
    )
    return join_results_to_queries(
        queries,
        snippets,
        "position",
        "article_id",
        "first_word",
        "terms_shown",
        "snippet",
    )
