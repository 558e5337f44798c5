"""Profiling and data quality reports for a delivered corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    lit,
    min_by,
    posexplode_outer,
    sha2,
    size,
    struct,
    unhex,
)

from rankmill.functions.text import tokens
from rankmill.operators.corpus.articles import (
    keep_latest_line_per_id,
    parse_valid_lines,
)
from rankmill.operators.graph.links import find_broken_links, raw_link_targets
from rankmill.operators.grouping import union_all
from rankmill.runtime.scratch import materialize

# HyperLogLog sketches with 2^13 registers have a standard error of about 1.2%.
_SKETCH_BITS = 13


def summarize_corpus_quality(lines: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return one row counting all lines and link entries by outcome, plus unranked articles and stale ranks."""
    valid_lines = materialize(
        parse_valid_lines(lines).select(
            "article_id",
            "line_id",
            (col("title") == "").alias("no_title"),
            (col("body") == "").alias("no_text"),
            "link_entries",
            size("links").alias("integers"),
            size(array_distinct("links")).alias("ids"),
            raw_link_targets(),
        )
    )
    articles = materialize(keep_latest_line_per_id(valid_lines))
    partial_counts = union_all(
        [
            lines.selectExpr("count(*) AS total_lines"),
            valid_lines.selectExpr("count(*) AS valid"),
            articles.selectExpr(
                "count(*) AS articles",
                "count_if(no_title) AS empty_titles",
                "count_if(no_text) AS empty_texts",
                "sum(link_entries - integers) AS non_integer_links",
                "sum(integers - ids) AS repeated_links",
                "sum(ids - size(wanted)) AS self_links",
                "sum(size(wanted)) AS wanted",
            ),
            find_broken_links(articles, articles).selectExpr(
                "count(*) AS broken_links"
            ),
            articles.join(ranks, "article_id", "full").selectExpr(
                "count_if(page_rank IS NULL) AS unranked_articles",
                "count_if(line_id IS NULL) AS stale_ranks",
            ),
        ]
    )
    totals = partial_counts.groupBy().sum().toDF(*partial_counts.columns).fillna(0)
    return totals.selectExpr(
        "total_lines",
        "total_lines - valid AS rejected_lines",
        "valid - articles AS superseded_lines",
        "articles",
        "empty_titles",
        "empty_texts",
        "non_integer_links",
        "repeated_links",
        "self_links",
        "broken_links",
        "wanted - broken_links AS kept_links",
        "unranked_articles",
        "stale_ranks",
    )


def find_duplicate_ids(lines: DataFrame) -> DataFrame:
    """Find ids on multiple valid lines; one variant means exact duplicates. Uses SHA-256 to avoid shuffling the text."""
    return (
        parse_valid_lines(lines)
        .groupBy(
            "article_id", "file_name", unhex(sha2("line_text", 256)).alias("variant")
        )
        .agg(
            count("*").alias("copies"),
            F.min("line_id").alias("first"),
            F.max("line_id").alias("last"),
        )
        .groupBy("article_id")
        .agg(
            F.sum("copies").alias("line_count"),
            count_distinct("variant").alias("variants"),
            count_distinct("file_name").alias("file_count"),
            F.min("first").alias("first_line_id"),
            F.max("last").alias("kept_line_id"),
        )
        .filter("line_count > 1")
    )


def find_missing_articles(articles: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return each missing link target with its referrer count, total referrer PageRank and top-ranked referrer."""
    ranked = articles.join(ranks, "article_id", "left").fillna(0, ["page_rank"])
    pages = materialize(ranked.select("article_id", "page_rank", raw_link_targets()))
    return (
        find_broken_links(pages, pages, "page_rank")
        .groupBy(col("target_id").alias("missing_id"))
        .agg(
            count("*").alias("referrers"),
            F.sum("page_rank").alias("referrer_rank"),
            min_by("article_id", struct(-col("page_rank"), "article_id")).alias(
                "top_referrer_id"
            ),
        )
    )


def estimate_vocabulary(articles: DataFrame) -> DataFrame:
    """Count articles and tokens, and estimate distinct terms and link targets, per ``file_name`` and overall.

    The overall row merges the per-file sketches, so the text is scanned only once.
    """
    entries = articles.select(
        "file_name", "links", tokens("body").alias("tokens")
    ).select(
        "file_name",
        posexplode_outer(arrays_zip("tokens", "links")).alias("place", "entry"),
    )
    file_stats = materialize(
        entries.groupBy("file_name").agg(
            count_if(coalesce("place", lit(0)) == 0).alias("articles"),
            count("entry.tokens").alias("tokens"),
            hll_sketch_agg("entry.tokens", _SKETCH_BITS).alias("terms"),
            hll_sketch_agg("entry.links", _SKETCH_BITS).alias("targets"),
        )
    )
    corpus_stats = file_stats.selectExpr(
        "'all' AS scope",
        "'' AS file_name",
        "coalesce(sum(articles), 0) AS articles",
        "coalesce(sum(tokens), 0) AS tokens",
        "hll_union_agg(terms) AS terms",
        "hll_union_agg(targets) AS targets",
    )
    return corpus_stats.unionByName(
        file_stats.withColumn("scope", lit("file"))
    ).selectExpr(
        "scope",
        "file_name",
        "articles",
        "tokens",
        "hll_sketch_estimate(terms) AS distinct_terms",
        "hll_sketch_estimate(targets) AS distinct_targets",
    )
