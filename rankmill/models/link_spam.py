"""Link spam model that scores how likely each article is to belong to a link farm."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count_if, exp, expr, log1p

from rankmill.models.linear import fit_log_odds, is_held_out
from rankmill.operators.corpus.reviews import get_latest_verdicts
from rankmill.operators.graph.links import build_graph, with_in_degrees
from rankmill.operators.search.index import count_terms
from rankmill.operators.skew import join_skewed
from rankmill.runtime.scratch import materialize

# Link farm pages repeat a few terms, have few external inbound links, and link to each other.
FEATURES = [
    "log1p(outdeg)",
    "log1p(indeg)",
    "log1p(token_count)",
    "term_count / greatest(token_count, 1)",
    "top_tf / greatest(token_count, 1)",
    "neighbour_indeg",
    "neighbour_outdeg",
    "(spam_links + 0.2) / (spam_links + sound_links + 1)",
    "spam_links / (indeg + outdeg + 1)",
]


def score_link_spam(articles: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return ``(article_id, label, held_out, spam_score)`` for every article. Held-out labels do not affect scores."""
    graph = build_graph(count_terms(articles), "token_count", "term_count", "top_tf")
    pages = materialize(
        with_in_degrees(graph)
        .join(get_latest_verdicts(reviews), "article_id", "left")
        .select("*", is_held_out(col("article_id")))
        .selectExpr("*", "if(held_out, NULL, is_spam) AS known_spam")
    )
    neighbour_features = _compute_neighbour_features(pages)
    features = (
        pages.drop("targets")
        .join(neighbour_features, "article_id", "left")
        .fillna(0, neighbour_features.columns)
    )
    features = materialize(features)
    training = features.filter("known_spam IS NOT NULL")
    log_odds = fit_log_odds(
        training, [expr(feature) for feature in FEATURES], col("known_spam")
    )
    spam_score = (1 / (1 + exp(-log_odds))).alias("spam_score")
    return features.select(
        "article_id", col("is_spam").alias("label"), "held_out", spam_score
    )


def _compute_neighbour_features(pages: DataFrame) -> DataFrame:
    """Compute the mean log degrees and known label counts of each linked article's neighbours."""
    node_features = pages.selectExpr(
        "article_id", "targets", "struct(indeg, outdeg, known_spam) AS traits"
    )
    links = node_features.selectExpr(
        "article_id AS source_id",
        "traits AS source_traits",
        "explode(targets) AS article_id",
    )
    return (
        join_skewed(links, node_features.drop("targets"), "article_id")
        .selectExpr(
            "stack(2, source_id, traits, article_id, source_traits) AS (article_id, other)"
        )
        .groupBy("article_id")
        .agg(
            avg(log1p("other.indeg")).alias("neighbour_indeg"),
            avg(log1p("other.outdeg")).alias("neighbour_outdeg"),
            count_if("other.known_spam").alias("spam_links"),
            count_if(~col("other.known_spam")).alias("sound_links"),
        )
    )
