"""Test the models on holdout data."""

import math
import random
from statistics import mean

import pytest

from rankmill.models import link_spam, missing_links, query_latency, search_ranking
from rankmill.operators.graph.links import with_in_degrees
from rankmill.plans.inputs import DataFolder
from rankmill.runtime.scratch import materialize
from tests.support.tables import create_spark_graph, collect_tuples


def compute_pairwise_accuracy(pairs):
    """Return the fraction of pairs whose first score is higher, counting ties as 0.5."""
    return mean((high > low) + (high == low) / 2 for high, low in pairs)


def test_link_candidates_include_targets_of_high_out_degree_articles(spark):
    graph = {article_id: [] for article_id in range(100, 300)} | {
        1: [2],
        2: range(100, 300),
    }
    pages_df = materialize(with_in_degrees(create_spark_graph(spark, graph)))
    [candidate] = (
        missing_links.generate_link_candidates(pages_df, 10, 200)
        .filter("article_id = 1 AND target_id = 299")
        .collect()
    )
    assert (candidate.paths, candidate.flow) == (1, 1 / 200)


def test_holdout_spam_labels_do_not_leak_into_scores(spark, tables):
    data = DataFolder(spark, tables.path)
    reviews_df = data.table("page_reviews")
    flipped_df = reviews_df.selectExpr(
        "review_id", "article_id", "is_spam != (article_id % 5 = 0) AS is_spam"
    )
    baseline_df, rescored_df = (
        link_spam.score_link_spam(data.articles(), df)
        for df in (reviews_df, flipped_df)
    )
    scores = [
        dict(collect_tuples(df.select("article_id", "spam_score")))
        for df in (baseline_df, rescored_df)
    ]
    assert scores[0] == pytest.approx(scores[1], abs=1e-6)


def test_models_do_not_train_on_holdout_rows(spark, tables):
    data = DataFolder(spark, tables.path)
    index = data.ranked_index()
    requests_df = data.table("search_requests").filter("request_id % 5 = 0")
    assert set(
        collect_tuples(
            query_latency.predict_latency(requests_df, index).select("predicted_ms")
        )
    ) == {(None,)}
    grades_df = data.table("relevance_grades").filter("grade_id % 5 = 0")
    assert set(
        collect_tuples(
            search_ranking.score_graded_pairs(grades_df, index).select("model_score")
        )
    ) == {(0.0,)}
