"""Test pruned search, approximate search and related articles against brute-force scoring."""

import math
from collections import Counter, defaultdict
from itertools import count, islice
from statistics import mean

import pytest

from rankmill.operators.search import similarity
from rankmill.operators.search.matching import find_hits
from rankmill.plans.inputs import DataFolder
from tests.support import brute_force
from tests.support.tables import (
    assert_same_rows,
    build_text_index,
    made_up_word,
    collect_tuples,
)


def assert_pruning_is_exact(spark, tables, k):
    data = DataFolder(spark, tables.path)
    query_keys = {
        " ".join(sorted(set(brute_force.tokens(query)))) for query in tables.queries
    }
    expected = brute_force.search(
        tables.articles, dict(tables.rows("stored_ranks")), query_keys, k
    )
    hits_df = find_hits(data.queries(), data.ranked_index(), k, budget=0)
    assert_same_rows(
        hits_df.select("query_key", "position", "article_id", "score"),
        [hit for hit in expected if hit[1]],
    )


def test_pruning_keeps_ties_and_articles_without_rank(spark, tables, as_if_large):
    assert_pruning_is_exact(spark, tables, k=3)


def test_pruning_is_exact_for_long_posting_lists(spark, sample_tables):
    assert_pruning_is_exact(spark, sample_tables, k=10)


def find_similar_articles(articles):
    """Yield (article ID, {other article ID: cosine similarity}), keeping similarities of at least 0.5."""
    weights = brute_force.compute_term_weights(articles)
    vectors = defaultdict(dict)
    for term in sorted(weights, key=lambda term: len(weights[term])):
        for article_id, weight in weights[term].items():
            vectors[article_id][term] = weight
    norms = {
        article_id: math.hypot(*vector.values()) or 1
        for article_id, vector in vectors.items()
    }
    for article_id, vector in vectors.items():
        # Prefix filtering: skip the most common terms, which make up under half the norm and cannot reach 0.5 alone.
        remaining_sq_norm, partial_dots = 1.0, Counter()
        for term, weight in vector.items():
            if remaining_sq_norm >= 0.1:
                partial_dots.update(
                    {
                        other: weight * other_weight
                        for other, other_weight in weights[term].items()
                    }
                )
                remaining_sq_norm -= (weight / norms[article_id]) ** 2
        candidates = [
            other
            for other in partial_dots
            if partial_dots[other] / norms[other] / norms[article_id]
            + abs(remaining_sq_norm) ** 0.5
            >= 0.499
        ]
        dot_products = {
            other: sum(vector[term] * vectors[other].get(term, 0) for term in vector)
            for other in candidates
        }
        cosines = {
            other: product / norms[other] / norms[article_id]
            for other, product in dot_products.items()
        }
        yield article_id, {
            other: cosine
            for other, cosine in cosines.items()
            if cosine >= 0.5 and other != article_id
        }


def test_finds_related_articles_without_shared_top_weighted_terms(spark):
    words, texts = map(made_up_word, count()), []
    for _ in range(20):
        shared_terms = " ".join(islice(words, 200))
        for top_terms in (" ".join(islice(words, 9)), " ".join(islice(words, 9))):
            texts += [
                f"{shared_terms} {top_terms} {top_terms}",
                " ".join([top_terms, *islice(words, 200)]),
            ]
    related_df = similarity.find_related_articles(
        build_text_index(spark, texts)
    ).select("article_id", "related_id")
    assert_same_rows(
        related_df, [(article_id, article_id ^ 2) for article_id in range(0, 80, 2)]
    )


def test_finds_related_articles_in_large_duplicate_clusters(spark):
    texts = (
        ["red green blue"] * 150
        + ["cyan magenta"] * 2
        + ["yellow", "black white"] * 74
        + ["alone"]
    )
    rows = collect_tuples(
        similarity.find_related_articles(build_text_index(spark, texts))
    )
    assert all(
        texts[article_id] == texts[other] and cosine == pytest.approx(1)
        for article_id, other, cosine in rows
    )
    expected = {
        article_id: min(5, texts.count(text) - 1)
        for article_id, text in enumerate(texts[:-1])
    }
    assert Counter(article_id for article_id, _, _ in rows) == expected
