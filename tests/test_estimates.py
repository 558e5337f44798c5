"""Tests that compare sketch-based counts and quantiles with exact values."""

import math
from collections import defaultdict

from rankmill.plans import corpus, request_log
from tests.support import brute_force
from tests.support.tables import collect_tuples


def get_distinct_requests(tables):
    return {request[0]: request for request in tables.rows("search_requests")}.values()


def test_approx_vocabulary_is_within_tolerance(spark, sample_tables):
    lines = sample_tables.rows("article_lines")
    file_by_article = {
        article_id: name
        for _, _, name, line in lines
        for article_id in brute_force.parse_articles([line])
    }
    articles_by_scope = defaultdict(
        list, {("all", ""): list(sample_tables.articles.values())}
    )
    for article_id, name in file_by_article.items():
        articles_by_scope["file", name].append(sample_tables.articles[article_id])
    result = {
        row[:2]: row[2:]
        for row in collect_tuples(corpus.approx_vocabulary(spark, sample_tables.path))
    }
    assert result.keys() == articles_by_scope.keys()
    for scope, articles in articles_by_scope.items():
        tokens = [
            token for article in articles for token in brute_force.tokens(article.body)
        ]
        targets = {link for article in articles for link in article.links}
        assert result[scope][:2] == (len(articles), len(tokens))
        for estimate, exact in zip(result[scope][2:], (len(set(tokens)), len(targets))):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_latency_quantiles_are_within_tolerance(spark, sample_tables):
    latencies_by_term_count = defaultdict(list)
    for _, _, _, query, status, latency, _ in get_distinct_requests(sample_tables):
        if status == 200 and latency is not None and 0 <= latency < math.inf:
            latencies_by_term_count[len(set(brute_force.tokens(query)))].append(latency)
    result = {
        row[0]: row[1:]
        for row in collect_tuples(
            request_log.approx_latency_quantiles(spark, sample_tables.path)
        )
    }
    assert result.keys() == latencies_by_term_count.keys()
    for term_count, (count, *estimates) in result.items():
        latencies = latencies_by_term_count[term_count]
        assert (
            count == len(latencies)
            and estimates == sorted(estimates)
            and set(estimates) <= set(latencies)
        )
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert (
                sum(latency < estimate for latency in latencies)
                <= (quantile + 0.005) * count + 1
            )
            assert (
                sum(latency <= estimate for latency in latencies)
                >= (quantile - 0.005) * count - 1
            )


def test_approx_frequent_queries_are_within_tolerance(spark, sample_tables):
    clients_by_query = defaultdict(list)
    for _, _, client_id, query, *_ in get_distinct_requests(sample_tables):
        if key := " ".join(sorted(set(brute_force.tokens(query)))):
            clients_by_query[key].append(client_id)
    total = sum(map(len, clients_by_query.values()))
    result = {
        row[0]: row[1:]
        for row in collect_tuples(
            request_log.approx_frequent_queries(spark, sample_tables.path)
        )
    }
    assert result.keys() == {
        key
        for key, client_ids in clients_by_query.items()
        if 500 * len(client_ids) >= total
    }
    for key, (request_count, estimate) in result.items():
        exact = len(set(clients_by_query[key]) - {None})
        assert request_count == len(clients_by_query[key]) and abs(
            estimate - exact
        ) <= max(2, 0.1 * exact)
