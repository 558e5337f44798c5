"""Tests that compare graph structure metrics with plain Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from rankmill.operators.graph import (
    cocitation,
    communities,
    components,
    cores,
    cycles,
    hubs,
)
from rankmill.plans import graph as queries
from tests.support import brute_force
from tests.support.tables import assert_same_rows, create_spark_graph, collect_tuples


def make_mixed_topology_graph():
    """Build a graph with a high in-degree hub, a long chain, sink and non-sink cycles, and disconnected components."""
    rng = random.Random(3)
    graph = {node: {0, *rng.sample(range(40), 2)} - {node} for node in range(40)}
    graph.update({node: {node + 1} for node in range(100, 114)} | {114: {0}})
    graph.update(
        {200: {201}, 201: {202}, 202: {200}, 203: {204}, 204: {203, 200}, 205: {203, 0}}
    )
    graph.update({node: set(range(300, 305)) - {node} for node in range(300, 305)})
    return {**graph, -(2**63): {2**63 - 1}, 2**63 - 1: set(), 400: set()}


def expected_hubs(graph):
    sources, hub = brute_force.reverse_graph(graph), dict.fromkeys(graph, 1.0)
    for _ in range(20):
        authority = brute_force.normalize_scores(
            {node: sum(map(hub.get, sources[node]), 0.0) for node in graph}
        )
        hub = brute_force.normalize_scores(
            {node: sum(map(authority.get, graph[node]), 0.0) for node in graph}
        )
    return [(node, hub[node], authority[node]) for node in graph]


def expected_clicks(graph):
    sources = brute_force.reverse_graph(graph)
    hub = min(graph, key=lambda node: (-len(sources[node]), node))
    distances = brute_force.compute_distances(sources, hub)
    next_hops = {
        node: [
            target
            for target in graph[node]
            if distances.get(target) == distances[node] - 1
        ]
        for node in distances
    }
    return [
        (node, hub, distances.get(node), min(next_hops.get(node, []), default=None))
        for node in graph
    ]


def expected_cores(graph):
    core_numbers = brute_force.compute_core_numbers(graph)
    return [
        (node, len(neighbours), core_numbers[node])
        for node, neighbours in brute_force.get_neighbours(graph).items()
    ]


def expected_pieces(graph):
    return brute_force.label_strong_components(brute_force.get_neighbours(graph))


def expected_sinks(graph):
    scc_rows = brute_force.label_strong_components(graph)
    scc_by_node = {node: scc_id for node, scc_id, _ in scc_rows}
    non_sink_sccs = {
        scc_by_node[node]
        for node in graph
        if any(scc_by_node[target] != scc_by_node[node] for target in graph[node])
    }
    return [
        (node, scc_id, size, size > 1 and scc_id not in non_sink_sccs)
        for node, scc_id, size in scc_rows
    ]


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (queries.hub_authority_scores, expected_hubs),
        (queries.clicks_to_hub, expected_clicks),
        (queries.core_numbers, expected_cores),
        (queries.weak_components, expected_pieces),
        (queries.rank_sinks, expected_sinks),
    ],
)
def test_query_matches_reference(spark, tables, query, expected):
    assert_same_rows(query(spark, tables.path), expected(tables.graph), absolute=1e-100)


@pytest.mark.parametrize(
    ("operator", "expected"),
    [
        (hubs.hubs_and_authorities, expected_hubs),
        (hubs.clicks_to_hub, expected_clicks),
        (cores.core_numbers, expected_cores),
        (components.weak_components, expected_pieces),
        (cycles.rank_sinks, expected_sinks),
    ],
)
def test_operator_handles_chains_cycles_and_salted_hub(
    spark, as_if_large, operator, expected
):
    graph = make_mixed_topology_graph()
    assert_same_rows(
        operator(create_spark_graph(spark, graph)), expected(graph), absolute=1e-100
    )


def test_long_chain_is_one_component_with_low_links_per_task(spark):
    ids = random.Random(1).sample(range(10**6), 3000)
    graph = {node: ids[i + 1 : i + 2] for i, node in enumerate(ids)}
    assert_same_rows(
        components.weak_components(
            create_spark_graph(spark, graph), links_per_task=400
        ),
        expected_pieces(graph),
    )


def test_colour_classes_exceeding_task_limit_are_recoloured(spark):
    graph = {node: {node ^ 1, min(node + 2, 11)} - {node} for node in range(12)}
    assert_same_rows(
        cycles.rank_sinks(create_spark_graph(spark, graph), links_per_task=2),
        expected_sinks(graph),
    )


@pytest.mark.parametrize("short_list", [1, 6])
def test_cocitation_fully_counts_long_adjacency_lists_without_pair_expansion(
    spark, short_list
):
    rng = random.Random(short_list)
    graph = {
        node: set(rng.sample(range(60), rng.choice([0, 2, 4, 6]))) - {node}
        for node in range(60)
    }
    graph.update(
        {100: range(60), 101: range(10, 60), 102: range(0, 60, 3), 103: range(25, 33)}
    )
    counts = defaultdict(Counter)
    for node, other in (
        pair for targets in graph.values() for pair in permutations(targets, 2)
    ):
        counts[node][other] += 1
    expected = [
        (node, position, other, cocitations[other])
        for node, cocitations in counts.items()
        for position, other in enumerate(
            brute_force.sort_keys_by_score(cocitations)[:5], 1
        )
        if cocitations[other] >= 2
    ]
    assert_same_rows(
        cocitation.find_cocited_articles(
            create_spark_graph(spark, graph), short_list=short_list
        ),
        expected,
    )


def test_communities_are_connected_and_meet_modularity_threshold(spark, sample_tables):
    graph = sample_tables.graph
    result = queries.link_communities(spark, sample_tables.path).toArrow()
    labels = {node: community for node, community, _ in collect_tuples(result)}
    intra_community_links = {
        node: [target for target in graph[node] if labels[target] == labels[node]]
        for node in graph
    }
    assert_same_rows(result, expected_pieces(intra_community_links))
    assert brute_force.compute_modularity(graph, labels) >= 0.3


def test_loosely_linked_cliques_form_separate_communities(spark):
    graph = {
        node: set(range(node - node % 6, node - node % 6 + 6)) - {node}
        for node in range(6 * 400)
    }
    for node in range(6, len(graph), 6):
        graph[node].add(node - 1)
    assert_same_rows(
        communities.detect_communities(create_spark_graph(spark, graph)),
        [(node, node - node % 6, 6) for node in graph],
    )


def test_approx_link_support_is_within_tolerance(spark, sample_tables):
    sources = brute_force.reverse_graph(sample_tables.graph)
    result = {
        node: counts
        for node, *counts in collect_tuples(
            queries.approx_link_support(spark, sample_tables.path)
        )
    }
    assert {node: counts[0] for node, counts in result.items()} == {
        node: len(sources[node]) for node in sources
    }
    assert all(counts == [0, 0, 0] for counts in result.values() if counts[0] == 0)
    supporter_masks = {node: 1 << i for i, node in enumerate(sources)}
    for hop in range(3):
        previous_masks, supporter_masks = supporter_masks, dict(supporter_masks)
        for node, source in (
            (node, source) for node in sources for source in sources[node]
        ):
            supporter_masks[node] |= previous_masks[source]
        exact_counts = {
            node: mask.bit_count() - 1 for node, mask in supporter_masks.items()
        }
        errors = [
            (abs(result[node][hop] - exact), exact)
            for node, exact in exact_counts.items()
        ]
        assert all(error <= max(2, 0.5 * exact) for error, exact in errors)
        assert sum(
            error <= max(2, 0.15 * exact) for error, exact in errors
        ) >= 0.95 * len(errors)
