"""Test PageRank and the queries built on it against a reference power iteration."""

from bisect import bisect_right
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from rankmill.operators.ranking.pagerank import RankOptions, pagerank
from rankmill.operators.ranking.variants import compute_trust_rank
from rankmill.plans import ranking, streams, updates
from rankmill.runtime.iteration import Loop
from tests.support import brute_force
from tests.support.tables import (
    assert_same_rows,
    read_part_files,
    create_spark_graph,
    collect_tuples,
)

SMALL_GRAPH = {1: [2, 3], 2: [3], 3: [1, 4], 4: [], 5: [1], 6: [7], 7: [6]}


def compute_l1_error(estimates, expected):
    assert estimates.keys() == expected.keys()
    assert sum(estimates.values()) == pytest.approx(1, abs=1e-9)
    return sum(abs(estimates[node] - expected[node]) for node in expected)


def test_ranking_job_writes_graph_ranks_and_trace(spark, tables, tmp_path):
    assert_same_rows(
        ranking.rank_articles(spark, tables.path, str(tmp_path)), tables.ranks.items()
    )
    assert read_part_files(tmp_path / "graph") == [
        f"{node}\t{len(targets)}\t{','.join(map(str, targets))}"
        for node, targets in sorted(tables.graph.items())
    ]
    rank_rows = [line.split("\t") for line in read_part_files(tmp_path / "ranks")]
    assert rank_rows == sorted(
        rank_rows, key=lambda fields: (-float(fields[1]), int(fields[0]))
    )
    assert {int(node): float(rank) for node, rank in rank_rows} == pytest.approx(
        tables.ranks, rel=1e-10
    )
    assert all(rank == f"{float(rank):.12e}" for _, rank in rank_rows)
    _, deltas = brute_force.pagerank(tables.graph)
    trace = read_part_files(tmp_path / "convergence")
    assert len(trace) == len(deltas) and trace[:3] == [
        f"{step + 1}\t{deltas[step]:.6e}" for step in range(3)
    ]


def test_convergence_trace(spark, tables):
    _, deltas = brute_force.pagerank(tables.graph)
    assert_same_rows(
        ranking.convergence_trace(spark, tables.path),
        enumerate(deltas, 1),
        absolute=2e-15,
    )


def test_resumed_ranking_matches_uninterrupted_run(spark, tables, tmp_path):
    checkpoint_ranks, _ = brute_force.pagerank(tables.graph, steps=10)
    expected = [
        (node, 10, checkpoint_ranks[node], rank) for node, rank in tables.ranks.items()
    ]
    assert_same_rows(
        ranking.resume_ranking(spark, tables.path, str(tmp_path)), expected
    )
    steps = [
        int(line.split("\t")[0]) for line in read_part_files(tmp_path / "convergence")
    ]
    assert steps == list(range(1, len(brute_force.pagerank(tables.graph)[1]) + 1))


def test_top_ranked_articles(spark, tables):
    in_degrees = {
        node: len(sources)
        for node, sources in brute_force.reverse_graph(tables.graph).items()
    }
    expected = [
        (
            position,
            node,
            tables.articles[node].title,
            tables.ranks[node],
            in_degrees[node],
            len(tables.graph[node]),
        )
        + (1 + sum(degree > in_degrees[node] for degree in in_degrees.values()),)
        for position, node in enumerate(
            brute_force.sort_keys_by_score(tables.ranks)[:100], 1
        )
    ]
    assert_same_rows(ranking.top_ranked_articles(spark, tables.path), expected)


def test_each_damping_factor_converges_independently(spark, tables):
    runs = {
        percent: brute_force.pagerank(tables.graph, percent / 100)
        for percent in (50, 70, 85, 95)
    }
    expected = [
        (percent, *entry, len(deltas))
        for percent, (ranks, deltas) in runs.items()
        for entry in ranks.items()
    ]
    assert_same_rows(ranking.damping_sweep(spark, tables.path), expected)


def test_damping_position_shift(spark, tables):
    def compute_positions(ranks):
        sorted_ranks = sorted(ranks.values())
        return {
            node: 1 + len(ranks) - bisect_right(sorted_ranks, rank * (1 + 1e-6))
            for node, rank in ranks.items()
        }

    high, (low, _) = tables.ranks, brute_force.pagerank(tables.graph, 0.7)
    before = compute_positions(high)
    after = compute_positions(low)
    expected = [
        (
            node,
            high[node],
            before[node],
            low[node],
            after[node],
            before[node] - after[node],
        )
        for node in high
    ]
    assert_same_rows(ranking.damping_position_shift(spark, tables.path), expected)


def test_trust_rank(spark, tables):
    spam_labels = {
        node: is_spam
        for _, node, is_spam in tables.rows("page_reviews")
        if is_spam is not None
    }
    trusted = {node for node in tables.graph if spam_labels.get(node) is False}
    trust, _ = brute_force.pagerank(tables.graph, landing=trusted)
    expected = [
        (node, node in trusted, trust[node], rank, trust[node] / rank)
        for node, rank in tables.ranks.items()
    ]
    assert_same_rows(ranking.trust_rank(spark, tables.path), expected)


def test_trust_rank_is_zero_without_trusted_articles(spark):
    empty_seeds_df = spark.range(0).toDF("article_id")
    result_df = compute_trust_rank(
        create_spark_graph(spark, {1: [2], 2: [1]}), empty_seeds_df
    )
    assert_same_rows(result_df, [(1, False, 0.0, 0.5, 0.0), (2, False, 0.0, 0.5, 0.0)])


def test_approx_ranks_are_within_error_bounds(spark, sample_tables):
    estimates = dict(collect_tuples(ranking.approx_ranks(spark, sample_tables.path)))
    expected = sample_tables.ranks
    assert compute_l1_error(estimates, expected) <= 0.02
    assert all(
        abs(estimates[node] / rank - 1) <= 0.05
        for node, rank in expected.items()
        if rank >= 10 / len(expected)
    )


def test_refresh_warm_starts_from_stored_ranks(spark, tables):
    graph = brute_force.build_link_graph(tables.edited_articles)
    stored_ranks = dict(tables.rows("stored_ranks"))
    initial_ranks = brute_force.normalize_scores(
        {node: stored_ranks.get(node, 1 / len(graph)) for node in graph}
    )
    ranks, deltas = brute_force.pagerank(graph, start=initial_ranks)
    expected = [(node, initial_ranks[node], ranks[node], len(deltas)) for node in graph]
    assert_same_rows(updates.refresh_ranks(spark, tables.path), expected)


def test_streaming_ranks_reflect_edits(spark, tables):
    estimates = dict(collect_tuples(streams.stream_rank_updates(spark, tables.path)))
    assert (
        compute_l1_error(
            estimates, brute_force.compute_article_ranks(tables.edited_articles)
        )
        <= 0.01
    )


def test_refreshed_search_results_include_previous_positions(spark, tables):
    stored_ranks = dict(tables.rows("stored_ranks"))
    articles = tables.edited_articles
    initial_ranks = brute_force.normalize_scores(
        {node: stored_ranks.get(node, 1 / len(articles)) for node in articles}
    )
    ranks, _ = brute_force.pagerank(
        brute_force.build_link_graph(articles), start=initial_ranks
    )
    previous_positions = {
        hit[::2]: hit[1]
        for hit in brute_force.search(tables.articles, stored_ranks, tables.queries)
    }
    expected = [
        (
            (
                *hit,
                " ".join((articles[hit[2]].title or "").split()),
                previous_positions.get(hit[::2]),
            )
            if hit[1]
            else (*hit, None, None)
        )
        for hit in brute_force.search(articles, ranks, tables.queries)
    ]
    assert_same_rows(updates.refresh_search_results(spark, tables.path), expected)


def test_personalized_ranks_are_within_error_bounds(spark, sample_tables):
    graph = sample_tables.graph
    retrieved_ranks = defaultdict(list)
    node_index = {node: i for i, node in enumerate(graph)}
    expected = np.eye(len(graph))
    for source in [source for source in graph if graph[source]] * 50:
        expected[node_index[source]] = 0.85 * expected[
            [node_index[target] for target in graph[source]]
        ].mean(axis=0)
        expected[node_index[source], node_index[source]] += 1
    expected = expected / expected.sum(axis=1, keepdims=True) * (1 - np.eye(len(graph)))
    rows = sorted(
        collect_tuples(ranking.personalized_ranks(spark, sample_tables.path)),
        key=lambda row: (-row[2], row[1]),
    )
    for source, node, estimate, position in rows:
        retrieved_ranks[source].append(expected[node_index[source], node_index[node]])
        assert (
            position == len(retrieved_ranks[source]) <= 10
            and 0 < estimate <= 1
            and retrieved_ranks[source][-1] > 1e-15
        )
    assert retrieved_ranks.keys() == {source for source in graph if graph[source]}
    coverage = [
        sum(ranks) / np.sort(expected[node_index[source]])[-10:].sum()
        for source, ranks in retrieved_ranks.items()
    ]
    assert np.mean(coverage) >= 0.95 and min(coverage) >= 0.5
    error = sum(
        abs(estimate - expected[node_index[source], node_index[node]])
        for source, node, estimate, _ in rows
    )
    assert error <= 0.15 * sum(map(sum, retrieved_ranks.values()))


def test_graph_without_links_converges_in_one_iteration(spark):
    result = pagerank(create_spark_graph(spark, {1: [], 2: [], 3: [], 4: []}))
    assert result.deltas == [0.0]
    assert_same_rows(result.ranks, [(node, 0.25) for node in (1, 2, 3, 4)])


def test_each_iteration_shuffles_once_and_reads_cached_links(spark, monkeypatch):
    plans, original_advance = [], Loop.advance

    def list_operators(node):
        children = node.children()
        return [
            node.nodeName(),
            *(
                name
                for i in range(children.size())
                for name in list_operators(children.apply(i))
            ),
        ]

    def record_plan_and_advance(loop, state_df, *args):
        plans.append(
            list_operators(state_df.select("*")._jdf.queryExecution().executedPlan())
        )
        return original_advance(loop, state_df, *args)

    monkeypatch.setattr(Loop, "advance", record_plan_and_advance)
    pagerank(
        create_spark_graph(spark, SMALL_GRAPH),
        RankOptions(max_iterations=5, checkpoint_every=2),
    )
    assert [plan.count("Exchange") for plan in plans] == [1] * 5
    assert not [
        name
        for plan in plans
        for name in plan
        if "parquet" in name or "Sort" in name or "Broadcast" in name
    ]


def test_pagerank_recovers_from_lost_cached_blocks_and_shuffle_files(
    spark, monkeypatch
):
    original_advance, steps = Loop.advance, []

    def advance_with_executor_loss(loop, *args):
        steps.append(original_advance(loop, *args))
        if len(steps) in (2, 4):
            for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                cached_rdd.unpersist(True)
            for shuffle_file in Path(spark.conf.get("spark.local.dir")).glob(
                "blockmgr-*/*/shuffle_*"
            ):
                shuffle_file.unlink(missing_ok=True)
        return steps[-1]

    monkeypatch.setattr(Loop, "advance", advance_with_executor_loss)
    result = pagerank(
        create_spark_graph(spark, SMALL_GRAPH),
        RankOptions(max_iterations=6, checkpoint_every=3),
    )
    ranks, deltas = brute_force.pagerank(SMALL_GRAPH, steps=6)
    assert_same_rows(result.ranks, ranks.items())
    assert result.deltas == pytest.approx(deltas)


def test_pagerank_restores_session_config_and_unpersists_rdds(spark):
    graph_df = create_spark_graph(spark, SMALL_GRAPH)
    original_conf = spark.conf.getAll
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    pagerank(graph_df, RankOptions(max_iterations=2))
    assert spark.conf.getAll == original_conf
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


@pytest.mark.parametrize(
    "options", [{"damping": 1.5}, {"epsilon": float("nan")}, {"max_iterations": 0}]
)
def test_rejects_invalid_rank_options(options):
    with pytest.raises(ValueError):
        RankOptions(**options)
