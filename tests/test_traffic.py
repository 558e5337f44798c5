"""Check that links, candidates and pairs are not shuffled unnecessarily. All texts and graphs are synthetic."""

import random
from collections import Counter
from dataclasses import replace
from datetime import datetime
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col
from rankmill.jobs.updates import GraphTable
from rankmill.models import missing_links
from rankmill.operators import shards
from rankmill.operators.graph import communities, cycles
from rankmill.operators.graph.links import build_graph
from rankmill.operators.ranking import personalized, reports, variants
from rankmill.operators.ranking.pagerank import (
    RankOptions,
    Walk,
    _build_shard_layout,
    pagerank,
    run_batched_pagerank,
)
from rankmill.operators.search import bm25, completions, matching, phrases, similarity
from rankmill.operators.search.queries import deduplicate_queries, plan_searches
from rankmill.plans.inputs import DataFolder
from rankmill.runtime.iteration import Loop
from rankmill.runtime.scratch import materialize
from rankmill.sources.tables import SCHEMAS
from tests.support import brute_force
from tests.support.tables import (
    assert_same_rows,
    build_text_index,
    made_up_word,
    create_spark_graph,
    collect_tuples,
)
from tests.support.traffic import shuffled

WORDS = [made_up_word(i) for i in range(20)]
TEXTS = [" ".join(random.Random(seed).choices(WORDS, k=30)) for seed in range(1500)]
ARTICLES = {
    article_id: brute_force.Article("", text, [])
    for article_id, text in enumerate(TEXTS)
}
QUERIES = [" ".join(words) for words in combinations(WORDS[:14], 3)]
MATCH_COUNT = sum(
    words.issuperset(query.split())
    for words in (set(text.split()) for text in TEXTS)
    for query in QUERIES
)
POSTING_COUNT = sum(len(set(text.split())) for text in TEXTS)
GRAPH = {
    node: sorted(
        set(random.Random(node).sample(range(500), 20 * (node % 9 > 0))) - {node}
    )
    for node in range(500)
}
LINK_COUNT = sum(map(len, GRAPH.values()))
LARGE_GRAPH = {
    node: sorted(set(random.Random(node).sample(range(8000), node % 21)) - {node})
    for node in range(8000)
}
TWO_ITERATION_OPTIONS = RankOptions(max_iterations=2)


@pytest.fixture
def parcel_bytes(monkeypatch):
    """Record the total size in bytes of the cross-shard messages in each ranking iteration."""
    sizes, original_advance = [], Loop.advance

    def advance_and_record(*args):
        state, totals = original_advance(*args)
        messages_df = state.selectExpr("shard", "inline(parcels)").filter(
            "receiver != shard"
        )
        sizes.append(sum(len(row.parcel) for row in messages_df.collect()))
        return state, totals

    monkeypatch.setattr(Loop, "advance", advance_and_record)
    return sizes


def create_queries_df(spark, texts):
    return deduplicate_queries(
        spark.createDataFrame(list(enumerate(texts)), SCHEMAS["query_lines"])
    )


def create_ranks_df(spark, ranks):
    return spark.createDataFrame(list(ranks.items()), SCHEMAS["stored_ranks"])


def test_bm25_does_not_shuffle_candidates(spark):
    index = build_text_index(spark, TEXTS)
    term_freqs = np.array(
        [[text.split().count(word) for text in TEXTS] for word in WORDS]
    )
    doc_freqs = (term_freqs > 0).sum(axis=1, keepdims=True)
    weights = (
        np.log1p((len(TEXTS) - doc_freqs + 0.5) / (doc_freqs + 0.5))
        * 2.2
        * term_freqs
        / (term_freqs + 1.2)
    )
    expected = []
    for query in QUERIES:
        query_weights = weights[[WORDS.index(word) for word in query.split()]]
        scores = {
            article_id: score
            for article_id, score in enumerate(query_weights.sum(axis=0).tolist())
            if score
        }
        for position, article_id in enumerate(
            brute_force.sort_keys_by_score(scores)[:10], 1
        ):
            expected.append(
                (
                    query,
                    position,
                    article_id,
                    int(np.count_nonzero(query_weights[:, article_id])),
                    scores[article_id],
                )
            )
    with shuffled(spark) as metrics:
        assert_same_rows(
            bm25.bm25_search(create_queries_df(spark, QUERIES), index), expected
        )
    assert 0 < metrics.rows < MATCH_COUNT / 4


def test_pagerank_iterations_do_not_shuffle_a_row_per_article(spark):
    graph = create_spark_graph(spark, GRAPH)
    with shuffled(spark) as metrics:
        ranking = pagerank(graph, RankOptions(max_iterations=6))
    assert_same_rows(ranking.ranks, brute_force.pagerank(GRAPH, steps=6)[0].items())
    assert 0 < metrics.rows < 2 * len(GRAPH)


def test_damping_sweep_iterations_do_not_shuffle_a_row_per_article(spark):
    graph = create_spark_graph(spark, GRAPH)
    runs = {
        damping: brute_force.pagerank(GRAPH, damping)
        for damping in (0.0, 0.1, 0.5, 0.3)
    }
    expected = [
        (*rank, damping, len(deltas))
        for damping, (ranks, deltas) in runs.items()
        for rank in ranks.items()
    ]
    with shuffled(spark) as metrics:
        assert_same_rows(variants.run_damping_sweep(graph, list(runs)), expected)
    assert 0 < metrics.rows < 2 * len(GRAPH)


def test_related_articles_do_not_shuffle_candidate_pairs(spark):
    index = build_text_index(spark, TEXTS)
    term_freqs = np.array(
        [[text.split().count(word) for word in WORDS] for text in TEXTS]
    )
    vectors = term_freqs * np.log(len(TEXTS) / (term_freqs > 0).sum(axis=0))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = vectors @ vectors.T - np.eye(len(TEXTS))
    with shuffled(spark) as metrics:
        rows = sorted(
            collect_tuples(similarity.find_related_articles(index)),
            key=lambda row: row[::2],
        )
    assert [score for *_, score in rows] == pytest.approx(
        np.sort(cosines)[:, -5:].ravel()
    )
    assert [score for *_, score in rows] == pytest.approx(
        [cosines[row[:2]] for row in rows]
    )
    assert 0 < metrics.rows < 30 * len(TEXTS)


def test_link_suggestions_do_not_shuffle_two_hop_paths(spark):
    graph = create_spark_graph(spark, GRAPH)
    path_count = sum(
        len(GRAPH[target]) for targets in GRAPH.values() for target in targets
    )
    with shuffled(spark) as metrics:
        assert len(collect_tuples(missing_links.suggest_links(graph))) == 10 * len(
            GRAPH
        )
    assert 0 < metrics.rows < path_count / 2


def test_completions_do_not_shuffle_candidates(spark):
    index = build_text_index(spark, TEXTS)
    timestamp = datetime(2025, 3, 3, 12)
    rows = [
        (i, timestamp, i, query, 200, 1.0, timestamp)
        for i, query in enumerate([*QUERIES, "wk unknown"] * 2)
    ]
    with shuffled(spark) as metrics:
        actual = collect_tuples(
            completions.build_query_completions(
                spark.createDataFrame(rows, SCHEMAS["search_requests"]), index
            )
        )
    assert {row[2] for row in actual} == set(QUERIES)
    assert 0 < metrics.rows < MATCH_COUNT / 4


def test_pruned_and_sharded_searches_return_same_hits(spark, tables, as_if_large):
    data = DataFolder(spark, tables.path)
    searches = plan_searches(data.queries(), data.ranked_index())
    assert_same_rows(
        matching.find_hits_with_pruning(searches, 3, first_depth=3),
        collect_tuples(matching.find_exact_hits(searches, 3, 0)),
    )


def test_personalized_ranks_shuffle_few_bytes_per_source(spark):
    graph = create_spark_graph(spark, GRAPH)
    with shuffled(spark) as metrics:
        rows = collect_tuples(personalized.estimate_personalized_ranks(graph))
    assert Counter(row[0] for row in rows) == {
        source: 10 for source in GRAPH if GRAPH[source]
    }
    assert 0 < metrics.bytes < 3000 * len(GRAPH)


def test_token_positions_that_start_no_phrase_are_not_shuffled(spark, as_if_large):
    tokens_df = spark.createDataFrame(
        list(enumerate(map(str.split, [*TEXTS, "red fox"]))), ["article_id", "tokens"]
    )
    tokens_df = materialize(tokens_df)
    phrases_df = materialize(spark.createDataFrame([("red fox",)], ["phrase"]))
    with shuffled(spark) as metrics:
        assert collect_tuples(phrases.find_phrases(tokens_df, phrases_df)) == [
            (len(TEXTS), "red fox", 1)
        ]
    assert 0 < metrics.rows < sum(len(text.split()) for text in TEXTS) / 10


def test_community_detection_iterations_do_not_shuffle_a_row_per_link(spark):
    graph = create_spark_graph(spark, GRAPH)
    with shuffled(spark) as one_step_metrics:
        communities.detect_communities(graph, max_steps=1)
    with shuffled(spark) as four_step_metrics:
        communities.detect_communities(graph, max_steps=4)
    assert 0 < four_step_metrics.rows - one_step_metrics.rows < LINK_COUNT


def test_pointer_jumping_skips_articles_outside_chains(spark):
    state = spark.range(100).selectExpr(
        "id AS article_id",
        "if(id = 5, 4, id) AS upstream",
        "id AS downstream",
        "-id AS ancestor",
        "id AS descendant",
    )
    assert [
        collect_tuples(updates_df)
        for updates_df in cycles._jump_pointers(Loop(2), state, 10**9)
    ] == [[(5, -4, 4)], []]


def test_batching_lower_damping_factors_adds_little_cross_shard_traffic(
    spark, parcel_bytes, monkeypatch
):
    monkeypatch.setattr(shards, "parallelism", lambda spark: 2)
    graph = create_spark_graph(spark, LARGE_GRAPH)
    dampings = (0.5, 0.95, 0.7, 0.85)
    rankings = run_batched_pagerank(
        graph, [Walk(RankOptions(damping, max_iterations=2)) for damping in dampings]
    )
    for damping, ranking in zip(dampings, rankings):
        assert_same_rows(
            ranking.ranks,
            brute_force.pagerank(LARGE_GRAPH, damping, steps=2)[0].items(),
        )
    pagerank(graph, RankOptions(0.95, max_iterations=2))
    batched_bytes, single_run_bytes = parcel_bytes[1::2]
    assert batched_bytes < 1.05 * single_run_bytes


def test_trustrank_sends_fewer_bytes_as_it_converges_and_preserves_tiny_values(
    spark, parcel_bytes
):
    chain = {-i: [-i - 1, *range(400)] for i in range(1, 10)}
    links = GRAPH | chain | {-10: [], -11: [0]}
    graph = create_spark_graph(spark, links)
    graph = replace(
        graph, table=graph.table.selectExpr("*", "article_id = -1 AS is_trusted")
    )
    (ranking,) = run_batched_pagerank(
        graph, [Walk(RankOptions(max_iterations=14), landing="is_trusted")]
    )
    trust = {node: float(node == -1) for node in links}
    for _ in ranking.deltas:
        previous_trust = trust
        trust = dict.fromkeys(links, 0.0)
        for source, targets in links.items():
            for target in targets:
                trust[target] += 0.85 * previous_trust[source] / len(targets)
        trust[-1] += 1 - sum(trust.values())
    assert 0 == trust[-11] < trust[-10] < 1e-20
    assert_same_rows(ranking.ranks, trust.items(), absolute=0)
    assert parcel_bytes[-2] < 0.85 * parcel_bytes[2]


def test_deleting_article_shuffles_only_its_incoming_links(
    spark, as_if_large, tmp_path
):
    table = GraphTable(spark, str(tmp_path))
    timestamp = datetime(2025, 3, 3, 12)
    table.create(
        spark.createDataFrame(
            list(GRAPH.items()), "article_id BIGINT, links ARRAY<BIGINT>"
        )
    )
    with shuffled(spark) as metrics:
        table.apply(
            spark.createDataFrame(
                [(1, 7, timestamp, True, "", "", [], timestamp)],
                SCHEMAS["article_edits"],
            )
        )
    expected = [
        (source, target)
        for source in GRAPH
        for target in GRAPH[source]
        if 7 not in (source, target)
    ]
    assert_same_rows(table.read().links(), expected)
    assert 0 < metrics.rows < LINK_COUNT / 2


def test_hub_page_sends_one_rank_contribution_per_shard(spark, parcel_bytes):
    hub_links = {-page: [] for page in range(1, 201)}
    for node in range(8000):
        hub_links[-random.Random(node).randint(1, 200)].append(node)
    links = dict.fromkeys(range(8000), []) | hub_links
    sweep_df = variants.run_damping_sweep(
        create_spark_graph(spark, links), (0.85, 0.7), TWO_ITERATION_OPTIONS
    )
    runs = {
        damping: brute_force.pagerank(links, damping, steps=2)[0]
        for damping in (0.85, 0.7)
    }
    for damping, ranks in runs.items():
        assert_same_rows(
            sweep_df.filter(col("damping") == damping).select(
                "article_id", "page_rank"
            ),
            ranks.items(),
        )
    assert parcel_bytes[-1] < 20 * len(hub_links)


def test_shard_layout_shuffles_little_more_than_a_repartition(spark):
    graph = create_spark_graph(spark, LARGE_GRAPH)
    two_shards = shards.Shards(spark, 2)
    with shuffled(spark) as baseline_metrics:
        graph.table.repartition(2, "article_id").collect()
    with shuffled(spark) as metrics:
        assert len(_build_shard_layout(graph, [Walk()], two_shards).collect()) == 2
    assert 0 < metrics.bytes < 1.3 * baseline_metrics.bytes


def test_warm_start_does_not_reshuffle_links(spark, as_if_large):
    links = {
        node: sorted(set(random.Random(node).sample(range(500), 200)) - {node})
        for node in range(500)
    }
    graph = create_spark_graph(spark, links)
    initial_ranks = {node: (1 + node % 2) / 750 for node in links}
    with shuffled(spark) as cold_start_metrics:
        pagerank(graph, TWO_ITERATION_OPTIONS)
    with shuffled(spark) as metrics:
        ranks_df = variants.refresh_ranks(
            graph,
            create_ranks_df(spark, initial_ranks | {-1: 0.5}),
            TWO_ITERATION_OPTIONS,
        )
    expected, _ = brute_force.pagerank(links, steps=2, start=initial_ranks)
    assert_same_rows(
        ranks_df, [(node, initial_ranks[node], expected[node], 2) for node in links]
    )
    assert 0 < metrics.bytes < 1.25 * cold_start_metrics.bytes


def test_titles_are_joined_only_for_top_articles(spark, as_if_large):
    links = {node: [node % 3] * (node > 3) for node in range(2000)}
    graph = create_spark_graph(spark, links)
    ranks_df = create_ranks_df(spark, {node: 1 / (1 + node) for node in links})
    graph = replace(
        graph, table=graph.table.selectExpr("*", "string(article_id) AS title")
    )
    degree_stats = [(665, 0, 2), (666, 0, 1), (665, 0, 2), (0, 0, 4), (0, 1, 4)]
    expected = [
        (node + 1, node, str(node), 1 / (1 + node), *stats)
        for node, stats in enumerate(degree_stats)
    ]
    with shuffled(spark) as metrics:
        assert_same_rows(reports.get_top_articles(graph, ranks_df, 5), expected)
    assert 0 < metrics.rows < len(links) / 4


def test_build_graph_shuffles_only_broken_links(spark, as_if_large):
    rows = [
        (source, [*targets, source, 2**60 + source % 3])
        for source, targets in GRAPH.items()
    ]
    articles_df = spark.createDataFrame(
        rows, "article_id BIGINT, links ARRAY<BIGINT>"
    ).coalesce(2)
    with shuffled(spark) as metrics:
        graph = build_graph(articles_df)
    assert_same_rows(
        graph.links(),
        [(source, target) for source in GRAPH for target in GRAPH[source]],
    )
    assert 0 < metrics.rows < LINK_COUNT / 2


def test_small_rank_deltas_compress_close_to_their_bit_width():
    deltas = np.random.default_rng(0).integers(0, 2**18, 8000)
    compressed = shards.compress_numbers(deltas)
    assert shards.decompress_numbers(compressed, np.int64).tolist() == deltas.tolist()
    assert 8 * len(compressed) < 19 * len(deltas)
