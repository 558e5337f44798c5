"""Scalability tests: work must stay bounded as corpus size, stream history and path length grow."""

import random
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from rankmill.jobs import ingest
from rankmill.operators.graph import cores, cycles, hubs, routes
from rankmill.operators.search import bm25
from rankmill.operators.search.queries import explode_query_terms
from rankmill.operators.skew import join_many
from rankmill.plans.inputs import DataFolder
from rankmill.runtime.iteration import Loop
from rankmill.runtime.scratch import SHARED_FOLDER_SETTING, materialize, scratch_scope
from rankmill.runtime.session import session_settings
from rankmill.streaming import corpus, requests
from rankmill.streaming.feeds import read_feed
from tests.support.tables import (
    assert_same_rows,
    build_text_index,
    made_up_word,
    create_spark_graph,
    collect_tuples,
    write_rows,
)
from tests.test_graph_structure import expected_clicks, expected_cores, expected_sinks

NOON = datetime(2025, 3, 3, 12)


def create_articles_df(spark, texts):
    rows = [(article_id, "", text, []) for article_id, text in texts.items()]
    return spark.createDataFrame(
        rows, "article_id BIGINT, title STRING, body STRING, links ARRAY<BIGINT>"
    )


def list_scratch_tables(spark):
    return set(Path(spark.conf.get(SHARED_FOLDER_SETTING)).glob("rankmill-*/*"))


def count_rows_per_partition(df):
    return Counter(
        partition_id
        for (partition_id,) in collect_tuples(df.select(spark_partition_id()))
    )


@pytest.mark.parametrize(
    ("operator", "expected"),
    [
        (hubs.clicks_to_hub, expected_clicks),
        (cores.core_numbers, expected_cores),
        (cycles.rank_sinks, expected_sinks),
    ],
)
def test_iteration_count_is_bounded_on_long_cycle_and_chain(
    spark, monkeypatch, operator, expected
):
    ids = random.Random(5).sample(range(10**6), 4000)
    cycle, chain = ids[:2000], ids[2000:]
    graph = {node: [cycle[i - 1]] for i, node in enumerate(cycle)}
    graph |= {node: [target] for node, target in zip(chain, [cycle[0], *chain])}
    steps, original_advance = [], Loop.advance
    monkeypatch.setattr(
        Loop, "advance", lambda *args: steps.append(1) or original_advance(*args)
    )
    assert_same_rows(operator(create_spark_graph(spark, graph)), expected(graph))
    assert len(steps) <= 50


def test_pointer_join_matches_left_join_without_broadcast(spark, as_if_large):
    state_df = spark.range(200).selectExpr(
        "id AS article_id", "if(id < 150, 7, nullif(id, 199)) AS ahead"
    )
    lookup_df = spark.range(180).selectExpr("id AS ahead", "-id AS value")
    joined_df = routes.join_on_pointer(
        Loop(8), state_df, lookup_df, "ahead", most_rows=10**9
    )
    assert_same_rows(
        joined_df, collect_tuples(state_df.join(lookup_df, "ahead", "left"))
    )


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_join_many_spreads_skewed_output_across_partitions(spark, threshold):
    left_df = spark.range(4000).selectExpr("if(id < 400, 0, id) AS key", "id")
    right_df = materialize(
        spark.range(4000).selectExpr("if(id < 500, 0, id) AS key", "id AS partner")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        row_counts = count_rows_per_partition(join_many(left_df, right_df, "key"))
    assert (
        row_counts.total() == 400 * 500 + 3500
        and max(row_counts.values()) < 0.65 * row_counts.total()
    )


def test_common_term_candidates_are_pruned_and_balanced(spark, as_if_large):
    texts = [
        f"common {made_up_word(i % 100)} {'filler ' * (i % 67)}" for i in range(900)
    ]
    keys_df = spark.createDataFrame(
        [(f"common {made_up_word(i)}",) for i in range(100)], "query_key STRING"
    )
    gains_df = materialize(
        bm25.compute_term_gains(
            build_text_index(spark, texts), explode_query_terms(keys_df)
        )
    )
    row_counts = count_rows_per_partition(
        bm25.select_candidates_by_band(explode_query_terms(keys_df), gains_df, 10)
    )
    assert (
        row_counts.total() < 0.1 * 100 * 900
        and max(row_counts.values()) < 0.5 * row_counts.total()
    )


def test_ingest_does_not_rehash_unchanged_chunks(spark, tables, tmp_path, monkeypatch):
    def raise_on_rehash(lines_df):
        error_expr = "string(raise_error('hashed again')) AS actual_sha256"
        return lines_df.selectExpr(
            "release_id", "file_name", "1L AS actual_records", error_expr
        )

    data = DataFolder(spark, tables.path)
    args = data.table("article_lines"), data.table("release_manifests"), str(tmp_path)
    initial_releases = collect_tuples(ingest.publish_releases(*args).releases)
    monkeypatch.setattr(ingest, "chunk_digests", raise_on_rehash)
    rerun = ingest.publish_releases(*args)
    assert not rerun.loaded
    assert_same_rows(rerun.releases, initial_releases)


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    before = list_scratch_tables(spark)
    with scratch_scope(spark):
        assert (
            materialize(outer_df).count() == 3 and list_scratch_tables(spark) > before
        )
    assert list_scratch_tables(spark) == before and outer_df.count() == 3


def test_micro_batches_clean_up_scratch_tables_and_compact_layers(spark, tmp_path):
    for i in range(20):
        edit = (i, i % 10, NOON + timedelta(minutes=i), False, "", "", [100], NOON)
        write_rows(tmp_path / "feed" / f"{i}.parquet", "article_edits", [edit])
    before = list_scratch_tables(spark)
    feed = read_feed(spark, str(tmp_path / "feed"), "article_edits", files_per_batch=1)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        alerts_df = corpus.watch_link_bursts(
            feed, create_articles_df(spark, {1: ""}), str(tmp_path / "job")
        ).result()
    assert collect_tuples(alerts_df) == [(NOON, 100, 10, 20)]
    # The only remaining scratch table holds the links of the static articles.
    assert len(list_scratch_tables(spark) - before) == 1
    assert (
        "[8, 16, 17, 18, 19, 20]"
        in (tmp_path / "job" / "planted" / "_commits" / f"{20:010d}.json").read_text()
    )


def test_repeated_search_skips_index_lookup(spark, tmp_path):
    def run_search(index, request_id, text):
        request = (request_id, NOON, 1, text, 200, 1.0, NOON)
        write_rows(
            tmp_path / "feed" / f"{request_id}.parquet", "search_requests", [request]
        )
        feed = read_feed(spark, str(tmp_path / "feed"), "search_requests")
        with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            return requests.answer_requests(feed, index, str(tmp_path / "job")).result()

    run_search(build_text_index(spark, ["red fox", "hen"]), 1, "red fox")
    assert_same_rows(
        run_search(None, 2, "Fox, red"), [(1, 1, [0], 0.0), (2, 1, [0], 0.0)]
    )
