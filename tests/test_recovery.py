"""Test that incremental updates and streams produce the same tables regardless of batching or crash recovery."""

import threading

import pytest
from rankmill.jobs.updates import ArticleTable, GraphTable
from rankmill.plans import streams
from rankmill.plans.inputs import DataFolder
from rankmill.runtime.iteration import Loop
from rankmill.runtime.session import (
    DEFAULT_SETTINGS,
    STATE_STORE_SETTING,
    session_settings,
)
from rankmill.streaming import corpus, requests
from rankmill.streaming.feeds import read_feed
from tests.support import brute_force
from tests.support.tables import assert_same_rows, collect_tuples, write_rows

# Query name -> (source table, streaming job, loader for the job's static input, if any).
STREAMS = {
    "stream_ingest_articles": ("article_lines", corpus.ingest_articles, None),
    "stream_article_state": ("article_edits", corpus.track_article_state, None),
    "stream_term_dictionary": (
        "article_edits",
        corpus.track_term_dictionary,
        DataFolder.articles,
    ),
    "stream_link_bursts": (
        "article_edits",
        corpus.watch_link_bursts,
        DataFolder.articles,
    ),
    "stream_search_requests": (
        "search_requests",
        requests.answer_requests,
        DataFolder.ranked_index,
    ),
    "stream_latency_alerts": ("search_requests", requests.watch_latency, None),
    "stream_trending_queries": ("search_requests", requests.track_trending, None),
    "stream_search_sessions": ("search_requests", requests.track_sessions, None),
}
FEW_PARTITIONS = {"spark.sql.shuffle.partitions": "2"}


@pytest.fixture
def data(spark, tables):
    return DataFolder(spark, tables.path)


@pytest.fixture
def newest_edits_first(data):
    edits_df = data.table("article_edits")
    return [
        edits_df.filter("hour(edited_at) >= 2"),
        edits_df.filter("edit_id % 2 = 0"),
        edits_df,
    ]


def run_with_restart(spark, tables, tmp_path, table_name, job, load_static):
    rows = tables.rows(table_name)[::-1]
    static_inputs = [load_static(DataFolder(spark, tables.path))] if load_static else []

    def run_stream():
        with session_settings(spark, FEW_PARTITIONS):
            return job(
                read_feed(spark, str(tmp_path / "feed"), table_name),
                *static_inputs,
                str(tmp_path / "job")
            ).result()

    write_rows(tmp_path / "feed" / "first.parquet", table_name, rows[::2])
    run_stream()
    # Simulate a crash after the batch is written but before Spark commits it to the checkpoint.
    for commit_file in tmp_path.glob("job/**/_checkpoint/commits/*"):
        commit_file.unlink()
    write_rows(tmp_path / "feed" / "second.parquet", table_name, rows[1::2])
    return run_stream()


@pytest.mark.parametrize("name", STREAMS)
def test_stream_replays_uncommitted_batch_and_handles_late_data(
    spark, tables, tmp_path, name
):
    assert_same_rows(
        run_with_restart(spark, tables, tmp_path, *STREAMS[name]),
        collect_tuples(tables.stated(name)),
    )


def test_streaming_ranks_recover_after_restart_and_preserve_session_config(
    spark, tables, tmp_path, monkeypatch
):
    aqe_settings = set()
    original_advance = Loop.advance

    def record_aqe_and_advance(*args):
        if threading.current_thread() is not threading.main_thread():
            aqe_settings.add(spark.conf.get("spark.sql.adaptive.enabled"))
        return original_advance(*args)

    monkeypatch.setattr(Loop, "advance", record_aqe_and_advance)
    ranks_df = run_with_restart(
        spark,
        tables,
        tmp_path,
        "article_edits",
        corpus.track_ranks,
        DataFolder.articles,
    )
    estimates = dict(collect_tuples(ranks_df))
    expected = brute_force.compute_article_ranks(tables.edited_articles)
    assert (
        estimates.keys() == expected.keys()
        and sum(abs(estimates[node] - expected[node]) for node in expected) <= 0.01
    )
    assert aqe_settings == {"true"}


def test_backfill_is_idempotent_with_default_state_store(spark, tables, tmp_path):
    with session_settings(
        spark,
        {STATE_STORE_SETTING: DEFAULT_SETTINGS[STATE_STORE_SETTING], **FEW_PARTITIONS},
    ):
        streams.stream_latency_alerts(spark, tables.path, str(tmp_path))
        rerun_df = streams.stream_latency_alerts(spark, tables.path, str(tmp_path))
    assert_same_rows(rerun_df, collect_tuples(tables.stated("stream_latency_alerts")))


def test_merge_handles_late_and_duplicate_edits(
    spark, tables, data, newest_edits_first, tmp_path
):
    table = ArticleTable(spark, str(tmp_path))
    table.create(data.articles())
    for edits_df in newest_edits_first:
        table.merge(edits_df)
    assert_same_rows(table.read(), collect_tuples(tables.stated("merge_article_edits")))


def test_incremental_graph_update_matches_full_rebuild(
    spark, tables, data, newest_edits_first, tmp_path
):
    table = GraphTable(spark, str(tmp_path))
    table.create(data.articles())
    for edits_df in newest_edits_first:
        table.apply(edits_df)
    assert table.apply(newest_edits_first[-1]).isEmpty()
    expected = brute_force.build_link_graph(tables.edited_articles).items()
    assert_same_rows(table.read().table.select("article_id", "targets"), expected)
