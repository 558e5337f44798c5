"""End-to-end CLI tests that run the jobs from input files to output files."""

import hashlib
import json
import logging
import math
import shutil
from datetime import datetime
from types import SimpleNamespace

import pytest
import zstandard

from rankmill import cli
from rankmill.jobs.ingest import MARKER_NAME
from rankmill.jobs.serving import open_serving_tables
from rankmill.sources import layouts
from tests.support import brute_force
from tests.support.tables import (
    make_article_line,
    assert_same_rows,
    read_part_files,
    collect_tuples,
    write_rows,
    write_text,
)

LINES = [
    make_article_line(3, "an earlier version", [1]),
    make_article_line(
        1,
        "Rivers feed lakes, and lakes feed rivers.",
        [2, 3, 3, 1, 99],
        "Rivers\tand lakes",
    ),
    make_article_line(2, "Lakes freeze.", [1, 3, 4], "Lakes"),
    "not an article",
    make_article_line(3, "Mills stand by rivers.", [1, 2, 4], "Mills"),
    make_article_line(4, "", [], "Empty"),
]
QUERIES = ["rivers", "", "feed\tLAKES", "the", " rivers ", "oceans"]
ARTICLES = brute_force.parse_articles(LINES)
RANKS, DELTAS = brute_force.pagerank(
    brute_force.build_link_graph(ARTICLES), damping=0.7
)
EXPECTED_HITS = [
    (*hit, ARTICLES[hit[2]].title if hit[1] else None)
    for hit in brute_force.search(
        ARTICLES, RANKS, ["rivers", "feed\tLAKES", "the", "oceans"]
    )
]


@pytest.fixture(scope="module")
def rankmill(spark):
    return lambda *args: cli.run(
        spark, cli.build_parser().parse_args([str(arg) for arg in args])
    )


@pytest.fixture(autouse=True)
def reports(caplog):
    caplog.set_level(logging.INFO, "rankmill")
    return caplog


@pytest.fixture(scope="module")
def files(rankmill, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("files")
    paths = SimpleNamespace(
        corpus=base_dir / "corpus",
        queries=base_dir / "queries.txt",
        output=base_dir / "output",
    )
    write_text(paths.corpus / "a.jsonl", LINES[:3])
    write_text(paths.corpus / "b.jsonl", LINES[3:])
    write_text(paths.corpus / "_ignored", [make_article_line(5)])
    write_text(paths.queries, QUERIES)
    assert (
        rankmill("run", paths.corpus, paths.queries, paths.output, "--damping", 0.7)
        == 0
    )
    return paths


def test_run_orders_results_by_first_query_occurrence(spark, files):
    assert_same_rows(
        layouts.read_results(spark, str(files.output / "results")), EXPECTED_HITS
    )
    lines = read_part_files(files.output / "results")
    assert [line.rsplit("\t", 4)[:2] for line in lines] == [
        [hit[0], str(hit[1])] for hit in EXPECTED_HITS
    ]
    assert lines[-1] == "oceans\t0\t\t\t"


def test_pipeline_stages_run_individually(spark, rankmill, files, tmp_path, reports):
    assert rankmill("rank", files.corpus, tmp_path / "ranked", "--damping", 0.7) == 0
    log_path = write_text(tmp_path / "log", reports.messages)
    stats_path = write_text(
        tmp_path / "stats", ["GRAPH NODES: 4", "GRAPH EDGES: 8", "GRAPH DANGLING: 1"]
    )
    iterations_path = write_text(tmp_path / "steps", [len(DELTAS)])
    assert (
        rankmill(
            "compare-counts",
            stats_path,
            log_path,
            iterations_path,
            tmp_path / "ranked" / "convergence",
        )
        == 0
    )
    assert (
        rankmill(
            "index", files.corpus, tmp_path / "ranked" / "ranks", tmp_path / "index"
        )
        == 0
    )
    assert "INDEXED ARTICLES: 4" in reports.messages
    assert (
        rankmill(
            "search",
            files.queries,
            tmp_path / "index",
            tmp_path / "results",
            "--hits",
            1,
        )
        == 0
    )
    assert_same_rows(
        layouts.read_results(spark, str(tmp_path / "results")),
        [hit for hit in EXPECTED_HITS if hit[1] <= 1],
    )


def test_graph_only_overwrites_existing_output(spark, rankmill, files, tmp_path):
    write_text(tmp_path / "graph" / "part-earlier", ["9\t0\t"])
    assert rankmill("rank", files.corpus, tmp_path, "--graph-only") == 0
    assert [path.name for path in tmp_path.iterdir()] == ["graph"]
    graph = layouts.read_graph(spark, str(tmp_path / "graph"))
    assert_same_rows(
        graph.drop("outdeg"), brute_force.build_link_graph(ARTICLES).items()
    )
    assert rankmill("compare-graph", files.output / "graph", tmp_path / "graph") == 0


@pytest.mark.parametrize("stop", [["--graph-only"], ["--stop-after", 1]])
def test_partial_run_removes_stale_ranks(rankmill, files, tmp_path, stop):
    output_dir = tmp_path / "output"
    shutil.copytree(files.output, output_dir)
    write_text(output_dir / "saves" / "unrelated", ["stays"])
    assert (
        rankmill(
            "rank",
            files.corpus,
            output_dir,
            "--checkpoint-dir",
            output_dir / "saves",
            *stop,
        )
        == 0
    )
    assert {path.name for path in output_dir.iterdir()} == {
        "graph",
        "index",
        "results",
        "saves",
        "_retired",
    }
    assert (output_dir / "saves" / "unrelated").exists()


def test_rejects_output_dir_containing_input(rankmill, files, capsys):
    assert rankmill("rank", files.corpus, files.corpus / "..") == 1
    assert "contains the input" in capsys.readouterr().err


def test_ask_prints_hits_for_single_query(rankmill, files, capsys):
    assert rankmill("ask", files.output / "index", "The RIVERS!") == 0
    output_rows = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    assert [(int(fields[1]), fields[3]) for fields in output_rows] == [
        (hit[2], hit[4]) for hit in EXPECTED_HITS[:2]
    ]


def test_index_fails_on_malformed_or_duplicate_ranks(rankmill, files, tmp_path):
    with pytest.raises(Exception, match="malformed line"):
        rankmill(
            "index",
            files.corpus,
            write_text(tmp_path / "bad", ["1\t0.5", "77\tNaN"]),
            tmp_path / "index",
        )
    assert (
        rankmill(
            "index",
            files.corpus,
            write_text(tmp_path / "twice", ["1\t0.5"] * 2),
            tmp_path / "index",
        )
        == 1
    )
    assert rankmill("ask", tmp_path / "index", "rivers") == 1


def test_update_index_applies_edits_to_existing_index(
    rankmill, files, tmp_path, capsys
):
    index_dir = tmp_path / "index"
    edits_path = tmp_path / "edits.parquet"
    timestamp = datetime(2025, 3, 3)
    shutil.copytree(files.output / "index", index_dir)
    write_rows(
        edits_path,
        "article_edits",
        [(1, 4, timestamp, False, "Oceans", "Oceans are salty.", [], timestamp)],
    )
    assert (
        rankmill("update-index", edits_path, index_dir)
        == rankmill("ask", index_dir, "oceans")
        == 0
    )
    position, article_id, score, title = capsys.readouterr().out.split()
    assert (position, article_id, float(score), title) == (
        "1",
        "4",
        pytest.approx(RANKS[4] * math.log(4)),
        "Oceans",
    )


def test_refresh_updates_ranks_index_and_results(spark, rankmill, files, tmp_path):
    table_dir = tmp_path / "table"
    index_dir = tmp_path / "index"
    edits_path = tmp_path / "edits"
    timestamp = datetime(2025, 3, 3)
    shutil.copytree(files.output / "index", index_dir)
    edits = [(1, 4, timestamp, False, "Oceans", "Rivers fill oceans.", [1], timestamp)]
    write_rows(edits_path, "article_edits", edits)
    assert rankmill("store-articles", files.corpus, table_dir) == 0
    args = (
        table_dir,
        index_dir,
        files.output / "ranks",
        edits_path,
        files.queries,
        tmp_path / "new",
    )
    assert rankmill("refresh", *args, "--max-iterations", 3) == 0
    articles = brute_force.apply_edits(ARTICLES, edits)
    ranks, _ = brute_force.pagerank(
        brute_force.build_link_graph(articles), steps=3, start=RANKS
    )
    results = layouts.read_results(spark, str(tmp_path / "new" / "results"))
    assert_same_rows(
        results.drop("title"),
        brute_force.search(articles, ranks, {hit[0] for hit in EXPECTED_HITS}),
    )


def test_search_uses_only_latest_loaded_index(spark, rankmill, files, tmp_path, capsys):
    serving_dir = tmp_path / "served"
    title = '"Öl" \\ rivers'
    assert rankmill("export-index", files.output / "index", tmp_path / "export") == 0
    assert rankmill("load-index", tmp_path / "export", serving_dir) == 0
    assert rankmill("search", files.queries, serving_dir, tmp_path / "results") == 0
    assert_same_rows(
        layouts.read_results(spark, str(tmp_path / "results")), EXPECTED_HITS
    )
    write_text(tmp_path / "second" / "docs" / "part-0", [f"9\t0.5\t{title}"])
    write_text(tmp_path / "second" / "postings" / "part-0", ["rivers\t9:3"])
    assert (
        rankmill("load-index", tmp_path / "second", serving_dir)
        == rankmill("ask", serving_dir, "rivers")
        == 0
    )
    assert capsys.readouterr().out == f"1\t9\t1.5\t{title}\n"


def test_score_runs_all_checks(rankmill, files, tmp_path, reports):
    truth_dir = tmp_path / "truth"
    run_dir = tmp_path / "run"
    stats = ["GRAPH NODES: 4", "GRAPH EDGES: 8", "GRAPH DANGLING: 1"]
    shutil.copytree(files.output, run_dir)
    for name, subdir in (("graph", "graph"), ("ranks", "ranks"), ("search", "results")):
        write_text(truth_dir / f"{name}.truth", read_part_files(run_dir / subdir))
    write_text(truth_dir / "stats.truth", stats)
    write_text(truth_dir / "iterations.truth", [len(DELTAS)])
    assert (
        rankmill("score", truth_dir, run_dir, tmp_path / "report") == 1
        and "total_points=35" in reports.text
    )
    write_text(run_dir / "run.log", [*stats, f"PAGERANK ITERATIONS: {len(DELTAS)}"])
    assert rankmill("score", truth_dir, run_dir, tmp_path / "report") == 0


def test_failed_load_preserves_serving_tables(spark, rankmill, files, tmp_path):
    export_dir = tmp_path / "export"
    serving_dir = tmp_path / "served"
    assert rankmill("export-index", files.output / "index", export_dir) == 0
    assert (
        rankmill("load-index", export_dir, serving_dir)
        == rankmill("load-index", export_dir, serving_dir)
        == 0
    )
    write_text(export_dir / "postings" / "part-bad", ["rivers\t1:0.5,2"])
    with pytest.raises(Exception, match="malformed line"):
        rankmill("load-index", export_dir, serving_dir)
    weights = brute_force.compute_term_weights(ARTICLES)
    expected = [
        (term, *posting) for term in weights for posting in weights[term].items()
    ]
    assert_same_rows(open_serving_tables(spark, str(serving_dir)).postings, expected)


def test_ranks_are_compared_by_value_and_by_order(rankmill, files, tmp_path):
    ascending_path = write_text(
        tmp_path / "truth",
        [
            f"{article_id}\t{RANKS[article_id]}"
            for article_id in sorted(RANKS, key=RANKS.get)
        ],
    )
    assert rankmill("compare-ranks", ascending_path, files.output / "ranks") == 0
    assert (
        rankmill("compare-ranks", ascending_path, ascending_path, "--part", "order")
        == 1
    )
    assert (
        rankmill(
            "compare-ranks",
            ascending_path,
            write_text(tmp_path / "empty", []),
            "--part",
            "values",
        )
        == 1
    )


def test_search_results_are_compared_by_query(rankmill, tmp_path, reports):
    truth_path = write_text(tmp_path / "truth", ["a\t1\t7\t2.0\tSeven", "b\t0\t\t\t"])
    assert rankmill("compare-search", truth_path, truth_path) == 0
    assert (
        rankmill(
            "compare-search", truth_path, write_text(tmp_path / "half", ["b\t0\t\t\t"])
        )
        == 1
    )
    assert {"QUERIES PASSED: 2/2", "QUERIES PASSED: 1/2"} <= set(reports.messages)


def test_validates_candidates_and_runs_whatif(
    rankmill, files, tmp_path, reports, capsys
):
    lines = [make_article_line(100 + offset, links=[2]) for offset in range(2)]
    pages_path = write_text(tmp_path / "pages.jsonl", lines)
    rule_args = ["--budget", 2, "--first-id", 100]
    assert rankmill("validate", pages_path, *rule_args) == 0
    assert rankmill("validate", write_text(tmp_path / "none.jsonl", [])) == 1
    assert {"CANDIDATE PAGES: 2", "LINE 0: page_count"} <= set(reports.messages)
    assert (
        rankmill(
            "whatif",
            files.corpus,
            pages_path,
            tmp_path / "tried",
            "--target",
            2,
            "--goal",
            1,
            *rule_args,
        )
        == 0
    )
    baseline_position = brute_force.position(
        brute_force.compute_article_ranks(ARTICLES), 2
    )
    assert (
        capsys.readouterr().out
        == f"TARGET 2: position {baseline_position} -> 1 (full)\n"
    )


def test_ingest_publishes_only_valid_releases_and_is_idempotent(
    rankmill, tmp_path, reports, capsys
):
    chunk = zstandard.compress("".join(f"{line}\n" for line in LINES).encode())
    for release, content in (
        ("sound", chunk),
        ("altered", zstandard.compress(b"{}\n")),
    ):
        entry = {
            "file": "all.jsonl.zst",
            "sha256": hashlib.sha256(chunk).hexdigest(),
            "records": len(LINES),
        }
        write_text(
            tmp_path / release / "manifest.json",
            [json.dumps({"chunks": [entry]}, indent=2)],
        )
        (tmp_path / release / entry["file"]).write_bytes(content)
    corpus_dir = tmp_path / "corpus"
    extra_path = write_text(tmp_path / "extra.jsonl", [make_article_line(8)])

    assert (
        rankmill(
            "ingest",
            tmp_path / "sound",
            tmp_path / "altered",
            corpus_dir,
            "--extra",
            extra_path,
        )
        == 1
    )
    assert capsys.readouterr().out.split()[1::2] == ["published", "checksum_mismatch"]
    assert read_part_files(corpus_dir) == [*LINES, make_article_line(8)]
    assert (
        rankmill("ingest", tmp_path / "sound", corpus_dir)
        == rankmill("ingest", tmp_path / "sound", corpus_dir)
        == 0
    )
    (corpus_dir / MARKER_NAME).unlink()
    assert rankmill("ingest", tmp_path / "sound", corpus_dir) == 0
    assert ["UP TO DATE" in message for message in reports.messages] == [
        False,
        False,
        True,
        False,
    ]
    assert read_part_files(corpus_dir) == LINES


def test_named_query_writes_result_and_quarantine(spark, rankmill, tables, tmp_path):
    assert rankmill("query", "rejected_lines", tables.path, tmp_path) == 0
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")),
        collect_tuples(tables.stated("rejected_lines")),
    )
    quarantined = spark.read.parquet(str(tmp_path / "quarantine")).drop("reason")
    assert set(collect_tuples(quarantined)) < set(tables.rows("article_lines"))
