"""Tests that every query handles empty input tables."""

import pytest

from rankmill.plans.catalog import named_queries
from tests.support.tables import Tables, collect_tuples

EXPECTED_SUMMARY_ROWS = {
    "approx_vocabulary": [("all", "", 0, 0, 0, 0)],
    "corpus_quality_report": [(0,) * 13],
    "graph_fingerprint": [(0,) * 4],
    "graph_stats": [(0,) * 7],
}


# The main jobs, plus one query per type of iterative algorithm. The others run with --thorough.
MAIN_QUERIES = """
    ingest_release parse_articles build_link_graph rank_articles resume_ranking convergence_trace build_search_index
    load_index_tables batch_search approx_search search_posting_blocks refresh_search_results score_runs clicks_to_hub
    core_numbers link_communities cluster_article_topics whatif_position stream_rank_updates approx_ranks damping_sweep
    damping_position_shift
""".split()
CASES = [
    (
        name
        if name in {*MAIN_QUERIES, *EXPECTED_SUMMARY_ROWS}
        else pytest.param(name, marks=pytest.mark.thorough)
    )
    for name in named_queries()
]


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    return Tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("name", CASES)
def test_empty_input_returns_no_rows_or_zero_counts(spark, empty_tables, name):
    assert collect_tuples(
        named_queries()[name](spark, empty_tables.path)
    ) == EXPECTED_SUMMARY_ROWS.get(name, [])
