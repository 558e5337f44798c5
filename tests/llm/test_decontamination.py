"""Test benchmark overlap detection against a brute-force n-gram search."""

import re
from collections import defaultdict

import pyarrow as pa
import pytest

from rankmill.llm import queries, statements
from rankmill.llm.decontamination import (
    MAX_BROADCAST_BYTES,
    find_overlap,
    drop_contaminated_documents,
    remove_contaminated_spans,
)
from tests.llm.support import (
    assert_documents_equal,
    assert_rows_equal,
    get_data_dir,
    create_documents_df,
    create_df,
    make_edge_case_rows,
    prose,
    stated,
)

QUESTION = "Which of the four rivers, in your view, runs past the old mill?"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION.upper()),
    (9, QUESTION.upper()),
    (3, "Émile's answer"),
    (4, "lonely"),
    (5, None),
    (6, "?!"),
    (None, "nameless item"),
    (7, " ".join(prose(10, 120_000).split()[-12:])),
]
CONTAMINATION_ROWS = [
    (1000, f"Before: {QUESTION} After."),
    (1001, "which-of_the FOUR rivers\nin your view runs past"),
    (1002, "which of the four rivers in your view runs"),
    (1003, "émile's answer, but Émile S ANSWER"),
    (1004, "lonely lonelyish nameless item"),
    (None, "so lonely"),
]


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_df(spark, items, item_id=pa.int64(), text=pa.string())


def compute_expected_contamination(rows):
    def tokenize(text):
        return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))

    ngram_index = defaultdict(set)
    for item_id, item_tokens in (
        (item_id, tokenize(text)) for item_id, text in BENCHMARK_ITEMS if tokenize(text)
    ):
        for start in range(max(len(item_tokens) - 9, 1)):
            ngram_index[item_tokens[start : start + 10]].add(item_id)
    for doc_id, text in set(rows):
        tokens = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(tokens) - length + 1):
                if item_ids := ngram_index.get(tokens[start : start + length]):
                    matched_positions |= set(range(start + 1, start + length + 1))
                    matched_item_ids |= item_ids
        yield doc_id, len(tokens), sorted(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        )


@pytest.mark.parametrize("max_broadcast_bytes", [MAX_BROADCAST_BYTES, 0])
def test_finds_overlap_with_and_without_broadcast(
    spark, as_if_large, max_broadcast_bytes
):
    rows = make_edge_case_rows() + CONTAMINATION_ROWS
    overlap_df = find_overlap(
        create_documents_df(spark, rows),
        create_benchmark_df(spark),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    assert_rows_equal(
        overlap_df.drop("text_hash"), compute_expected_contamination(rows)
    )
    plan = overlap_df._jdf.queryExecution().executedPlan().toString()
    assert ("BroadcastHashJoin" in plan) == bool(
        max_broadcast_bytes
    ) and "Python" not in plan


def test_removes_contaminated_documents_or_spans(spark):
    clean_rows = [
        CONTAMINATION_ROWS[2],
        CONTAMINATION_ROWS[2],
        (1000, "another text under the same id"),
        (None, None),
        (8, ""),
    ]
    documents_df = create_documents_df(
        spark,
        [
            *clean_rows,
            CONTAMINATION_ROWS[0],
            CONTAMINATION_ROWS[3],
            (None, "(lonely) rest"),
        ],
    )
    assert_documents_equal(
        drop_contaminated_documents(documents_df, create_benchmark_df(spark)),
        clean_rows,
    )
    decontaminated_rows = [
        (1000, "Before: After."),
        (1003, "émile's answer, but "),
        (None, "(rest"),
    ]
    assert_documents_equal(
        remove_contaminated_spans(documents_df, create_benchmark_df(spark)),
        clean_rows + decontaminated_rows,
    )


def test_handles_empty_inputs(spark):
    assert (
        find_overlap(create_documents_df(spark, []), create_benchmark_df(spark)).count()
        == 0
    )
    assert_rows_equal(
        find_overlap(
            create_documents_df(spark, [(1, "a b")]), create_benchmark_df(spark, [])
        ).drop("text_hash"),
        [(1, 2, [], [])],
    )


def test_overlap_query_matches_duckdb(spark):
    assert_rows_equal(
        queries.benchmark_overlap(spark, get_data_dir()),
        stated(statements.BENCHMARK_OVERLAP_SQL),
    )
