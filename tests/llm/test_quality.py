"""Test quality counts against a pure-Python reference, and each rule on a text that violates it."""

import random
from collections import Counter

import pytest

from rankmill.llm import queries
from rankmill.llm.quality import QualityRule, assess_documents
from tests.llm.support import (
    assert_rows_equal,
    get_data_dir,
    create_documents_df,
    make_edge_case_rows,
    prose,
    read_sample_rows,
)
from tests.support.tables import collect_tuples

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_expected_counts(text):
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_multiline_text(n_lines, template="{}"):
    return "\n".join(
        template.format(f"{prose(i, 3)} the {prose(-i - 50, 3)}")
        for i in range(n_lines)
    )


def test_counts_match_reference(spark):
    rng = random.Random(4)
    texts = [
        " ".join(rng.choices(["a", "b\n", "#"], [8, 1, 1], k=rng.randrange(60)))
        for _ in range(200)
    ]
    texts += [
        "x " * 8,
        "x " * 9,
        "l\nl\r\nl\n \n \nl",
        f"{prose(5, 40_000)} {prose(5, 20)}",
    ]
    rows = make_edge_case_rows() + list(enumerate(texts, 1000))
    expected = [(doc_id, *compute_expected_counts(text)) for doc_id, text in rows]
    assert_rows_equal(
        assess_documents(create_documents_df(spark, rows)).select(
            "doc_id", *COUNT_COLUMNS
        ),
        expected,
    )


def test_each_rule_flags_its_violation(spark):
    cases = [
        (make_multiline_text(10), []),
        (make_multiline_text(2), ["n_words"]),
        (make_multiline_text(10, "{}" + "x" * 60), ["mean_word_length"]),
        (make_multiline_text(10, "{}##"), ["symbols_per_word"]),
        (make_multiline_text(10).replace(" ", "x "), ["stop_word_share"]),
        (f"{make_multiline_text(1)} " * 5, ["repeat_word_share"]),
        (make_multiline_text(10, "{}\nsame line"), ["duplicate_line_share"]),
        (make_multiline_text(10, "- {}"), ["bullet_line_share"]),
        (make_multiline_text(10, "{}..."), ["ellipsis_line_share"]),
        (make_multiline_text(10).upper(), ["capital_line_share"]),
        (None, ["n_words", "mean_word_length", "stop_word_share"]),
    ]
    assessed_df = assess_documents(
        create_documents_df(
            spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
        )
    )
    expected = [
        (doc_id, failed_rules, not failed_rules)
        for doc_id, (_, failed_rules) in enumerate(cases)
    ]
    assert_rows_equal(assessed_df.select("doc_id", "failed_rules", "kept"), expected)


def test_bounds_are_inclusive_and_unknown_metrics_raise(spark):
    docs_df = create_documents_df(
        spark, [(n_words, "w " * n_words) for n_words in range(1, 5)]
    )
    passed_df = (
        assess_documents(docs_df, [QualityRule("n_words", least=2, most=3)])
        .filter("kept")
        .select("doc_id")
    )
    assert_rows_equal(passed_df, [(2,), (3,)])
    with pytest.raises(ValueError, match="beauty"):
        assess_documents(docs_df, [QualityRule("beauty", least=1)])


def test_empty_input(spark):
    assert assess_documents(create_documents_df(spark, [])).count() == 0


def test_query_avoids_python_udfs_and_matches_labels(spark):
    result_df = queries.quality_verdicts(spark, get_data_dir())
    expected_counts = [
        (doc_id, *compute_expected_counts(text))
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
    ]
    expected = [
        (*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in expected_counts
    ]
    assert_rows_equal(
        result_df.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan

    verdicts = dict(
        collect_tuples(result_df.filter("n_words >= 20").select("doc_id", "kept"))
    )
    matches = [
        verdicts[doc_id] == label
        for doc_id, label in read_sample_rows("labels", "doc_id", "quality")
        if doc_id in verdicts
    ]
    assert sum(matches) >= 0.95 * len(matches)
