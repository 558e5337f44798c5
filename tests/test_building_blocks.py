"""Tests for row-level functions, grouping, salted joins, line-delimited files and the shared scratch directory."""

import gzip
import random
from collections import Counter
from datetime import datetime
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, desc, length, lit

from rankmill.functions import text
from rankmill.functions.clock import time_bucket_start
from rankmill.functions.numbers import score_desc_order
from rankmill.operators.corpus.articles import parse_articles
from rankmill.operators.grouping import with_running_totals
from rankmill.operators.request_log import summarize_timings
from rankmill.operators.skew import fits_broadcast, join_skewed, plan_salting
from rankmill.runtime.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    resolve_shared_folder,
)
from rankmill.runtime.session import session_settings
from rankmill.sources.versioned import KeyedTable
from tests.support import brute_force
from tests.support.odd_tables import EDGE_CASE_LINES
from tests.support.tables import assert_same_rows, collect_tuples, write_text


def test_tokenization_and_whitespace_handling_match_python(spark):
    rng = random.Random(1)
    fragments = [
        *"abAB'' .1\u00e9\u0130\u212a\u200b\ufeff",
        "the",
        " of ",
        *text.WHITE_SPACE[::3],
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)
    ] + [*text.WHITE_SPACE]
    result = spark.createDataFrame(texts, "string").select(
        "value",
        text.tokens("value"),
        text.term_counts("value"),
        text.normalize_whitespace("value"),
        text.trim_whitespace("value"),
    )
    for value, tokens, counts, normalized, trimmed in result.collect():
        assert tokens == brute_force.tokens(value)
        assert counts == sorted(Counter(tokens).items())
        assert (normalized.split(" "), trimmed) == (
            value.split() or [""],
            value.strip(),
        )


def test_parsing_malformed_lines_matches_strict_parser(spark):
    # Synthetic lines, each deliberately corrupted at one or two positions.
    rng = random.Random(2)
    lines = list(EDGE_CASE_LINES)
    for i in range(4000):
        chars = list(
            f'{{"id":{1000 + i},"title":"a\\n b","text":"c","links":[1,-2,3.5,"4"],"x":{{"id":null}}}}'
        )
        for _ in range(rng.randint(1, 2)):
            chars[rng.randrange(len(chars))] = rng.choice(
                [*'{}[]",:.-0e\\ \t', "", "true"]
            )
        lines.append("".join(chars))
    articles = parse_articles(
        spark.createDataFrame(
            list(enumerate(lines)), "line_id BIGINT, line_text STRING"
        )
    )
    expected = [
        (article_id, *content)
        for article_id, content in brute_force.parse_articles(lines).items()
    ]
    assert_same_rows(articles.drop("line_id"), expected)


def test_parser_accepts_oversized_numbers_and_keys(spark):
    # Synthetic lines; the last three are deliberately invalid.
    digits, key = "7" * 1100, "k\\n" * 30_000
    lines = [
        f'{{"id":1,"text":"{digits} \\"{digits}\\":","links":[2,{digits},-{digits}.{digits},3]}}',
        f'{{"{key}" :5,"id":2,"title":"{"t" * 60}"}}',
        f'{{"id":{digits}}}',
        f'{{"id":4,"x":0{digits}}}',
        f'{{"id":5,"{key}\\x":1}}',
    ]
    articles = parse_articles(
        spark.createDataFrame(
            list(enumerate(lines)), "line_id BIGINT, line_text STRING"
        )
    )
    assert_same_rows(
        articles,
        [(1, 0, "", f'{digits} "{digits}":', [2, 3]), (2, 1, "t" * 60, "", [])],
    )


@pytest.mark.parametrize("depth", [1, 98, 99, 997, 50_000])
def test_parser_accepts_any_nesting_depth_and_stays_strict(spark, depth):
    # Synthetic lines; all but the first two are deliberately invalid.
    arrays = "[" * depth + "]" * depth
    objects = '{"k":' * depth + '"]"' + "}" * depth
    lines = [
        f'{{"id":9,"x":[{arrays}],"id":1,"text":"[[[kept"}}',
        f'{{"id":2,"title":{arrays},"text":{objects},"links":[1,{arrays},{objects}]}}',
        f'{{"id":{objects}}}',
        f'{{"id":4,"x":{arrays}}},"y":1',
        f'{{"id":5,"x":{arrays}}} trailing',
        f'{{"id":6,"x":{arrays}}},1]',
    ]
    invalid_values = ["'a'", "NaN", "01", '"\t"', "[1,]", "[}", "/**/1", '"\\q"']
    lines += [
        f'{{"id":7,"x":{"[" * depth}{value}{"]" * depth}}}' for value in invalid_values
    ]
    articles = parse_articles(
        spark.createDataFrame(
            list(enumerate(lines)), "line_id BIGINT, line_text STRING"
        )
    )
    assert_same_rows(articles, [(1, 0, "", "[[[kept", []), (2, 1, "", "", [1])])


def test_text_over_twenty_million_characters_is_not_truncated(spark):
    line_expr = """concat('{"id":1,"text":"', repeat('ab ', 7000000 + int(id)), '"}') AS line_text"""
    articles = parse_articles(spark.range(1).selectExpr("id AS line_id", line_expr))
    assert collect_tuples(articles.select("article_id", length("body"))) == [
        (1, 21_000_000)
    ]


def test_scores_equal_to_nine_significant_digits_are_ordered_by_id(spark):
    scores = dict(
        enumerate(
            [
                0.0,
                9.9999999996,
                10.0,
                1.000000001,
                1.000000004,
                1.00000001,
                1e-200,
                0.0,
                0.1,
                0.3 / 3,
            ]
        )
    )
    df = spark.createDataFrame(list(scores.items()), "id INT, score DOUBLE").orderBy(
        *score_desc_order("score", "id")
    )
    assert [row.id for row in df.collect()] == brute_force.sort_keys_by_score(scores)


def test_time_buckets_ignore_daylight_saving(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        dst_gap_df = spark.sql("SELECT TIMESTAMP_NTZ '2025-03-09 02:44:59' AS moment")
        assert collect_tuples(dst_gap_df.select(time_bucket_start("moment", 30))) == [
            (datetime(2025, 3, 9, 2, 30),)
        ]


def test_running_totals_accumulate_across_partitions(spark, as_if_large):
    df = spark.range(300).selectExpr("if(id < 200, 0, id % 7) AS key", "id")
    totals = with_running_totals(df, ["key"], [desc("id")], total=col("id"))
    expected = []
    for key in range(7):
        ids = sorted(
            (row_id for row_key, row_id in collect_tuples(df) if row_key == key),
            reverse=True,
        )
        expected += [
            (key, row_id, total) for row_id, total in zip(ids, accumulate(ids))
        ]
    assert_same_rows(totals, expected)


def test_timing_summary_uses_upper_median_and_rounds_index_half_to_even(spark):
    df = spark.sql(
        "SELECT size, explode(sequence(0, size - 1)) AS ms FROM VALUES 1, 2, 11, 31 AS sizes (size)"
    )
    expected = [
        (1, 1, 0, 0, 0),
        (2, 2, 1, 1, 1),
        (11, 11, 5, 10, 10),
        (31, 31, 15, 28, 30),
    ]
    assert_same_rows(summarize_timings(df, ["size"], "ms"), expected)


@pytest.fixture
def skewed_rows(spark):
    return spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 500 END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, skewed_rows, how):
    lookup = materialize(spark.range(400).selectExpr("id % 200 AS key", "id AS value"))
    assert_same_rows(
        join_skewed(skewed_rows, lookup, "key", how),
        collect_tuples(skewed_rows.join(lookup, "key", how)),
    )


def test_salting_splits_only_hot_keys(as_if_large, skewed_rows):
    salting = plan_salting(skewed_rows, ["key"])
    group_sizes = Counter(
        collect_tuples(salting.scatter(skewed_rows).select(*salting.join_keys))
    )
    assert max(group_sizes.values()) < 3000 / 16
    assert {key for key, salt in group_sizes if salt} == {7, None}


def test_fits_broadcast_respects_threshold(spark):
    df = materialize(spark.range(50_000).selectExpr("xxhash64(id) AS key"))
    assert fits_broadcast(df)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert not fits_broadcast(df)


def test_keyed_table_reads_only_committed_versions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key BIGINT, value INT", ["key"], snapshot_every=3
    )
    for version in range(5):
        table.upsert(
            spark.range(version, version + 2).select(
                col("id").alias("key"), lit(version).alias("value")
            )
        )
    table.upsert(spark.sql("SELECT 0L AS key, -1 AS value"), version=4)
    with pytest.raises(Exception, match="midway"):
        table.upsert(
            spark.range(99).selectExpr(
                "id AS key", "if(id < 98, 9, raise_error('midway')) AS value"
            )
        )
    assert dict(collect_tuples(table.read())) == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 4}
    assert dict(collect_tuples(table.read(before=3))) == {0: 0, 1: 1, 2: 2, 3: 2}


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        spark.conf.get(SHARED_FOLDER_SETTING) in file
        for file in materialize(spark.range(1)).inputFiles()
    )


def test_shared_folder_is_required_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        resolve_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))
