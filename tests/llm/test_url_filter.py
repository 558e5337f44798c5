"""Test URL rules on handwritten cases, and the Bloom filter cascade for exactness. All URLs are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, explode

from rankmill.llm import queries, statements
from rankmill.llm.bloom_cascade import build_cascade, make_key_filter
from rankmill.llm.url_filter import apply_url_rules
from tests.llm.support import (
    assert_rows_equal,
    get_data_dir,
    create_df,
    stated,
    add_conflicting_columns,
)

RULES = [
    *queries.URL_RULES,
    ("block", "com", "/de/"),
    ("block", "Whole.Test", None),
    ("allow", "tie.test", "/"),
    ("block", "tie.test", "/"),
    ("allow", "a.even", "/b"),
    ("block", "even", "/b/c"),
    ("block", "ne", "t/"),
    ("block", None, "/"),
    (None, "net", "/"),
]

# Each case is an input URL followed by its expected host, path, rule and verdict.
CASES = [
    (
        "https://WWW.Example.ORG/es/1?q=/en/#x",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/17", "example.org", "/en/17", "example.org/en/1", "block"),
    ("http://example.org/EN/17", "example.org", "/EN/17", "org/", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "unlisted"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "unlisted"),
    ("http://É.com/de/ ü\n", "É.com", "/de/ ü\n", "com/de/", "block"),
    ("http://a.net/http://b.com/de/", "a.net", "/http://b.com/de/", None, "unlisted"),
    ("x://deep.down.whole.test#/", "deep.down.whole.test", "", "whole.test", "block"),
    ("x://tie.test/", "tie.test", "/", "tie.test/", "block"),
    ("x://a.even/b/c", "a.even", "/b/c", "a.even/b", "allow"),
    (
        "x://com/de/" + "p/" * 100_000,
        "com",
        "/de/" + "p/" * 100_000,
        "com/de/",
        "block",
    ),
    ("example.org/es/", "", "", None, "unlisted"),
    ("", "", "", None, "unlisted"),
    (None, "", "", None, "unlisted"),
]


def judged(spark, pages, rules):
    pages = add_conflicting_columns(
        create_df(spark, pages, page_id=pa.int64(), url=pa.string())
    )
    return apply_url_rules(
        pages,
        create_df(
            spark, rules, verdict=pa.string(), host=pa.string(), path=pa.string()
        ),
        "unlisted",
    )


def test_rules_produce_expected_verdicts(spark):
    cases_with_ids = [*enumerate(CASES), (0, CASES[0]), (None, CASES[1])]
    pages = [(page_id, case[0]) for page_id, case in cases_with_ids]
    assert_rows_equal(
        judged(spark, pages, RULES),
        [(page_id, *case[1:]) for page_id, case in cases_with_ids],
    )


def test_empty_tables(spark):
    assert judged(spark, [], RULES).count() == 0
    assert_rows_equal(
        judged(spark, [(1, "x://org/")], []), [(1, "org", "/", None, "unlisted")]
    )


def test_cascade_eliminates_bloom_filter_false_positives(spark):
    all_keys_df = spark.range(60_000).selectExpr("id", "concat('key-', id) AS key")
    member_keys_df = all_keys_df.filter("id % 7 = 0")
    cascade = build_cascade(member_keys_df, all_keys_df)
    assert (
        len(cascade) >= 3
        and sum(bits.nbytes for *_, bits in cascade) < 2 * member_keys_df.count()
    )
    matched_df = all_keys_df.select(
        explode(make_key_filter(spark, cascade)(array("key")))
    )
    assert_rows_equal(matched_df, [(f"key-{i}",) for i in range(0, 60_000, 7)])
    with pytest.raises(ValueError, match="more than 1000 bytes"):
        build_cascade(member_keys_df, all_keys_df, max_bytes=1000)


def test_query_matches_sql_without_join_or_shuffle(spark):
    result_df = queries.url_verdicts(spark, get_data_dir())
    assert_rows_equal(result_df, stated(statements.URL_VERDICTS_SQL))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
