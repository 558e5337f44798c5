"""Test that queries with a reference SQL statement return the same results as that SQL."""

import pytest

from rankmill.plans import sql
from rankmill.plans.catalog import named_queries
from tests.support.tables import assert_same_rows, collect_tuples

# Together, these queries cover every salted join and every multi-partition sum.
LARGE_PATH_QUERIES = [
    "article_exposure",
    "latency_summary",
    "link_triangles",
    "lookalike_link_sets",
    "rank_positions",
    "update_link_graph",
]


def assert_matches_reference(spark, tables, name):
    actual = named_queries()[name](spark, tables.path).toArrow()
    expected = tables.stated(name)
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert_same_rows(actual, collect_tuples(expected), absolute=1e-15)
    return actual


@pytest.mark.parametrize("name", sql.list_sql_queries())
def test_query_matches_reference_sql(spark, tables, name):
    assert assert_matches_reference(spark, tables, name).num_rows > 0


@pytest.mark.parametrize("name", LARGE_PATH_QUERIES)
def test_query_matches_reference_sql_without_broadcasts(
    spark, tables, as_if_large, name
):
    assert_matches_reference(spark, tables, name)
