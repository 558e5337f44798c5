"""Helpers for accessing a data directory without Spark and for comparing rows."""

import json
import math
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from rankmill.operators.graph.links import materialize_graph
from rankmill.operators.search.index import build_index
from rankmill.plans import sql
from rankmill.sources.tables import SCHEMAS
from tests.support import brute_force


class Tables:
    """The tables in a data directory, with reference results computed in plain Python and DuckDB."""

    def __init__(self, data_dir):
        self.path = str(data_dir)

    @classmethod
    def write(cls, data_dir, rows_by_table):
        """Write every table from tuples. Tables missing from ``rows_by_table`` are written empty."""
        for name in SCHEMAS:
            write_rows(
                Path(data_dir, f"{name}.parquet"), name, rows_by_table.get(name, [])
            )
        return cls(data_dir)

    def rows(self, table_name):
        """Return a table's rows as tuples, sorted by the first column."""
        rows = pq.read_table(Path(self.path, f"{table_name}.parquet")).to_pylist()
        return sorted((tuple(row.values()) for row in rows), key=lambda row: row[0])

    def stated(self, query_name):
        """Run the named query's SQL statement in DuckDB and return an Arrow table."""
        with duckdb.connect() as conn:
            for name in SCHEMAS:
                conn.read_parquet(f"{self.path}/{name}.parquet").create_view(name)
            return conn.sql(sql.load_statement(query_name)).to_arrow_table()

    @cached_property
    def articles(self):
        return brute_force.parse_articles(
            line for *_, line in self.rows("article_lines")
        )

    @cached_property
    def edited_articles(self):
        return brute_force.apply_edits(self.articles, self.rows("article_edits"))

    @cached_property
    def graph(self):
        return brute_force.build_link_graph(self.articles)

    @cached_property
    def ranks(self):
        return brute_force.pagerank(self.graph)[0]

    @cached_property
    def queries(self):
        return {line.strip() for _, line in self.rows("query_lines")} - {""}


def write_rows(path, table_name, rows):
    """Write tuples as one Parquet file with the table's schema."""
    columns = (
        SCHEMAS[table_name]
        .replace("TIMESTAMP_NTZ", "TIMESTAMP")
        .replace("ARRAY<BIGINT>", "BIGINT[]")
    )
    columns = (
        columns.replace("ARRAY<STRUCT<", "STRUCT(")
        .replace(">>", ")[]")
        .replace(":", "")
    )
    with duckdb.connect() as conn:
        schema = (
            conn.sql(f"CREATE TABLE shape ({columns}); FROM shape")
            .to_arrow_table()
            .schema
        )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def create_spark_graph(spark, graph):
    """Create a ``LinkGraph`` from a dict of adjacency lists."""
    rows = [(article_id, sorted(targets)) for article_id, targets in graph.items()]
    return materialize_graph(
        spark.createDataFrame(rows, "article_id BIGINT, targets ARRAY<BIGINT>")
    )


def build_text_index(spark, texts):
    """Build a search index, using each text's position as its article ID."""
    rows = [(article_id, "", text) for article_id, text in enumerate(texts)]
    return build_index(
        spark.createDataFrame(rows, "article_id BIGINT, title STRING, body STRING")
    )


def made_up_word(number):
    """Return a synthetic token that is unique to ``number``."""
    return "w" + str(number).translate(str.maketrans("0123456789", "klmnopqrst"))


def make_article_line(article_id, text="", links=(), title=""):
    """Serialize an article as one JSON line."""
    return json.dumps(
        {"id": article_id, "title": title, "text": text, "links": list(links)}
    )


def write_text(path, lines):
    """Write a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), "utf-8")
    return str(path)


def read_part_files(directory):
    """Read the lines of a directory's part files in filename order."""
    return "".join(
        part.read_text("utf-8") for part in sorted(Path(directory).glob("part-*"))
    ).split("\n")[:-1]


def collect_tuples(table):
    """Collect the rows of a DataFrame or Arrow table as tuples."""
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_same_rows(actual, expected, absolute=1e-18):
    """Assert that a DataFrame matches the expected tuples in any order, comparing floats with a tolerance."""

    def non_float_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-8, abs_tol=absolute)
        return left == right

    actual = sorted(collect_tuples(actual), key=non_float_key)
    expected = sorted(map(tuple, expected), key=non_float_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
