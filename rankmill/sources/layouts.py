"""Tab-separated text formats that jobs use to exchange graphs, ranks, indexes and search results.

The readers are strict: a malformed line fails the job.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    element_at,
    explode,
    format_string,
    get,
    lit,
    nullif,
    pmod,
    raise_error,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from rankmill.functions.numbers import parse_integer, parse_number
from rankmill.sources.line_files import write_lines

# Format strings for numeric fields.
RANK_FORMAT = "%.12e"
SCORE_FORMAT = "%.12e"
DELTA_FORMAT = "%.6e"
WEIGHT_FORMAT = "%.10g"

# Line prefixes for the counts reported by a ranking job.
GRAPH_COUNT_PREFIXES = ("GRAPH NODES: ", "GRAPH EDGES: ", "GRAPH DANGLING: ")
ITERATIONS_PREFIX = "PAGERANK ITERATIONS: "

POSTINGS_PER_LINE = 1000


def line_fields() -> Column:
    """Split ``line_text`` on tabs, preserving empty fields."""
    return split("line_text", "\t")


def format_graph_line() -> Column:
    """Format a graph table row as a tab-separated line."""
    return _format_line(
        "article_id", "outdeg", array_join(col("targets").cast("array<string>"), ",")
    )


def write_graph(graph: DataFrame, path: str) -> None:
    """Write ``id, outdeg, targets`` sorted by ascending ID."""
    write_lines(graph, path, format_graph_line(), ["article_id"])


def write_ranks(ranks: DataFrame, path: str) -> None:
    """Write ``id, rank`` sorted by descending formatted rank, breaking ties by ID."""
    formatted = ranks.select(
        "article_id", format_string(RANK_FORMAT, "page_rank").alias("rank")
    )
    write_lines(
        formatted,
        path,
        _format_line("article_id", "rank"),
        [col("rank").cast("double").desc(), "article_id"],
    )


def write_convergence(trace: DataFrame, path: str) -> None:
    """Write ``iteration, delta`` sorted by iteration."""
    write_lines(
        trace,
        path,
        _format_line("iteration", format_string(DELTA_FORMAT, "delta")),
        ["iteration"],
    )


def write_docs(docs: DataFrame, path: str) -> None:
    """Write ``id, rank, title``."""
    write_lines(
        docs,
        path,
        _format_line("article_id", format_string(RANK_FORMAT, "page_rank"), "title"),
    )


def write_postings(postings: DataFrame, path: str) -> None:
    """Write ``term, id:weight,...``. Long posting lists are split into lines of about ``POSTINGS_PER_LINE`` entries."""
    bucket = pmod(xxhash64("article_id"), ceil(col("df") / POSTINGS_PER_LINE))
    entry = concat_ws(":", "article_id", format_string(WEIGHT_FORMAT, "weight"))
    lines = postings.groupBy("term", bucket).agg(
        array_join(collect_list(entry), ",").alias("entries")
    )
    write_lines(lines, path, _format_line("term", "entries"))


def write_results(results: DataFrame, path: str) -> None:
    """Write ``query, position, id, score, title`` sorted by ``first_line_id``; position 0 has three empty fields."""
    hit = _format_line("article_id", format_string(SCORE_FORMAT, "score"), "title")
    line = _format_line(
        "query_text", "position", when(col("position") > 0, hit).otherwise("\t\t")
    )
    write_lines(results, path, line, ["first_line_id", "position"])


def read_graph(spark: SparkSession, path: str) -> DataFrame:
    """Read a graph written by ``write_graph``."""
    fields = col("fields")
    targets = when(fields[2] == "", array()).otherwise(
        transform(split(fields[2], ","), _require_integer)
    )
    return _read_fields(spark, path, 3).select(
        _require_integer(fields[0]).alias("article_id"),
        _require_integer(fields[1]).alias("outdeg"),
        targets.alias("targets"),
    )


def read_ranks(spark: SparkSession, path: str) -> DataFrame:
    """Read ranks written by ``write_ranks``."""
    fields = col("fields")
    return _read_fields(spark, path, 2).select(
        _require_integer(fields[0]).alias("article_id"),
        _require_number(fields[1]).alias("page_rank"),
    )


def read_docs(spark: SparkSession, path: str) -> DataFrame:
    """Read documents written by ``write_docs``."""
    fields = col("fields")
    return _read_fields(spark, path, 3).select(
        _require_integer(fields[0]).alias("article_id"),
        _require_number(fields[1]).alias("page_rank"),
        fields[2].alias("title"),
    )


def read_postings(spark: SparkSession, path: str) -> DataFrame:
    """Read postings written by ``write_postings``, with one ``(term, article_id, weight)`` row per entry."""
    fields = col("fields")
    parts = split("entry", ":", 2)
    entries = _read_fields(spark, path, 2).select(
        _require_not_null(
            nullif(fields[0], lit("")), "no term before", fields[1]
        ).alias("term"),
        explode(split(fields[1], ",")).alias("entry"),
    )
    return entries.select(
        "term",
        _require_integer(parts[0]).alias("article_id"),
        _require_number(get(parts, 1)).alias("weight"),
    )


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """Read results written by ``write_results``. Queries may contain tabs, so fields are indexed from the end."""
    position, article_id, score, title = (
        element_at("fields", index) for index in range(-4, 0)
    )
    is_hit = _require_integer(position) != 0
    return _read_fields(spark, path, 5, or_more=True).select(
        array_join(F.slice("fields", 1, size("fields") - 4), "\t").alias("query_text"),
        _require_integer(position).cast("int").alias("position"),
        when(is_hit, _require_integer(article_id)).alias("article_id"),
        when(is_hit, _require_number(score)).alias("score"),
        when(is_hit, title).alias("title"),
    )


def _format_line(*fields: Column | str) -> Column:
    return concat_ws("\t", *fields)


def _read_fields(
    spark: SparkSession, path: str, count: int, or_more: bool = False
) -> DataFrame:
    fields = line_fields()
    valid_fields = when(
        size(fields) >= count if or_more else size(fields) == count, fields
    )
    lines = spark.read.text(path).selectExpr("value AS line_text")
    return lines.select(
        _require_not_null(
            valid_fields, f"not {count} fields in", col("line_text")
        ).alias("fields")
    )


def _require_integer(text: Column) -> Column:
    return _require_not_null(parse_integer(text), "no integer in", text)


def _require_number(text: Column) -> Column:
    return _require_not_null(parse_number(text), "no number in", text)


def _require_not_null(value: Column, reason: str, text: Column) -> Column:
    return coalesce(
        value, raise_error(format_string(f"malformed line: {reason} '%s'", text))
    )
