"""Parsing of raw JSON lines into typed article records."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    desc,
    isnull,
    lit,
    when,
)

from rankmill.functions import json_values
from rankmill.functions.arrays import with_pushdown_barrier
from rankmill.functions.text import normalize_whitespace, is_blank
from rankmill.operators.grouping import first_per_group
from rankmill.operators.skew import join_skewed, repartition_if_small
from rankmill.runtime.scratch import materialize, materialize_texts

ARTICLE_COLUMNS = ["article_id", "line_id", "title", "body", "links"]


def parse_json_fields(lines: DataFrame) -> DataFrame:
    """Parse each ``line_text`` once, adding ``is_json``, ``is_object`` and a VARIANT ``json_<field>`` per field.

    Spark reads the setting that allows duplicate JSON keys only at execution time. ``build_session`` already enables
    it; on any other session, this function enables it as a side effect.
    """
    lines.sparkSession.conf.set(json_values.ALLOW_DUPLICATE_KEYS_CONF, "true")
    parsed = repartition_if_small(lines, "line_id").withColumn(
        "envelope", with_pushdown_barrier(json_values.parse_json_envelope("line_text"))
    )
    return parsed.withColumns(_json_columns()).drop("envelope")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add the typed article fields to each line, and a rejection ``reason`` to invalid lines.

    ``article_id`` is null if and only if ``reason`` is set. ``link_entries`` counts link array elements of any type.
    """
    return parse_json_fields(lines).select(*lines.columns, *_typed_columns())


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Return typed rows for lines that are a single JSON object with an integer id, keeping duplicate ids."""
    return classify_lines(lines).filter("article_id IS NOT NULL")


def keep_latest_line_per_id(valid_lines: DataFrame) -> DataFrame:
    """Deduplicate valid lines by ``article_id``, keeping the highest ``line_id``."""
    return first_per_group(valid_lines, ["article_id"], [desc("line_id")])


def parse_articles(lines: DataFrame, *line_columns: str) -> DataFrame:
    """Return one row per article with ``ARTICLE_COLUMNS`` and the given columns from its source line.

    ``links`` still contains duplicates, self-links and unknown ids; the link graph drops them.
    """
    return keep_latest_line_per_id(
        parse_valid_lines(lines).select(*ARTICLE_COLUMNS, *line_columns)
    )


def materialize_articles(lines: DataFrame) -> DataFrame:
    """Like ``parse_articles``, but materialized for reuse. Deduplicates using only ids to avoid shuffling the text."""
    valid_lines = materialize_texts(parse_valid_lines(lines).select(*ARTICLE_COLUMNS))
    versions = valid_lines.groupBy("article_id").agg(
        count("*").alias("lines"), F.max("line_id").alias("last_line_id")
    )
    duplicate_ids = materialize(versions.filter("lines > 1"))
    latest = join_skewed(valid_lines, duplicate_ids, "article_id", "left").filter(
        "last_line_id IS NULL OR line_id = last_line_id"
    )
    return latest.select(*ARTICLE_COLUMNS)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines unchanged, each with its rejection ``reason``."""
    return (
        classify_lines(lines)
        .filter("article_id IS NULL")
        .select(*lines.columns, "reason")
    )


@cache
def _json_columns() -> dict[str, Column]:
    is_json = json_values.is_single_json_value("envelope", "line_text")
    fields = {
        name: json_values.field("envelope", name)
        for name in ("id", "title", "text", "links")
    }
    return {
        "is_json": is_json,
        "is_object": is_json & json_values.is_json_object("line_text"),
        **{f"json_{name}": when(is_json, value) for name, value in fields.items()},
    }


@cache
def _typed_columns() -> list[Column]:
    reason = (
        when(json_values.is_integer("json_id"), None)
        .when(is_blank("line_text"), "blank")
        .when(~col("is_json"), "not_json")
        .when(~col("is_object"), "not_object")
        .when(isnull("json_id"), "id_missing")
        .otherwise("id_not_integer")
    )
    return [
        json_values.integer_or_null("json_id").alias("article_id"),
        normalize_whitespace(json_values.string_or_empty("json_title")).alias("title"),
        json_values.string_or_empty("json_text").alias("body"),
        json_values.integer_elements("json_links").alias("links"),
        coalesce(array_size(json_values.array_elements("json_links")), lit(0)).alias(
            "link_entries"
        ),
        reason.alias("reason"),
    ]
