"""URL filtering with host and path allow/block rules, without joining the pages to the rule list."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    left,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
)

from rankmill.functions.arrays import with_pushdown_barrier
from rankmill.llm.bloom_cascade import MAX_CASCADE_BYTES, build_cascade, make_key_filter
from rankmill.runtime.scratch import materialize_with_metrics

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_cascade_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Match each page's ``url`` to ``(verdict, host, path)`` rules and return ``(page_id, host, path, rule, verdict)``.

    A rule matches its host and all subdomains if its path is a prefix of the page's path. The longest matching rule
    applies; ties prefer the longer host, then block over allow. If no rule matches, ``rule`` is null and the
    verdict is ``default``.

    Every rule that could match a page is encoded as a candidate key. The first pass builds a Bloom filter cascade that
    is exact for these keys, and the second looks them up in it. ``pages`` must yield the same rows in both passes.

    A URL that is null or lacks ``://`` has an empty host and path and matches no rule. Duplicate rows and null ids are
    preserved, and other columns are ignored. A null rule path is treated as empty. A rule is ignored if it has no
    host, its verdict is not in ``VERDICTS``, or it cannot match any URL.
    """
    normalized_rules, rule_metrics = materialize_with_metrics(
        _normalize_rules(rules),
        labels=F.max(size(split("host", r"\."))),
        path_lengths=collect_set(F.length("path")),
    )
    url = coalesce("url", lit(""))
    parsed_urls = pages.select(
        "page_id",
        _lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    candidate_keys = _candidate_rule_keys(
        rule_metrics["labels"] or 1, sorted(rule_metrics["path_lengths"] or [0])
    )
    cascade = build_cascade(
        normalized_rules,
        parsed_urls.select(explode(candidate_keys).alias("key")),
        max_cascade_bytes,
    )
    matching_keys = make_key_filter(pages.sparkSession, cascade)(col("keys"))
    with_matches = parsed_urls.withColumn(
        "keys", with_pushdown_barrier(candidate_keys)
    ).withColumn("fitting", matching_keys)
    best_match = array_max(transform("fitting", _precedence))
    return with_matches.select(
        *parsed_urls.columns,
        best_match["rule"].alias("rule"),
        coalesce(best_match["verdict"], lit(default)).alias("verdict")
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _rule_key(verdict: Column, host: Column, path: Column) -> Column:
    return concat(verdict, lit(" "), host, path)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    host = _lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    valid_rules = rules.filter(
        col("verdict").isin(*VERDICTS)
        & host.rlike(r"\A[^/]+\z")
        & path.rlike(r"\A(/|\z)")
    )
    return valid_rules.select(
        host.alias("host"),
        path.alias("path"),
        _rule_key(col("verdict"), host, path).alias("key"),
    )


def _candidate_rule_keys(max_labels: int, path_lengths: Sequence[int]) -> Column:
    """Build the keys of all rules that could match a page, limited to the rule list's host depth and path lengths."""
    host, path = col("host"), col("path")
    host_suffixes = (
        substring_index(host, ".", -n_labels) for n_labels in range(1, max_labels + 1)
    )
    domains = array_distinct(array(*host_suffixes))
    lengths = F.filter(lit(list(path_lengths)), lambda length: length <= F.length(path))

    def build_keys(domain: Column, length: Column) -> Column:
        return array(
            *(
                _rule_key(lit(verdict), domain, left(path, length))
                for verdict in VERDICTS
            )
        )

    nested_keys = transform(
        domains,
        lambda domain: transform(lengths, lambda length: build_keys(domain, length)),
    )
    return flatten(flatten(nested_keys))


def _precedence(key: Column) -> Column:
    verdict = substring_index(key, " ", 1)
    rule = substr(key, F.length(verdict) + 2)
    host = substring_index(rule, "/", 1)
    return struct(
        F.length(rule), F.length(host), verdict.alias("verdict"), rule.alias("rule")
    )
