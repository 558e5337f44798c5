"""Co-citation analysis: articles that are often linked from the same articles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from rankmill.operators.graph.links import LinkGraph
from rankmill.operators.grouping import first_per_group, top_k, union_all
from rankmill.operators.skew import join_many, join_skewed
from rankmill.runtime.scratch import materialize, materialize_with_metrics
from rankmill.runtime.session import get_shuffle_partitions

MIN_COCITATIONS = 2

_PAIR_KEYS = ["article_id", "related_id"]


def find_cocited_articles(
    graph: LinkGraph, k: int = 5, short_list: int = 1024
) -> DataFrame:
    """Return each article's ``k`` most frequently co-cited articles, requiring at least two co-citations.

    The result is exact, but only adjacency lists of at most ``short_list`` targets are expanded into pairs, which
    bounds the work per link. Longer lists add to those pairs' counts by lookup, and produce additional candidates in
    ``_find_long_list_candidates``.
    """
    is_long = col("outdeg") > short_list
    long_list_entries, metrics = materialize_with_metrics(
        graph.table.filter(is_long).selectExpr(
            "explode(targets) AS article_id", "article_id AS list_id", "outdeg"
        ),
        entries=count("*"),
    )
    pairs = _count_short_list_pairs(graph.table.filter(~is_long))
    if metrics["entries"]:
        list_counts = materialize(
            long_list_entries.groupBy("article_id").agg(count("*").alias("lists"))
        )
        eligible_entries = join_skewed(
            long_list_entries,
            list_counts.filter(col("lists") >= MIN_COCITATIONS),
            "article_id",
            "left_semi",
        )
        pairs = _add_long_list_counts(
            materialize(pairs), long_list_entries, list_counts
        )
        candidates = union_all(
            [
                _filter_and_symmetrize_pairs(pairs),
                _find_long_list_candidates(eligible_entries, k),
            ]
        )
        candidates = candidates.groupBy(*_PAIR_KEYS).agg(
            F.max("cocitations").alias("cocitations")
        )
    else:
        candidates = _filter_and_symmetrize_pairs(pairs)
    top_candidates = top_k(
        candidates, ["article_id"], [desc("cocitations"), "related_id"], k
    )
    return top_candidates.select("article_id", "position", "related_id", "cocitations")


def _count_short_list_pairs(pages: DataFrame) -> DataFrame:
    """Count co-citations per unordered pair, lower id first. Identical adjacency lists are expanded only once."""
    num_partitions = get_shuffle_partitions(pages.sparkSession)
    return (
        pages.groupBy("targets")
        .count()
        .repartition(num_partitions, "targets")
        .selectExpr("*", "posexplode(targets) AS (place, article_id)")
        .selectExpr(
            "article_id",
            "explode(slice(targets, place + 2, size(targets))) AS related_id",
            "count",
        )
        .groupBy(*_PAIR_KEYS)
        .agg(F.sum("count").alias("cocitations"))
    )


def _filter_and_symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.filter(col("cocitations") >= MIN_COCITATIONS).selectExpr(
        "stack(2, article_id, related_id, related_id, article_id) AS (article_id, related_id)",
        "cocitations",
    )


def _add_long_list_counts(
    pairs: DataFrame, long_list_entries: DataFrame, list_counts: DataFrame
) -> DataFrame:
    """Add co-citations from long lists to each pair's count, probing from the article that is in fewer lists."""
    eligible_pairs = pairs
    for key in _PAIR_KEYS:
        eligible_pairs = join_skewed(
            eligible_pairs, list_counts.toDF(key, f"{key}_lists"), key
        )
    eligible_pairs = eligible_pairs.selectExpr(
        "if(article_id_lists <= related_id_lists, article_id, related_id) AS article_id",
        "if(article_id_lists <= related_id_lists, related_id, article_id) AS related_id",
    )
    memberships = long_list_entries.select("article_id", "list_id")
    probes = join_skewed(materialize(eligible_pairs), memberships, "article_id")
    matches = join_skewed(
        probes,
        memberships.toDF("related_id", "list_id"),
        ["related_id", "list_id"],
        "left_semi",
    )
    matches = matches.select(least(*_PAIR_KEYS), greatest(*_PAIR_KEYS), lit(1))
    return (
        pairs.union(matches)
        .groupBy(*_PAIR_KEYS)
        .agg(F.sum("cocitations").alias("cocitations"))
    )


def _find_long_list_candidates(long_list_entries: DataFrame, k: int) -> DataFrame:
    """Find each article's top candidates using only long lists; no others can reach its top ``k`` on those alone.

    Articles in exactly the same long lists form an equivalence class, and only the ``k + 1`` lowest ids in a class can
    win a tie-break, so classes are compared instead of articles. A candidate must share at least two lists, so each
    class's longest list is only probed, never expanded.
    """
    signature = struct(
        *(
            bit_xor(xxhash64(lit(seed), "list_id")).alias(f"half_{seed}")
            for seed in (1, 2)
        )
    )
    members = materialize(
        long_list_entries.groupBy("article_id").agg(signature.alias("class_id"))
    )
    representatives = materialize(top_k(members, ["class_id"], ["article_id"], k + 1))
    class_lists = materialize(
        join_skewed(
            long_list_entries, representatives.filter("position = 1"), "article_id"
        )
    )
    longest_lists = first_per_group(
        class_lists, ["class_id"], [desc("outdeg"), "list_id"]
    )
    longest_lists = materialize(longest_lists.select("class_id", "list_id"))
    shorter_lists = class_lists.select(*longest_lists.columns).join(
        longest_lists, longest_lists.columns, "left_anti"
    )
    other_classes = class_lists.selectExpr("list_id", "class_id AS other_class")
    partial_overlaps = materialize(
        join_many(shorter_lists, other_classes, "list_id")
        .groupBy("class_id", "other_class")
        .count()
    )
    overlaps = materialize(
        join_skewed(partial_overlaps, longest_lists, "class_id")
        .join(
            other_classes.withColumn("in_longest", lit(1)),
            other_classes.columns,
            "left",
        )
        .selectExpr(
            "class_id", "other_class", "count + coalesce(in_longest, 0) AS cocitations"
        )
        .filter(col("cocitations") >= MIN_COCITATIONS)
    )
    related_articles = representatives.selectExpr(
        "class_id AS other_class", "article_id AS related_id"
    )
    candidates = join_skewed(overlaps, related_articles, "other_class")
    top_candidates = materialize(
        top_k(candidates, ["class_id"], [desc("cocitations"), "related_id"], k + 1)
    )
    return (
        join_skewed(members, top_candidates, "class_id")
        .filter("article_id != related_id")
        .select(*_PAIR_KEYS, "cocitations")
    )
