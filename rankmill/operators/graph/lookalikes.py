"""Set similarity join for finding articles with near-duplicate link targets, such as link farm pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    explode,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from rankmill.functions.arrays import with_pushdown_barrier
from rankmill.operators.graph.links import LinkGraph
from rankmill.operators.skew import join_many, join_skewed
from rankmill.runtime.scratch import materialize
from rankmill.runtime.session import get_shuffle_partitions

_ARTICLES_PER_TILE = 1000


def lookalike_link_sets(
    graph: LinkGraph, min_targets: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return ``(low_id, high_id, shared, jaccard)`` for article pairs with similar target sets.

    ``min_percent`` is the minimum Jaccard similarity, as a percentage. Identical sets are deduplicated before
    comparison, and candidate pairs are pruned by prefix filtering.
    """
    pages = graph.table.filter(col("outdeg") >= min_targets).select(
        "article_id", "targets"
    )
    sets = materialize(
        pages.groupBy("targets").agg(
            F.min("article_id").alias("set_id"), count("*").alias("copies")
        )
    )
    candidates = join_skewed(
        materialize(_generate_candidate_pairs(sets, min_percent)),
        sets.drop("copies"),
        "set_id",
    )
    similar_pairs = (
        join_skewed(
            candidates,
            sets.selectExpr("set_id AS other_id", "targets AS others"),
            "other_id",
        )
        .withColumn(
            "shared",
            with_pushdown_barrier(F.size(array_intersect("targets", "others"))),
        )
        .selectExpr(
            "set_id",
            "other_id",
            "bigint(shared)",
            "bigint(size(targets)) + size(others) - shared AS either",
        )
        .filter(100 * col("shared") >= min_percent * col("either"))
    )
    identical_pairs = sets.filter("copies > 1").selectExpr(
        "set_id", "set_id", "size(targets)", "size(targets)"
    )
    article_sets = join_skewed(pages, sets, "targets")
    return _expand_to_article_pairs(
        materialize(similar_pairs.union(identical_pairs)), article_sets
    ).selectExpr(
        "least(article_id, partner_id) AS low_id",
        "greatest(article_id, partner_id) AS high_id",
        "shared",
        "shared / either AS jaccard",
    )


def _generate_candidate_pairs(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return the ``(set_id, other_id)`` pairs that pass prefix filtering, where ``other_id`` is the smaller set.

    With targets sorted by ascending frequency, similar sets must have overlapping prefixes, so a shared hub alone
    never produces a candidate pair (Xiao, Wang, Lin and Yu, "Efficient similarity joins", 2008).
    """
    entries = sets.selectExpr("set_id", "explode(targets) AS target_id")
    targets_by_frequency = sort_array(
        collect_list(struct("count", "target_id"))
    ).target_id
    position = col("place").cast("bigint")
    size = col("size")
    prefixes = materialize(
        join_skewed(
            entries, materialize(entries.groupBy("target_id").count()), "target_id"
        )
        .groupBy("set_id")
        .agg(count("*").alias("size"), targets_by_frequency.alias("targets"))
        .selectExpr("set_id", "size", "posexplode(targets) AS (place, target_id)")
        .filter(100 * position <= (100 - min_percent) * size)
    )
    # The smaller set of a similar pair can have fewer unmatched targets, so a shorter prefix is sufficient.
    short_prefixes = prefixes.filter(
        (100 + min_percent) * position <= (100 - min_percent) * size
    )
    other_prefixes = short_prefixes.selectExpr(
        "target_id", "set_id AS other_id", "size AS other_size"
    )
    return (
        join_many(prefixes, other_prefixes, "target_id")
        .filter("other_size < size OR other_size = size AND other_id < set_id")
        .filter(100 * col("other_size") >= min_percent * size)
        .select("set_id", "other_id")
        .distinct()
    )


def _expand_to_article_pairs(
    set_pairs: DataFrame, article_sets: DataFrame
) -> DataFrame:
    """Expand set pairs into article pairs, tiling the cross product to spread heavily duplicated sets across tasks."""
    tile = pmod(xxhash64("article_id"), ceil(col("copies") / _ARTICLES_PER_TILE)).alias(
        "tile"
    )
    tiles = materialize(
        article_sets.groupBy("set_id", tile).agg(
            collect_list("article_id").alias("ids")
        )
    )
    other_tiles = tiles.toDF("other_id", "other_tile", "other_ids")
    return (
        join_skewed(join_skewed(set_pairs, tiles, "set_id"), other_tiles, "other_id")
        .repartition(
            get_shuffle_partitions(article_sets.sparkSession),
            "set_id",
            "other_id",
            "tile",
            "other_tile",
        )
        .withColumn("article_id", explode("ids"))
        .withColumn("partner_id", explode("other_ids"))
        .filter("set_id != other_id OR article_id < partner_id")
    )
