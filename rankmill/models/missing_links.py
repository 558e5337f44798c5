"""Link prediction model that suggests links an article is likely to be missing."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
)

from rankmill.models.linear import fit_log_odds
from rankmill.operators.graph.links import LinkGraph, materialize_graph, with_in_degrees
from rankmill.operators.grouping import with_row_number, top_k, union_all
from rankmill.operators.skew import join_skewed, repartition_if_small
from rankmill.runtime.iteration import hint_shuffle_hash
from rankmill.runtime.scratch import materialize, materialize_with_metrics
from rankmill.runtime.session import parallelism

# A link is held out for evaluation if its source and target ids are equal modulo this value.
HOLDOUT_MODULUS = 11

# Approximate number of pairs a task can group and sort in memory.
_PAIRS_PER_TASK = 1_000_000

# Counts are bucketed on a log scale, so pairs with similar features aggregate into one weighted training row.
# Degrees exclude the pair's own link to avoid leaking the label into the features.
FEATURES = {
    "paths_level": "int(3 * log1p(paths))",
    "flow_level": "int(3 * log1p(20 * flow))",
    "is_returned": "int(is_returned)",
    "target_level": "int(3 * log1p(indeg - int(is_linked)))",
    "source_level": "int(3 * log1p(outdeg - int(is_linked)))",
}


def build_training_graph(graph: LinkGraph) -> LinkGraph:
    """Return the graph with its held-out links removed."""
    modulus = lit(HOLDOUT_MODULUS)
    training_targets = F.filter(
        "targets", lambda target: pmod(target, modulus) != pmod("article_id", modulus)
    )
    return materialize_graph(
        graph.table.select("article_id", training_targets.alias("targets"))
    )


def suggest_links(graph: LinkGraph, k: int = 10) -> DataFrame:
    """Return ``(article_id, position, target_id, model_score)`` for each article's top ``k`` unlinked targets.

    A logistic regression is trained to predict which candidates are already linked; the score is its log-odds.
    """
    pages, metrics = materialize_with_metrics(
        with_in_degrees(graph), most_links=F.max("outdeg")
    )
    pairs = generate_link_candidates(pages, k, metrics["most_links"] or 0)
    features = [expr(expression).alias(name) for name, expression in FEATURES.items()]
    # Pairs far outnumber links, so they are computed twice (for training and scoring) instead of materialized.
    pairs = pairs.select("article_id", "target_id", "is_linked", *features)
    training = pairs.groupBy("is_linked", *FEATURES).count()
    log_odds = fit_log_odds(
        training, [col(name) for name in FEATURES], col("is_linked"), col("count")
    )
    scored = pairs.filter("NOT is_linked").select(
        "article_id", "target_id", log_odds.alias("model_score")
    )
    suggestions = top_k(scored, ["article_id"], [desc("model_score"), "target_id"], k)
    return suggestions.select("article_id", "position", "target_id", "model_score")


def generate_link_candidates(
    pages: DataFrame, k: int, max_out_degree: int
) -> DataFrame:
    """Return candidate pairs of distinct articles with their two-hop ``paths``, ``flow``, link flags and degrees.

    Any page can be the intermediate node of a path. ``flow`` weights each path by the inverse of that node's
    out-degree, so pages with many links contribute little.

    Targets with no two-hop path or direct link differ only by in-degree. Each article gets enough of the highest
    in-degree targets to leave ``k`` after excluding itself and its existing targets, so no omitted pair could score
    higher. An existing link alone does not make a pair a candidate, or the model would learn that pairs without any
    evidence are always linked.

    An intermediate node's targets and their in-degrees are joined as arrays to the articles that link to it. They
    are exploded only afterwards, and the result stays partitioned by article, so the pairs are never shuffled.
    """
    in_degrees = pages.selectExpr("article_id AS target_id", "indeg")
    links = repartition_if_small(pages, "article_id").selectExpr(
        "article_id", "explode(targets) AS target_id", "indeg AS own_indeg"
    )
    target_structs = collect_list(struct("target_id", "indeg"))
    adjacency = join_skewed(links.drop("own_indeg"), in_degrees, "target_id").groupBy(
        "article_id"
    )
    adjacency = materialize(
        adjacency.agg(
            target_structs.target_id.alias("targets"),
            target_structs.indeg.alias("indegs"),
        )
    )
    second_hops = adjacency.withColumnRenamed("article_id", "target_id")
    candidate_sources = [
        join_skewed(links, second_hops, "target_id").selectExpr(
            *adjacency.columns, "'path' AS kind"
        ),
        adjacency.selectExpr("*", "'link' AS kind"),
        links.selectExpr(
            "target_id", "array(article_id)", "array(own_indeg)", "'back'"
        ).toDF(*adjacency.columns, "kind"),
    ]
    popular = with_row_number(
        in_degrees, [], [desc("indeg"), "target_id"], "place"
    ).filter(col("place") <= max_out_degree + k + 1)
    sorted_targets = sort_array(collect_list(struct("place", "target_id", "indeg")))
    popular = materialize(
        popular.agg(
            sorted_targets.target_id.alias("targets"),
            sorted_targets.indeg.alias("indegs"),
        )
    )
    top_slices = [
        F.slice(name, 1, (col("outdeg") + k + 1).cast("int")).alias(name)
        for name in popular.columns
    ]
    out_degrees = pages.select("article_id", "outdeg")
    candidate_sources.append(
        out_degrees.crossJoin(broadcast(popular)).select(
            "article_id", *top_slices, lit("top").alias("kind")
        )
    )
    (estimated_pairs,) = pages.agg(
        F.sum((col("indeg") + 3) * col("outdeg") + k + 1)
    ).first()
    num_partitions = max(
        parallelism(pages.sparkSession),
        math.ceil((estimated_pairs or 0) / _PAIRS_PER_TASK),
    )
    return (
        union_all(candidate_sources)
        .repartition(num_partitions, "article_id")
        .join(
            hint_shuffle_hash(out_degrees.repartition(num_partitions, "article_id")),
            "article_id",
        )
        .selectExpr("*", "if(kind = 'path', 1 / size(targets), NULL) AS flow")
        .selectExpr(
            "article_id",
            "outdeg",
            "kind",
            "flow",
            "inline(arrays_zip(targets, indegs)) AS (target_id, indeg)",
        )
        .filter("article_id != target_id")
        .groupBy("article_id", "target_id")
        .agg(
            count("flow").alias("paths"),
            coalesce(F.sum("flow"), lit(0.0)).alias("flow"),
            bool_or(col("kind") == "link").alias("is_linked"),
            bool_or(col("kind") == "back").alias("is_returned"),
            count_if(col("kind") != "link").alias("reasons"),
            F.max("outdeg").alias("outdeg"),
            F.max("indeg").alias("indeg"),
        )
        .filter("reasons > 0")
    )
