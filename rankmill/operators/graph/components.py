"""Weakly connected components of the link graph."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, lit, sort_array, xxhash64

from rankmill.operators.graph.links import LinkGraph
from rankmill.operators.skew import join_skewed
from rankmill.runtime.scratch import materialize, materialize_with_metrics
from rankmill.runtime.session import parallelism

# Approximate number of links a task holds in memory while computing its local components.
LINKS_PER_TASK = 1_000_000


def weak_components(
    graph: LinkGraph, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return ``(article_id, component_id, component_size)``, identifying each component by its lowest article id."""
    labels = label_components(graph.table, graph.links(), graph.edges, links_per_task)
    return assign_group_ids(labels, ["label"], "component")


def label_components(
    articles: DataFrame,
    links: DataFrame,
    link_count: int,
    links_per_task: int = LINKS_PER_TASK,
) -> DataFrame:
    """Return ``(article_id, label)``, where articles in the same connected component share a label.

    Each task finds the components in its partition of the links and picks a random root for each. Roots that share
    an article are linked to form the next, contracted graph. Even a long chain shrinks by a constant factor per
    level, so the number of levels grows with the logarithm of the graph size rather than with its diameter.
    """
    num_partitions = max(
        parallelism(links.sparkSession), math.ceil(link_count / links_per_task)
    )
    links = links.select("source_id", "target_id").repartition(
        num_partitions, "source_id"
    )
    levels = [articles.selectExpr("article_id AS member", "article_id AS root")]
    while link_count:
        # An article has at most one root per task.
        roots = label_within_partitions(
            links, _find_component_roots, seed=len(levels)
        ).groupBy("article_id")
        level, metrics = materialize_with_metrics(
            roots.agg(sort_array(collect_set("label")).alias("roots")),
            links=F.sum(F.size("roots") - 1),
        )
        levels.append(level.selectExpr("article_id AS member", "roots[0] AS root"))
        link_count = metrics["links"] or 0
        links = (
            level.selectExpr(
                "roots[0] AS source_id",
                "explode(slice(roots, 2, size(roots))) AS target_id",
            )
            .distinct()
            .repartitionByRange(
                link_count // links_per_task + 1, "source_id", "target_id"
            )
        )
    resolved = levels.pop()
    for level in reversed(levels):
        joined = join_skewed(level, resolved.toDF("root", "final"), "root", "left")
        resolved = materialize(
            joined.selectExpr("member", "coalesce(final, root) AS root")
        )
    return resolved.toDF("article_id", "label")


def assign_group_ids(
    members: DataFrame, label_columns: Sequence[str], prefix: str
) -> DataFrame:
    """Replace a materialized table's label columns with each group's ``<prefix>_id`` (lowest id) and ``<prefix>_size``."""
    id_column = f"{prefix}_id"
    size_column = f"{prefix}_size"
    groups = members.groupBy(*label_columns).agg(
        F.min("article_id").alias(id_column), count("*").alias(size_column)
    )
    return join_skewed(members, materialize(groups), label_columns).select(
        "article_id", id_column, size_column
    )


def random_priority(id_column: str, seed: int) -> Column:
    """Return a deterministic pseudorandom priority per id. The hash is bijective on 64 bits, so priorities are unique."""
    return xxhash64(lit(seed), id_column)


def label_within_partitions(
    links: DataFrame,
    label_fn: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
    seed: int,
) -> DataFrame:
    """Apply ``label_fn(sources, targets, size)`` to each partition's links and return ``(article_id, label)``.

    Articles in a partition are indexed from 0 in random order, and ``label_fn`` returns the index of each one's label.
    """

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if columns := [np.stack(batch.columns) for batch in batches]:
            endpoints, priorities = np.concatenate(columns, axis=1).reshape(2, -1)
            _, first_indices, node_indices = np.unique(
                priorities, return_index=True, return_inverse=True
            )
            ids = endpoints[first_indices]
            yield pa.record_batch(
                {
                    "article_id": ids,
                    "label": ids[label_fn(*node_indices.reshape(2, -1), len(ids))],
                }
            )

    endpoint_columns = ["source_id", "target_id"]
    links_with_priority = links.select(
        *endpoint_columns,
        *(
            random_priority(name, seed).alias(f"{name}_priority")
            for name in endpoint_columns
        ),
    )
    return links_with_priority.mapInArrow(
        label_partition, "article_id BIGINT, label BIGINT"
    )


def _find_component_roots(
    sources: np.ndarray, targets: np.ndarray, size: int
) -> np.ndarray:
    """Return the lowest node index in each node's component, using hooking and pointer jumping."""
    roots = np.arange(size)
    while (roots_differ := roots[sources] != roots[targets]).any():
        sources = roots[sources[roots_differ]]
        targets = roots[targets[roots_differ]]
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
