"""Community detection: groups of articles that link mostly to each other."""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from rankmill.operators.graph.components import label_components, assign_group_ids
from rankmill.operators.graph.links import (
    LinkGraph,
    count_neighbours,
    get_neighbour_pairs,
)
from rankmill.operators.graph.routes import (
    RoutingTable,
    to_bidirectional,
    join_on_pointer,
)
from rankmill.operators.shards import (
    Shards,
    pack_rows,
    run_starts,
    shard_count,
    deserialize_tables,
)
from rankmill.operators.skew import join_skewed
from rankmill.runtime.iteration import iterating
from rankmill.runtime.scratch import materialize, materialize_with_metrics

logger = logging.getLogger(__name__)

# Percentage of articles that may change label per step. Updating all at once would make labels oscillate.
_UPDATE_PERCENT = 70

# Communities take a few steps to form. After this warm-up, iteration stops at the first step whose relative
# modularity gain is at most _MIN_GAIN.
_MIN_STEPS = 8
_MIN_GAIN = 0.01

# Approximate number of messages a task can aggregate in memory.
_MESSAGES_PER_SHARD = 2_000_000


def detect_communities(graph: LinkGraph, max_steps: int = 40) -> DataFrame:
    """Return ``(article_id, community_id, community_size)`` for high-modularity groups, split into connected components.

    Logs a warning if ``max_steps`` is reached before convergence.
    """
    pairs = materialize(get_neighbour_pairs(graph).drop("is_mutual"))
    labels = _propagate_labels(graph, pairs, max_steps)
    labelled = pairs.join(labels.toDF("source_id", "label"), "source_id")
    intra_community_links = join_skewed(
        labelled, labels.toDF("target_id", "label"), ["target_id", "label"], "left_semi"
    )
    return assign_group_ids(
        label_components(graph.table, intra_community_links, graph.edges),
        ["label"],
        "community",
    )


def _propagate_labels(graph: LinkGraph, pairs: DataFrame, max_steps: int) -> DataFrame:
    """Run label propagation and return ``(article_id, label)``.

    Each article starts with a unique label and adopts the neighbouring label with the highest modularity gain. It also
    sends a message to itself, which includes its current label in the vote without another join. Only that message
    carries its degree. Messages are shuffled once per step in a compressed columnar format.
    """
    degrees, metrics = materialize_with_metrics(
        count_neighbours(pairs), link_ends=F.sum("neighbours")
    )
    total_degree = metrics["link_ends"]
    state = degrees.withColumn("label", col("article_id"))
    if not total_degree:
        return state.drop("neighbours")
    routes = (
        to_bidirectional(pairs)
        .drop("is_forward")
        .union(degrees.select("article_id", "article_id"))
    )
    shards = Shards(
        graph.spark, shard_count(graph.spark, total_degree, _MESSAGES_PER_SHARD)
    )
    with iterating(graph.spark, total_degree, shards.count) as loop:
        routing_table, modularity = RoutingTable(loop, routes, graph.nodes), 0.0
        for step in range(max_steps):
            volumes = state.groupBy("label").agg(
                (F.sum("neighbours") / total_degree).alias("share")
            )
            members = join_on_pointer(
                loop, state.drop("surplus"), volumes, "label", graph.nodes
            )
            next_state = _update_labels(
                routing_table.send(members), shards, total_degree, step
            )
            state, metrics = loop.advance(
                next_state, [F.sum("surplus").alias("surplus")]
            )
            previous_modularity, modularity = (
                modularity,
                metrics["surplus"] / total_degree,
            )
            if (
                step >= _MIN_STEPS
                and modularity - previous_modularity <= _MIN_GAIN * abs(modularity)
            ):
                break
        else:
            logger.warning(
                "COMMUNITIES NOT SETTLED: modularity %.3f still rose in step %d",
                modularity,
                max_steps,
            )
        return materialize(state.select("article_id", "label"))


def _update_labels(
    offers: DataFrame, shards: Shards, total_degree: int, step: int
) -> DataFrame:
    """Return each article's next label and its ``surplus``: observed minus expected neighbours with its old label."""
    is_self_message = col("sender_id") == col("article_id")
    seed = lit(f"step {step}")
    offers = offers.select(
        shards.of("article_id").alias("shard"),
        "article_id",
        when(is_self_message, col("neighbours")).otherwise(0).alias("neighbours"),
        "label",
        "share",
        F.hash("label", seed).alias("lot"),
    )
    vote_results = shards.grouped(pack_rows(offers, _combine_messages)).applyInArrow(
        lambda packed_rows: _count_votes(
            deserialize_tables(packed_rows["parcel"]), total_degree
        ),
        "article_id BIGINT, neighbours BIGINT, label BIGINT, surplus DOUBLE, best BIGINT",
    )
    should_update = pmod(F.hash("article_id", seed), lit(100)) < _UPDATE_PERCENT
    return vote_results.withColumn(
        "label", when(should_update, col("best")).otherwise(col("label"))
    ).drop("best")


def _combine_messages(offers: pa.Table) -> pa.Table:
    """Pre-aggregate identical messages to reduce skew from hub articles, and sort by label to improve compression."""
    return (
        offers.group_by(offers.column_names, use_threads=False)
        .aggregate([([], "count_all")])
        .sort_by("label")
    )


def _count_votes(offers: pa.Table, total_degree: int) -> pa.Table:
    """Return each article's current label and ``best`` candidate label; ``lot`` breaks ties between similar gains."""
    offers = offers.sort_by([("article_id", "ascending"), ("label", "ascending")])
    group_starts = run_starts(
        offers["article_id"].to_numpy(), offers["label"].to_numpy()
    )
    ids, labels, shares, tie_breakers = (
        offers[name].to_numpy()[group_starts]
        for name in ("article_id", "label", "share", "lot")
    )
    message_degrees = np.maximum.reduceat(offers["neighbours"].to_numpy(), group_starts)
    is_current_label = message_degrees > 0
    article_starts = run_starts(ids)
    degrees = np.repeat(
        message_degrees[is_current_label], np.diff(article_starts, append=len(ids))
    )
    surplus = (
        np.add.reduceat(offers["count_all"].to_numpy(), group_starts)
        - is_current_label
        - degrees * shares
    )
    gain = surplus + is_current_label * degrees**2 / total_degree
    best_indices = np.lexsort((-(np.rint(4 * gain) + tie_breakers / 2**32), ids))[
        article_starts
    ]
    current_state = pa.table(
        {"article_id": ids, "neighbours": degrees, "label": labels, "surplus": surplus}
    ).filter(is_current_label)
    return current_state.append_column("best", pa.array(labels[best_indices]))
