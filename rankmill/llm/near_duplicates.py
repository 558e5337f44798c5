"""Group near-duplicate documents into the exact connected components of a Jaccard join on word shingles.

Candidates come from the pigeonhole filter in ``segments``, which has no false negatives, and a candidate pair is
accepted only after its shingles have been compared word for word.

1. Split all shingle sets into segments. Most can probe only segments that no other set has, and are pruned.
2. For each distinct remaining text, also index its one-deletion neighbourhoods, look up the posting list lengths,
   and select its cheapest ``probes``.
3. Pack each family (texts that share most of their posting lists) into ``tiles`` of bounded size and probe within
   each tile. A large family spans many tiles, and its most central text is replicated to each to connect them.
4. Route each text to the other tiles where its probes could match a higher-ranked component. Components are ranked
   by probe cost, so the text with fewer candidates is the one routed, and a very large family stays in place.

Grouping never enumerates the pairs within a component. Work is quadratic only for texts that are candidates of
each other without matching, and that work is distributed across tiles.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    unhex,
)

from rankmill.llm import blocks
from rankmill.llm.blocks import BLOCK_BYTES, Blocks
from rankmill.llm.probes import PROBED_SCHEMA, SCREENED_SCHEMA, Prober, measure_lists
from rankmill.llm.tables import select_id_and_text
from rankmill.llm.tasks import materialize_with_shuffle_cleanup
from rankmill.llm.tiles import Tile
from rankmill.operators.graph.components import label_components, assign_group_ids
from rankmill.operators.grouping import with_running_totals
from rankmill.operators.skew import join_skewed
from rankmill.runtime.scratch import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
    scratch_scope,
)
from rankmill.runtime.session import get_shuffle_partitions
from rankmill.sources.tables import write_table

# Fixed overhead added to each text's size, which bounds the number of texts per tile.
_BYTES_PER_ASSIGNMENT = 256

_ASSIGNED_SETS_SCHEMA = (
    "set_id BIGINT, doc_id BIGINT, tile BIGINT, size BIGINT, asks ARRAY<BIGINT>, holds ARRAY<BIGINT>, "
    "weight DOUBLE, label BIGINT"
)


@dataclass(frozen=True)
class JoinOptions:
    """Shingle width in words and similarity threshold in percent. The two byte sizes only affect partitioning."""

    width: int = 5
    percent: int = 75
    block_bytes: int = BLOCK_BYTES
    tile_bytes: int = 2 * 2**20

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")


def find_near_duplicate_groups(
    documents: DataFrame, options: JoinOptions = JoinOptions()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` for every row. A component's id is its smallest ``doc_id``.

    Texts are never truncated, and the threshold is inclusive. A null or wordless text has no shingles and no matches.
    A row with a null id has no matches and a null component. Duplicate rows are preserved, and rows that share an id
    are treated as one document with the matches of all its texts. Other columns are ignored.
    """
    # The intermediate tables contain full texts, so only the result is kept beyond the scratch scope.
    output_path = new_scratch_path(documents.sparkSession, "groups")
    with scratch_scope(documents.sparkSession):
        return write_table(
            _assign_components(select_id_and_text(documents), options), output_path
        )


def drop_near_duplicates(
    documents: DataFrame, options: JoinOptions = JoinOptions()
) -> DataFrame:
    """Keep the rows with each group's smallest id and the rows with a null id, preserving all columns."""
    duplicate_ids = (
        find_near_duplicate_groups(documents, options)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    duplicate_ids = materialize(duplicate_ids)
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def find_similar_texts(
    documents: DataFrame, options: JoinOptions = JoinOptions()
) -> tuple[DataFrame, DataFrame]:
    """Return ``(doc_id, text_id)`` for every row, and ``(text_id, other_id, similarity)`` for every similar pair.

    Identical texts share their smallest id as ``text_id``. Each similar pair of distinct texts is listed once, with
    the smaller id first. The output is quadratic in family size, unlike the work of ``find_near_duplicate_groups``,
    whose edge-case handling also applies here.
    """
    screened = _screen_candidates(select_id_and_text(documents), options)
    canonical_ids, candidates = _deduplicate_candidates(screened, options)
    text_ids = (
        screened.filter(col("digest").isNull())
        .select("doc_id", "doc_id")
        .union(canonical_ids)
    )
    assignments = _assign_primary_tiles(candidates, options.tile_bytes).join(
        candidates.drop("family", "text", "probes"), "set_id"
    )
    assignments = materialize(assignments.withColumnRenamed("doc_id", "label"))

    def find_similar_pairs(rows: pa.Table) -> pa.Table:
        tile = Tile(rows, np.arange(len(rows)), options.width, options.percent)
        ids, weights, is_probe_side = (
            rows[name].to_numpy() for name in ("label", "weight", "visits")
        )
        ranks = np.argsort(np.lexsort((ids, weights)))
        pairs = [(ids[:0], ids[:0], weights[:0])]
        for text_index in np.flatnonzero(is_probe_side):
            candidate_indices = tile.candidates(text_index)
            matches, similarity = tile.verify(
                text_index,
                candidate_indices[
                    ~is_probe_side[candidate_indices]
                    & (ranks[candidate_indices] > ranks[text_index])
                ],
            )
            pairs.append(
                (
                    np.minimum(ids[text_index], ids[matches]),
                    np.maximum(ids[text_index], ids[matches]),
                    similarity,
                )
            )
        return pa.table(
            [*map(np.concatenate, zip(*pairs, strict=True))],
            ["text_id", "other_id", "similarity"],
        )

    tile_groups = _group_probes_by_tile(
        candidates,
        assignments,
        materialize(_route_probes(assignments, at_home_too=True)),
        options.tile_bytes,
    )
    similar_pairs = tile_groups.applyInArrow(
        find_similar_pairs, "text_id BIGINT, other_id BIGINT, similarity DOUBLE"
    )
    return text_ids.toDF("doc_id", "text_id"), similar_pairs.filter(
        "text_id != other_id"
    )


def _assign_components(documents: DataFrame, options: JoinOptions) -> DataFrame:
    screened = _screen_candidates(documents, options)
    canonical_ids, candidates = _deduplicate_candidates(screened, options)
    assignments = materialize(_probe_within_tiles(candidates, options))
    edges = [
        df.select("doc_id", "label")
        for df in (
            canonical_ids,
            assignments,
            _probe_across_tiles(candidates, assignments, options),
        )
    ]
    components = _find_connected_components(edges[0].union(edges[1]).union(edges[2]))
    return screened.join(components, "doc_id", "left").selectExpr(
        "doc_id", "n_shingles", "coalesce(component_id, doc_id) AS component_id"
    )


def _screen_candidates(documents: DataFrame, options: JoinOptions) -> DataFrame:
    """Return each row's shingle count, plus its text and digest if it may have a near-duplicate."""
    text_blocks = Blocks.deal(documents, options.block_bytes)
    prober = Prober(options.width, options.percent, text_blocks.count)
    screened = text_blocks.receive(
        blocks.count_duplicate_keys(text_blocks.ask(prober.vote)),
        prober.screen,
        SCREENED_SCHEMA,
    )
    return materialize_with_shuffle_cleanup(
        screened.withColumn("digest", unhex(sha2("text", 256)))
    )


def _deduplicate_candidates(
    screened: DataFrame, options: JoinOptions
) -> tuple[DataFrame, DataFrame]:
    """Return ``(doc_id, label)`` mapping each candidate to its text's smallest id, and each distinct text's probes."""
    candidates = screened.filter(col("digest").isNotNull())
    distinct_texts = materialize(
        candidates.groupBy("digest").agg(
            F.min("doc_id").alias("label"), F.min("text").alias("text")
        )
    )
    canonical_ids = join_skewed(
        candidates.select("digest", "doc_id"),
        distinct_texts.select("digest", "label"),
        "digest",
    )
    return canonical_ids.drop("digest"), _choose_probes(
        distinct_texts.selectExpr("label AS doc_id", "text"), options
    )


def _choose_probes(texts: DataFrame, options: JoinOptions) -> DataFrame:
    # Use smaller blocks, since deletions give each text about four times as many signatures.
    text_blocks = Blocks.deal(texts, options.block_bytes // 4)
    prober = Prober(options.width, options.percent, text_blocks.count)
    with_probes = text_blocks.receive(
        blocks.reply_per_bucket(text_blocks.ask(prober.post), measure_lists),
        prober.allocate,
        PROBED_SCHEMA,
    )
    size = octet_length("text").cast("long") + _BYTES_PER_ASSIGNMENT
    return materialize_with_shuffle_cleanup(
        with_probes.withColumns({"set_id": monotonically_increasing_id(), "size": size})
    )


def _assign_primary_tiles(candidates: DataFrame, tile_bytes: int) -> DataFrame:
    """Pack texts into tiles in family order. Return ``(set_id, family, tile, weight)``, weighted by probe cost."""
    members = candidates.select("set_id", "family", "cost", "size")
    with_totals = with_running_totals(
        members, [], ["family", "set_id"], filled=col("size")
    )
    return with_totals.selectExpr(
        "set_id",
        "family",
        f"(filled - size) DIV {tile_bytes} AS tile",
        "cost AS weight",
    )


def _build_tile_assignments(candidates: DataFrame, tile_bytes: int) -> DataFrame:
    """Return ``(set_id, tile, weight)``. A family's highest-cost text has the least unique content and serves as its
    representative: it is replicated to all of the family's tiles and given the family's total weight.
    """
    primary_tiles = _assign_primary_tiles(candidates, tile_bytes)
    representatives = candidates.groupBy("family").agg(
        F.max(struct("cost", "set_id"))["set_id"].alias("set_id"),
        F.sum("cost").alias("weight"),
    )
    assignments = primary_tiles.unionByName(
        primary_tiles.select("family", "tile")
        .distinct()
        .join(representatives, "family")
    )
    return assignments.groupBy("set_id", "tile").agg(F.max("weight").alias("weight"))


def _probe_within_tiles(candidates: DataFrame, options: JoinOptions) -> DataFrame:
    """Give each assignment the ``weight`` and id (``label``) of the highest-weight text in its tile-local component."""

    def label_tile_components(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("weight", "descending"), ("doc_id", "descending")])
        tile = Tile(rows, np.arange(len(rows)), options.width, options.percent)
        for text_index in range(len(rows)):
            # Skip texts already in the highest-weight component: their edges are found from the other endpoint.
            if text_index == 0 or tile.component[text_index] != tile.component[0]:
                tile.probe(text_index)
        _, max_weight_indices, component_indices = np.unique(
            tile.component, return_index=True, return_inverse=True
        )
        labels = rows.select(["weight", "doc_id"]).take(
            max_weight_indices[component_indices]
        )
        tile_assignments = rows.select(
            ["set_id", "doc_id", "tile", "size", "asks", "holds"]
        )
        return tile_assignments.append_column("weight", labels["weight"]).append_column(
            "label", labels["doc_id"]
        )

    assignments = _build_tile_assignments(candidates, options.tile_bytes).join(
        candidates.drop("family", "cost"), "set_id"
    )
    return _group_without_coalescing(assignments, "tile").applyInArrow(
        label_tile_components, _ASSIGNED_SETS_SCHEMA
    )


def _probe_across_tiles(
    candidates: DataFrame, assignments: DataFrame, options: JoinOptions
) -> DataFrame:
    """Return ``(doc_id, label)`` edges between components that are connected only by cross-tile matches."""
    routes, metrics = materialize_with_metrics(
        _route_probes(assignments, at_home_too=False), visits=count("*")
    )
    if not metrics["visits"]:
        return assignments.limit(0)

    def merge_components(rows: pa.Table) -> pa.Table:
        labels, component_indices = np.unique(
            rows["label"].to_numpy(), return_inverse=True
        )
        tile = Tile(rows, component_indices, options.width, options.percent)
        for text_index in np.flatnonzero(rows["visits"].to_numpy()):
            tile.probe(text_index)
        edges = np.unique(np.column_stack([component_indices, tile.component]), axis=0)
        return pa.table({"doc_id": labels[edges[:, 0]], "label": labels[edges[:, 1]]})

    return _group_probes_by_tile(
        candidates, assignments, routes, options.tile_bytes
    ).applyInArrow(merge_components, "doc_id BIGINT, label BIGINT")


def _route_probes(assignments: DataFrame, at_home_too: bool) -> DataFrame:
    """Route each text to every ``tile`` where a posting list that it probes contains a higher-ranked text."""
    ranked = assignments.withColumn("rank", struct("weight", "label"))
    target_tiles = (
        ranked.select(explode("holds").alias("list"), col("tile").alias("host"), "rank")
        .groupBy("list", "host")
        .agg(F.max("rank").alias("host_rank"))
    )
    requests = ranked.select(
        "set_id", "size", "tile", "rank", explode("asks").alias("list")
    )
    join_keys = ["list", "rank"]
    routing_table = (
        requests.select(*join_keys)
        .distinct()
        .join(target_tiles, "list")
        .filter("host_rank > rank")
    )
    routes = requests.join(routing_table, join_keys).filter(
        (col("host") != col("tile")) | lit(at_home_too)
    )
    return routes.selectExpr("set_id", "size", "rank.*", "host AS tile").distinct()


def _group_probes_by_tile(
    candidates: DataFrame, assignments: DataFrame, routes: DataFrame, tile_bytes: int
) -> GroupedData:
    """Group each target tile's texts with the texts routed to it, salting by ``shift`` to bound the group size."""
    salt_counts = materialize(
        routes.groupBy("tile").agg(ceil(F.sum("size") / tile_bytes).alias("shifts"))
    )
    assignment_cols = ["set_id", "weight", "label", "tile"]
    hashed_salt = "pmod(hash(set_id), shifts) AS shift"
    exploded_salts = "explode(sequence(0, shifts - 1)) AS shift"
    probe_side = join_skewed(routes, salt_counts, "tile").selectExpr(
        *assignment_cols, hashed_salt, "true AS visits"
    )
    build_side = assignments.join(salt_counts, "tile").selectExpr(
        *assignment_cols, exploded_salts, "false AS visits"
    )
    tile_rows = probe_side.union(build_side).join(
        candidates.select("set_id", "text", "probes"), "set_id"
    )
    return _group_without_coalescing(tile_rows, "tile", "shift")


def _group_without_coalescing(df: DataFrame, *keys: str) -> GroupedData:
    """Group without letting Spark coalesce small partitions, since tiles are compute-heavy for their size."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(doc_id, component_id)`` for the endpoints of the ``(doc_id, label)`` edges, ignoring self-loops."""
    edges = edges.filter("doc_id != label").toDF("source_id", "target_id")
    edges, metrics = materialize_with_metrics(edges, links=count("*"))
    vertices = edges.select(
        explode(array("source_id", "target_id")).alias("article_id")
    ).distinct()
    components = assign_group_ids(
        label_components(vertices, edges, metrics["links"]), ["label"], "component"
    )
    return components.selectExpr("article_id AS doc_id", "component_id")
