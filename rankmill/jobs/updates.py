"""Incremental updates of the article and link graph tables from batches of edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if

from rankmill.operators.corpus.edits import (
    STAMP,
    STAMP_SCHEMA,
    newer_edits,
    stamp_unedited,
)
from rankmill.operators.graph.links import (
    LinkGraph,
    count_graph,
    resolve_targets,
    raw_link_targets,
)
from rankmill.operators.grouping import union_all
from rankmill.operators.skew import semi_join_keys
from rankmill.runtime.scratch import materialize, materialize_with_metrics
from rankmill.sources.versioned import KeyedTable


class ArticleTable:
    """Article table that merges edits regardless of arrival order, batching or duplicate delivery."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"article_id BIGINT, title STRING, body STRING, links ARRAY<BIGINT>, {STAMP_SCHEMA}, delivered BOOLEAN"
        self.table = KeyedTable(spark, folder, schema, ["article_id"])

    def create(self, articles: DataFrame) -> None:
        """Load the initial article snapshot, unless the table already exists."""
        self.table.upsert(
            stamp_unedited(articles).selectExpr("*", "true AS delivered"), version=0
        )

    def merge(self, edits: DataFrame) -> None:
        """Apply inserts, updates and deletes, writing only the changed rows."""
        updates = newer_edits(
            edits, self.table.read().select("article_id", *STAMP, "delivered")
        )
        self.table.upsert(
            updates.selectExpr("*", "coalesce(stored.delivered, false) AS delivered")
        )

    def read(self) -> DataFrame:
        """Return non-deleted articles with their latest edit id and origin (kept, updated or inserted)."""
        origin = "CASE WHEN edit_id IS NULL THEN 'kept' WHEN delivered THEN 'updated' ELSE 'inserted' END AS origin"
        active = self.table.read().filter("NOT is_deleted")
        return active.selectExpr(
            "article_id", "title", "body", "links", "edit_id", origin
        )


class GraphTable:
    """Incrementally updated link graph. Broken links are stored too, since inserting their target makes them valid."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"article_id BIGINT, wanted ARRAY<BIGINT>, targets ARRAY<BIGINT>, {STAMP_SCHEMA}"
        self.table = KeyedTable(spark, folder, schema, ["article_id"])

    def create(self, articles: DataFrame) -> None:
        """Build the graph from the initial article snapshot, unless the table already exists."""
        if not self.table.has(0):
            pages = materialize(articles.select("article_id", raw_link_targets()))
            self.table.upsert(stamp_unedited(resolve_targets(pages, pages)), version=0)

    def apply(self, edits: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert the edited articles and any articles that link to an inserted or deleted one.

        Returns the added and removed links as ``(source_id, target_id, change_type, cause)``.
        """
        stored = self.table.read(before=version)
        edited, metrics = materialize_with_metrics(
            _build_edited_pages(edits, stored), moved=count_if("came_or_went")
        )
        pages = edited
        unedited = stored.join(edited, "article_id", "left_anti")
        if metrics["moved"]:
            links = stored.selectExpr("article_id", "explode(wanted) AS target_id")
            inserted_or_deleted = edited.filter("came_or_went").selectExpr(
                "article_id AS target_id"
            )
            source_ids = materialize(
                semi_join_keys(links, inserted_or_deleted, "target_id").select(
                    "article_id"
                )
            )
            affected = semi_join_keys(stored, source_ids, "article_id").join(
                edited, "article_id", "left_anti"
            )
            pages = materialize(
                union_all(
                    [edited, affected.withColumnRenamed("targets", "old_targets")]
                )
            )
        target_ids = pages.selectExpr("explode(wanted) AS article_id").distinct()
        active_ids = (
            union_all([edited, unedited]).filter("NOT is_deleted").select("article_id")
        )
        active_ids = materialize(
            active_ids.join(materialize(target_ids), "article_id", "left_semi")
        )
        changed = materialize(resolve_targets(pages, active_ids))
        self.table.upsert(changed, version)
        return _diff_links(changed)

    def read(self) -> LinkGraph:
        """Read the current graph directly from the stored table."""
        return count_graph(
            self.table.read().filter("NOT is_deleted").select("article_id", "targets")
        )


def _build_edited_pages(edits: DataFrame, stored: DataFrame) -> DataFrame:
    """Build the updated rows for edited articles; ``came_or_went`` flags inserts and deletes."""
    updates = newer_edits(edits, stored.drop("wanted")).select("*", raw_link_targets())
    return updates.selectExpr(
        "article_id",
        "if(is_deleted, array(), wanted) AS wanted",
        *STAMP,
        "coalesce(stored.targets, array()) AS old_targets",
        "is_deleted != coalesce(stored.is_deleted, true) AS came_or_went",
    )


def _diff_links(pages: DataFrame) -> DataFrame:
    """Diff ``old_targets`` against ``targets``. ``came_or_went`` is non-null only for edited pages."""
    differences = pages.selectExpr(
        "*",
        """stack(2, 'added', array_except(targets, old_targets),
                    'removed', array_except(old_targets, targets)) AS (change_type, ids)""",
    )
    return differences.selectExpr(
        "article_id AS source_id",
        "explode(ids) AS target_id",
        "change_type",
        """CASE WHEN came_or_went IS NOT NULL THEN 'source_edited'
                WHEN change_type = 'added' THEN 'target_inserted'
                ELSE 'target_deleted' END AS cause""",
    )
