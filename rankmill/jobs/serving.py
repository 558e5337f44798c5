"""Export a search index as text and load the export into versioned serving tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from rankmill.operators.search.index import SearchIndex, partition_for_lookup, with_band
from rankmill.runtime.scratch import materialize_with_metrics
from rankmill.sources import folders, layouts
from rankmill.sources.tables import write_table
from rankmill.sources.versioned import VersionedFolder

_SCHEMAS = {
    "docs": "article_id BIGINT, page_rank DOUBLE, title STRING",
    "postings": "term STRING, article_id BIGINT, weight DOUBLE, page_rank DOUBLE, top_weight DOUBLE, band INT",
    "terms": "term STRING, df BIGINT",
}


@dataclass(frozen=True)
class ServingTables:
    """``docs (article_id, page_rank, title)``, ``postings (term, article_id, weight)`` and an ``index`` over both.

    An export has weights but no term frequencies, so the index uses each weight as the tf, with an idf of 1.
    """

    docs: DataFrame
    postings: DataFrame
    index: SearchIndex


def export_index(index: SearchIndex, folder: str) -> None:
    """Write the index as text to ``docs/`` and ``postings/``."""
    layouts.write_docs(index.docs, folders.join(folder, "docs"))
    layouts.write_postings(
        index.weighted_postings(bare=True), folders.join(folder, "postings")
    )


def load_serving_tables(
    spark: SparkSession, export_folder: str, folder: str
) -> ServingTables:
    """Load a text export as the new served version. A malformed line fails the load and leaves the old one."""
    folders.check_no_overlap(spark, folder, export_folder)
    store = VersionedFolder(spark, folder)
    version = store.next_version()
    table_paths = {name: folders.join(store.path(version), name) for name in _SCHEMAS}
    docs_df = write_table(
        layouts.read_docs(spark, folders.join(export_folder, "docs")),
        table_paths["docs"],
    )
    postings_df = (
        layouts.read_postings(spark, folders.join(export_folder, "postings"))
        .withColumn(
            "top_weight", F.max("weight").over(Window.partitionBy("article_id"))
        )
        .join(docs_df.drop("title"), "article_id", "left")
        .fillna(0, ["page_rank"])
    )
    postings_df, metrics = materialize_with_metrics(
        with_band(postings_df, "top_weight"), postings=count("*")
    )
    write_table(partition_for_lookup(postings_df), table_paths["postings"])
    write_table(
        postings_df.groupBy("term").agg(count("*").alias("df")), table_paths["terms"]
    )
    store.commit(version, articles=docs_df.count(), **metrics)
    return open_serving_tables(spark, folder)


def has_serving_tables(spark: SparkSession, folder: str) -> bool:
    """Check whether the folder contains a committed version."""
    return bool(VersionedFolder(spark, folder).versions())


def open_serving_tables(spark: SparkSession, folder: str) -> ServingTables:
    """Read the latest committed version of the serving tables."""
    store = VersionedFolder(spark, folder)
    if not (versions := store.versions()):
        raise FileNotFoundError(f"nothing has been loaded into {folder}")
    latest_path = store.path(versions[-1])
    metadata = store.notes(versions[-1])
    docs_df, postings_df, terms_df = (
        spark.read.schema(_SCHEMAS[name]).parquet(folders.join(latest_path, name))
        for name in _SCHEMAS
    )
    tf_postings_df = postings_df.withColumnsRenamed(
        {"weight": "tf", "top_weight": "top_tf"}
    )
    index = SearchIndex(
        docs_df,
        tf_postings_df,
        terms_df.withColumn("idf", lit(1.0)),
        metadata["articles"],
        metadata["postings"],
    )
    return ServingTables(
        docs_df, postings_df.select("term", "article_id", "weight"), index
    )
