"""Ingestion and data quality queries on the raw corpus."""

from pyspark.sql import DataFrame, SparkSession

from rankmill.jobs import ingest
from rankmill.operators.corpus import releases, reports
from rankmill.plans.inputs import DataFolder
from rankmill.sources import folders


def ingest_release(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each release against its manifest and publish the valid ones, with the extra records, to corpus/."""
    data = DataFolder(spark, data_dir)
    folder = folders.join(data.output(output), "corpus")
    return ingest.publish_releases(
        data.table("article_lines"), data.table("release_manifests"), folder
    ).releases


def reconcile_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each chunk with its manifest entry by presence, checksum and record count."""
    data = DataFolder(spark, data_dir)
    digests = releases.chunk_digests(data.table("article_lines"))
    return releases.reconcile_chunks(digests, data.table("release_manifests"))


def parse_articles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the typed article table, keeping the last valid line for each id."""
    data = DataFolder(spark, data_dir)
    return ingest.store_articles(
        data.table("article_lines"), folders.join(data.output(output), "articles")
    )


def rejected_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine lines that are not valid articles, each with its rejection reason."""
    data = DataFolder(spark, data_dir)
    rejected = ingest.quarantine(
        data.table("article_lines"), folders.join(data.output(output), "quarantine")
    )
    return rejected.select("line_id", "file_name", "reason")


def corpus_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality counts for all lines and link entries, and for unmatched articles and stored ranks."""
    data = DataFolder(spark, data_dir)
    return reports.summarize_corpus_quality(
        data.table("article_lines"), data.table("stored_ranks")
    )


def duplicate_article_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ids that appear on multiple lines, distinguishing exact duplicates from conflicts."""
    return reports.find_duplicate_ids(
        DataFolder(spark, data_dir).table("article_lines")
    )


def wanted_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing articles that broken links point to, and the articles that link to them."""
    data = DataFolder(spark, data_dir)
    return reports.find_missing_articles(data.articles(), data.table("stored_ranks"))


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct term and link target counts, per file and overall, to size the index and graph."""
    return reports.estimate_vocabulary(
        DataFolder(spark, data_dir).articles("file_name")
    )
