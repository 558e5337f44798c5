"""Corpus ingestion: verify and publish releases, store typed articles, and quarantine invalid lines."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, ltrim, struct, to_json, xxhash64

from rankmill.operators.corpus.articles import parse_articles, rejected_lines
from rankmill.operators.corpus.releases import (
    CHUNK_KEYS,
    chunk_digests,
    verify_releases,
)
from rankmill.operators.grouping import union_all
from rankmill.operators.skew import join_skewed
from rankmill.runtime.scratch import materialize, store_with_metrics
from rankmill.sources import deliveries, folders
from rankmill.sources.line_files import write_lines
from rankmill.sources.tables import write_table

logger = logging.getLogger(__name__)

MARKER_NAME = "_published.json"
_VALIDATION_RESULTS_PATH = "_releases/verdicts"


@dataclass(frozen=True)
class PublishResult:
    """Holds ``releases (release_id, status, lines_found, lines_published)`` and whether the output was written."""

    releases: DataFrame
    loaded: bool


def publish_releases(
    lines_df: DataFrame, manifests_df: DataFrame, folder: str
) -> PublishResult:
    """Publish lines from releases that match their manifests, plus lines that belong to no release."""
    return _publish_if_changed(
        lines_df,
        verify_releases(chunk_digests(lines_df), manifests_df),
        [manifests_df],
        folder,
    )


def run_ingest(
    spark: SparkSession,
    release_folders: Sequence[str],
    extras: Sequence[str],
    folder: str,
) -> PublishResult:
    """Verify and publish release folders, whose manifests list the digests of the raw delivered files."""
    folders.check_no_overlap(spark, folder, *release_folders, *extras)
    lines_df = deliveries.read_release_lines(spark, release_folders, extras)
    counts_df = lines_df.groupBy(*CHUNK_KEYS).agg(F.count("*").alias("actual_records"))
    digests_df = materialize(deliveries.read_file_digests(spark, release_folders))
    manifests_df = deliveries.read_manifests(spark, release_folders)
    validation_df = verify_releases(
        digests_df.join(counts_df, CHUNK_KEYS, "left"),
        manifests_df,
        deliveries.CHUNK_SUFFIXES,
    )
    return _publish_if_changed(
        lines_df, validation_df, [manifests_df, digests_df], folder
    )


def store_articles(lines_df: DataFrame, folder: str) -> DataFrame:
    """Write the typed article table and return it."""
    return write_table(parse_articles(lines_df), folder)


def quarantine(lines_df: DataFrame, folder: str) -> DataFrame:
    """Write and return the invalid article lines with their rejection reasons, and log the count per reason."""
    rejected_df = write_table(rejected_lines(lines_df), folder)
    for reason, count in sorted(rejected_df.groupBy("reason").count().collect()):
        logger.info("REJECTED LINES (%s): %d", reason, count)
    return rejected_df


def _publish_if_changed(
    lines_df: DataFrame,
    validation_df: DataFrame,
    metadata_dfs: Sequence[DataFrame],
    folder: str,
) -> PublishResult:
    """Write the valid lines in input order, unless the lines and ``metadata_dfs`` are unchanged since the last load.

    Change detection needs only a scan, and validation results are stored in the folder, so a rerun shuffles no text.
    The marker is written last, so only a completed load is ever skipped.
    """
    spark = lines_df.sparkSession
    marker_path = folders.join(folder, MARKER_NAME)
    validation_path = folders.join(folder, _VALIDATION_RESULTS_PATH)
    input_dfs = [lines_df, *(df.select(to_json(struct("*"))) for df in metadata_dfs)]
    hashes_df = union_all(df.select(xxhash64("*").alias("hash")) for df in input_dfs)
    digest = hashes_df.agg(_unordered_digest(col("hash"))).first().asDict()
    has_changed = folders.read_marker(spark, marker_path) != digest
    if has_changed:
        validation_df = materialize(validation_df)
        rejected_df = validation_df.filter("status != 'published'").select("release_id")
        valid_df = join_skewed(
            lines_df.select("release_id", "line_id", "line_text"),
            rejected_df,
            "release_id",
            "left_anti",
        )
        _write_and_verify(valid_df.orderBy("line_id"), folder)
        write_table(validation_df, validation_path)
        folders.write_marker(spark, marker_path, digest)
    logger.info("CORPUS %s: %s", "PUBLISHED" if has_changed else "UP TO DATE", folder)
    validation_df = spark.read.schema(validation_df.schema).parquet(validation_path)
    return PublishResult(
        validation_df.selectExpr(
            "*", "if(status = 'published', lines_found, 0) AS lines_published"
        ),
        has_changed,
    )


def _write_and_verify(lines_df: DataFrame, folder: str) -> None:
    # Exclude leading byte order marks from the digest, since readers strip one at the start of a file.
    text_digest = _unordered_digest(
        xxhash64(ltrim("line_text", lit("\N{BYTE ORDER MARK}")))
    )

    def write_and_read_back(df: DataFrame) -> DataFrame:
        write_lines(df, folder, "line_text")
        return df.sparkSession.read.text(folder).toDF("line_text")

    written_df, expected_metrics = store_with_metrics(
        lines_df, write_and_read_back, [text_digest]
    )
    if written_df.agg(text_digest).first().asDict() != expected_metrics:
        raise OSError(f"{folder} does not hold the lines that were written to it")


def _unordered_digest(row_hash: Column) -> Column:
    """Aggregate row hashes into an order-independent digest."""
    return concat_ws(":", F.count("*"), F.sum(row_hash.cast("decimal(38, 0)"))).alias(
        "digest"
    )
