"""Parquet table I/O and the schemas of the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from rankmill.sources import folders

SCHEMAS = {
    "article_lines": "line_id BIGINT, release_id BIGINT, file_name STRING, line_text STRING",
    "release_manifests": (
        "release_id BIGINT, schema_version INT, snapshot_date STRING, source_url STRING, source_sha256 STRING, "
        "page_count BIGINT, chunk_count INT, "
        "chunks ARRAY<STRUCT<file: STRING, name: STRING, sha256: STRING, records: BIGINT>>"
    ),
    "stored_ranks": "article_id BIGINT, page_rank DOUBLE",
    "article_edits": (
        "edit_id BIGINT, article_id BIGINT, edited_at TIMESTAMP_NTZ, is_deleted BOOLEAN, title STRING, "
        "body STRING, links ARRAY<BIGINT>, received_at TIMESTAMP_NTZ"
    ),
    "query_lines": "line_id BIGINT, line_text STRING",
    "search_requests": (
        "request_id BIGINT, requested_at TIMESTAMP_NTZ, client_id BIGINT, query_text STRING, status_code INT, "
        "latency_ms DOUBLE, received_at TIMESTAMP_NTZ"
    ),
    "run_lines": "line_id BIGINT, run_id BIGINT, file_name STRING, line_text STRING",
    "candidate_lines": "line_id BIGINT, submission_id BIGINT, line_text STRING",
    "whatif_trials": "trial_id BIGINT, submission_id BIGINT, target_id BIGINT, goal_position BIGINT",
    "page_reviews": "review_id BIGINT, article_id BIGINT, is_spam BOOLEAN",
    "relevance_grades": "grade_id BIGINT, query_text STRING, article_id BIGINT, grade INT",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        folders.join(data_dir, f"{name}.parquet")
    )


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    codec: str | None = None,
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and return a DataFrame backed by the written files."""
    rows.write.parquet(
        path, mode="overwrite", partitionBy=partition_by, compression=codec
    )
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written_df.select(*rows.columns) if partition_by else written_df


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def stored_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate for a stored table: its file size, scaled to the selected columns."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if auto-broadcast is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
