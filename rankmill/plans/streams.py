"""Queries that replay a stored table through a streaming job and return the job's output table.

When called again with the same ``output``, each query resumes where it stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from rankmill.jobs.indexing import write_index
from rankmill.plans.inputs import DataFolder
from rankmill.sources import folders
from rankmill.streaming import corpus, requests
from rankmill.streaming.feeds import replay


def stream_ingest_articles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest a stream of corpus lines and count the stored records and quarantined lines per file."""
    lines, folder = _prepare_backfill(
        DataFolder(spark, data_dir), "article_lines", output, "ingested"
    )
    return corpus.ingest_articles(lines, folder).result()


def stream_article_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest version of each edited article."""
    edits, folder = _prepare_backfill(
        DataFolder(spark, data_dir), "article_edits", output, "article_state"
    )
    return corpus.track_article_state(edits, folder).result()


def stream_term_dictionary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update document frequencies as edits replace and delete article text."""
    data = DataFolder(spark, data_dir)
    edits, folder = _prepare_backfill(data, "article_edits", output, "dictionary")
    return corpus.track_term_dictionary(edits, data.articles(), folder).result()


def stream_rank_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update approximate ranks as edits change the graph."""
    data = DataFolder(spark, data_dir)
    edits, folder = _prepare_backfill(data, "article_edits", output, "live_ranks")
    return corpus.track_ranks(edits, data.articles(), folder).result()


def stream_link_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert when many articles add a link to the same target within an hour."""
    data = DataFolder(spark, data_dir)
    edits, folder = _prepare_backfill(data, "article_edits", output, "link_bursts")
    return corpus.watch_link_bursts(edits, data.articles(), folder).result()


def stream_search_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the search index and use it to answer each request once."""
    data = DataFolder(spark, data_dir)
    request_stream, folder = _prepare_backfill(
        data, "search_requests", output, "answering"
    )
    index = write_index(
        data.articles(), data.table("stored_ranks"), folders.join(folder, "index")
    )
    return requests.answer_requests(
        request_stream, index, folders.join(folder, "answers")
    ).result()


def stream_latency_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor requests in hourly windows for failures and latency limit breaches."""
    request_stream, folder = _prepare_backfill(
        DataFolder(spark, data_dir), "search_requests", output, "latency"
    )
    return requests.watch_latency(request_stream, folder).result()


def stream_trending_queries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the five most frequent searches in a sliding one-hour window."""
    request_stream, folder = _prepare_backfill(
        DataFolder(spark, data_dir), "search_requests", output, "trending"
    )
    return requests.track_trending(request_stream, folder).result()


def stream_search_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each client's requests and count the distinct searches per session."""
    request_stream, folder = _prepare_backfill(
        DataFolder(spark, data_dir), "search_requests", output, "client_sessions"
    )
    return requests.track_sessions(request_stream, folder).result()


def _prepare_backfill(
    data: DataFolder, table: str, output: str | None, job_name: str
) -> tuple[DataFrame, str]:
    """Return the table as a streaming DataFrame, along with the consuming job's output folder."""
    output = data.output(output)
    return replay(
        data.spark, data.path, table, folders.join(output, "feeds", table)
    ), folders.join(output, job_name)
