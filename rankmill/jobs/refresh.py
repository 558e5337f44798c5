"""End-to-end refresh job: apply a batch of edits and update the articles, ranks, index and search results."""

from pyspark.sql import DataFrame, SparkSession

from rankmill.jobs import indexing
from rankmill.jobs.updates import ArticleTable
from rankmill.operators.graph.links import build_graph
from rankmill.operators.ranking.pagerank import Ranking, RankOptions, pagerank
from rankmill.operators.search.matching import find_hits
from rankmill.operators.search.queries import deduplicate_queries
from rankmill.operators.search.results import search
from rankmill.operators.skew import join_skewed
from rankmill.runtime.scratch import materialize
from rankmill.sources import folders, layouts
from rankmill.sources.line_files import read_lines
from rankmill.sources.tables import SCHEMAS


def refresh_search(
    article_table: ArticleTable,
    index_folder: str,
    ranks_df: DataFrame,
    edits_df: DataFrame,
    query_lines_df: DataFrame,
    output: str,
    options: RankOptions = RankOptions(),
) -> DataFrame:
    """Merge the edits, warm-start PageRank from ``ranks_df``, update the index, and write ``ranks/`` and ``results/``.

    Returns the results with each hit's ``old_position`` in the index before this run. Postings, ranks and titles
    are committed atomically, so a search never sees a partial update. An interrupted run is safe to retry.
    """
    queries_df = materialize(deduplicate_queries(query_lines_df))
    old_hits_df = find_hits(
        queries_df, indexing.open_index(edits_df.sparkSession, index_folder)
    )
    old_hits_df = join_skewed(queries_df, old_hits_df, "query_key")
    article_table.merge(edits_df)
    new_ranks_df = pagerank(
        build_graph(article_table.read()), options, Ranking(ranks_df)
    ).ranks
    layouts.write_ranks(new_ranks_df, folders.join(output, "ranks"))
    results_df = materialize(
        search(queries_df, indexing.update_index(edits_df, index_folder, new_ranks_df))
    )
    layouts.write_results(results_df, folders.join(output, "results"))
    join_keys = ["query_text", "article_id"]
    joined_df = results_df.join(
        old_hits_df.selectExpr(*join_keys, "position AS old_position"),
        join_keys,
        "left",
    )
    return joined_df.select(
        "query_text", "position", "article_id", "score", "title", "old_position"
    )


def run_refresh(
    spark: SparkSession,
    table_folder: str,
    index_folder: str,
    ranks_path: str,
    edits_path: str,
    queries_path: str,
    output: str,
    options: RankOptions = RankOptions(),
) -> DataFrame:
    """Run ``refresh_search`` on an article table, a ``ranks/`` folder, a Parquet table of edits and a query file."""
    folders.check_no_overlap(
        spark, output, table_folder, index_folder, ranks_path, edits_path, queries_path
    )
    article_table = ArticleTable(spark, table_folder)
    if not article_table.table.versions():
        raise FileNotFoundError(f"{table_folder} holds no article table")
    ranks_df = indexing.read_unique_ranks(spark, ranks_path)
    edits_df = spark.read.schema(SCHEMAS["article_edits"]).parquet(edits_path)
    return refresh_search(
        article_table,
        index_folder,
        ranks_df,
        edits_df,
        read_lines(spark, queries_path),
        output,
        options,
    )
