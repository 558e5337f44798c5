"""Queries that apply edits to the stored articles, graph, index and ranks."""

from pyspark.sql import DataFrame, SparkSession

from rankmill.jobs import indexing, refresh
from rankmill.jobs.updates import ArticleTable, GraphTable
from rankmill.operators.corpus.articles import materialize_articles
from rankmill.operators.corpus.edits import apply_edits
from rankmill.operators.graph.links import build_graph
from rankmill.operators.ranking import variants
from rankmill.plans.inputs import DataFolder
from rankmill.sources import folders
from rankmill.sources.tables import write_table


def merge_article_edits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the edits into the article table, creating it from the corpus if it does not exist."""
    data = DataFolder(spark, data_dir)
    table = ArticleTable(spark, folders.join(data.output(output), "article_table"))
    table.create(data.articles())
    table.merge(data.table("article_edits"))
    return table.read()


def update_link_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the edits to the stored graph and return added and removed links, including those of unedited articles."""
    data = DataFolder(spark, data_dir)
    table = GraphTable(spark, folders.join(data.output(output), "graph_table"))
    table.create(data.articles())
    return table.apply(data.table("article_edits"))


def update_search_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus index, then update it incrementally from the edits."""
    data = DataFolder(spark, data_dir)
    folder = folders.join(data.output(output), "index")
    indexing.write_index(data.articles(), None, folder)
    updated_index = indexing.update_index(data.table("article_edits"), folder)
    return updated_index.weighted_postings(bare=True).select(
        "term", "article_id", "tf", "df", "weight"
    )


def refresh_ranks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run PageRank on the edited corpus, warm-started from the stored ranks, and write the new rank table."""
    data = DataFolder(spark, data_dir)
    folder = folders.join(data.output(output), "rank_table")
    graph = build_graph(apply_edits(data.articles(), data.table("article_edits")))
    return write_table(
        variants.refresh_ranks(graph, data.table("stored_ranks")), folder
    )


def refresh_search_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the edits to articles, ranks and index, rerun the searches, and include each hit's previous position."""
    data = DataFolder(spark, data_dir)
    output = data.output(output)
    articles = materialize_articles(data.table("article_lines"))
    table = ArticleTable(spark, folders.join(output, "article_table"))
    index_folder = folders.join(output, "index")
    table.create(articles)
    indexing.write_index(articles, data.table("stored_ranks"), index_folder)
    inputs = (
        data.table(name) for name in ("stored_ranks", "article_edits", "query_lines")
    )
    return refresh.refresh_search(table, index_folder, *inputs, output)
