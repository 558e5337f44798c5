"""Common inputs shared by the named queries."""

from pyspark.sql import DataFrame, SparkSession

from rankmill.operators.corpus.articles import parse_articles
from rankmill.operators.graph.links import LinkGraph, build_graph
from rankmill.operators.search.index import SearchIndex, build_index
from rankmill.operators.search.queries import deduplicate_queries
from rankmill.runtime.scratch import new_scratch_path
from rankmill.sources import folders
from rankmill.sources.tables import read_table


class DataFolder:
    """A folder with one ``<name>.parquet`` for each table in ``sources.tables.SCHEMAS`` that a query reads."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def table(self, name: str) -> DataFrame:
        """Read a raw table by name."""
        return read_table(self.spark, self.path, name)

    def articles(self, *line_columns: str) -> DataFrame:
        """Return the parsed articles."""
        return parse_articles(self.table("article_lines"), *line_columns)

    def graph(self, *extra_columns: str) -> LinkGraph:
        """Build the link graph of the articles."""
        return build_graph(self.articles(), *extra_columns)

    def index(self) -> SearchIndex:
        """Build the search index over the article text, without ranks."""
        return build_index(self.articles())

    def ranked_index(self) -> SearchIndex:
        """Build the search index over the article text, with the stored ranks."""
        return build_index(self.articles(), self.table("stored_ranks"))

    def queries(self) -> DataFrame:
        """Return the deduplicated queries from the query file."""
        return deduplicate_queries(self.table("query_lines"))

    def output(self, folder: str | None) -> str:
        """Return the output path: ``folder``, which must not overlap the input data, or a new scratch path if None."""
        if folder is None:
            return new_scratch_path(self.spark, "output")
        folders.check_no_overlap(self.spark, folder, self.path)
        return folder
