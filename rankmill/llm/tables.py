"""Readers for the training corpus tables.

The tables are ``documents`` (doc_id, text, ...), ``labels`` (doc_id, toxic, ...), ``benchmark`` (item_id, text) and
``pages`` (page_id, url, html). Ids are 64-bit integers, except ``item_id``, which can be any type.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rankmill.operators.skew import repartition_if_small
from rankmill.sources import folders


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which can be a file or a directory."""
    return spark.read.parquet(folders.join(data_dir, f"{name}.parquet"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if needed to use all cores."""
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select and cast ``doc_id`` and ``text``, dropping other columns to avoid name collisions in the operators."""
    return documents.select(col("doc_id").cast("long"), col("text").cast("string"))
