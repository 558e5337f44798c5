"""Corpus pipeline: filter toxic documents, deduplicate, remove repeated passages, decontaminate and tokenize.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns, including any extra ones. ``sf_dir`` is the data folder with ``labels`` and ``benchmark``.

Null and empty texts pass all filters and produce no token ids. Long texts are never truncated. A row with a null id
is never treated as a duplicate, and identical rows are kept or dropped together. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from rankmill.llm import (
    bpe,
    decontamination,
    near_duplicates,
    queries,
    repeats,
    toxicity,
)
from rankmill.llm.tables import read_table
from rankmill.llm.tasks import materialize_with_shuffle_cleanup, use_small_batches
from rankmill.operators.skew import repartition_if_small


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags."""
    use_small_batches(spark)
    return toxicity.drop_toxic(
        repartition_if_small(docs), queries.train_toxicity(spark, docs, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that also occur in a document with a smaller id, and update ``n_chars``."""
    deduplicated_df = repeats.remove_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return decontamination.drop_contaminated_documents(
        repartition_if_small(docs), read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents with the word-level BPE tokenizer and return ``(doc_id, n_tokens, ids)``."""
    use_small_batches(spark)
    encoded_df = bpe.encode_documents(
        repartition_if_small(docs), queries.WORD_TOKENIZER
    )
    return encoded_df.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_shuffle_cleanup(stage(spark, docs, sf_dir))
    return docs
