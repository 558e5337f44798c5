"""Queries that run each operator on its input table with production settings and return a compact per-row result."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from rankmill.llm import (
    bpe,
    decontamination,
    quality,
    repeats,
    token_counts,
    token_files,
    toxicity,
    url_filter,
    warc,
)
from rankmill.llm.capture_index import build_capture_index
from rankmill.llm.near_duplicates import find_near_duplicate_groups
from rankmill.llm.tables import read_documents, read_table
from rankmill.llm.tasks import use_small_batches
from rankmill.operators.skew import repartition_if_small
from rankmill.runtime.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
CONTEXT_TOKENS = 512

# Each rule is (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict and matching rule from ``URL_RULES``. Unmatched pages are allowed."""
    rules = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES, strict=True)), ["verdict", "host", "path"])
    )
    return url_filter.apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to token files, read them back, and return each document's offset and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        BYTE_TOKENIZER,
        END_OF_DOCUMENT_ID,
    )
    stored_tokens = token_files.read_token_files(spark, output_dir)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a similarity of at least 0.75."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's spans of 50+ bytes that duplicate an earlier document, and hash the remaining bytes."""
    return repeats.find_repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts and verdict. ``base_failed`` means it is too short or too repetitive."""
    base_failed = arrays_overlap("failed_rules", lit(["n_words", "repeat_word_share"]))
    return quality.assess_documents(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back, and return each page's record and index position."""
    output_dir = new_scratch_path(spark, "warc")
    warc.write_archives(
        repartition_if_small(read_table(spark, data_dir, "pages")), output_dir
    )
    return build_capture_index(spark, output_dir).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
        "visit",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out of training."""
    model = train_toxicity(spark, read_table(spark, data_dir, "documents"), data_dir)
    return toxicity.score_documents(read_documents(spark, data_dir), model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("spans").cast("long").alias("n_spans"),
    )


def train_toxicity(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a model on two thirds of the labels in ``data_dir``, holding out the rest for evaluation."""
    return toxicity.train(
        documents, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with the word-level BPE, and hash the token ids and the decoded text."""
    return bpe.encode_documents(
        read_documents(spark, data_dir), WORD_TOKENIZER, with_decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    overlap = decontamination.find_overlap(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return overlap.select(
        "doc_id",
        col("n_words").cast("long"),
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the ``CONTEXT_TOKENS`` limit."""
    use_small_batches(spark)
    counts = token_counts.count_tokens(read_documents(spark, data_dir), BYTE_TOKENIZER)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
