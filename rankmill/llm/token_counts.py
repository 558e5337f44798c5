"""Per-document token counts, computed without encoding the full documents.

BPE never merges across pre-tokens, so a text's token count is the sum of its pre-tokens' subword counts. Each distinct
pre-token in the corpus is tokenized once, and its subword count (``pieces``) is joined to its per-document frequencies.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    floor,
    inline,
    length,
    log2,
    monotonically_increasing_id,
)
from tokenizers import Tokenizer

from rankmill.llm.batches import (
    Texts,
    build_binary_array,
    get_value_lengths,
    build_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    slice_batches,
)
from rankmill.llm.chunks import (
    CachedChunkEncoder,
    read_tokenizer,
    make_special_token_splitter,
    get_special_tokens,
)
from rankmill.llm.tables import select_id_and_text
from rankmill.llm.tasks import WorkerSingleton
from rankmill.operators.skew import join_skewed
from rankmill.runtime.scratch import materialize

# Per-worker memory budget for the broadcast part of the vocabulary, and the per-entry overhead excluding the text.
MAX_COMMON_VOCAB_BYTES = 32 * 2**20
_BYTES_PER_ENTRY = 80

# A task flushes its partial pre-token counts once it has buffered this many rows.
_MAX_BUFFERED_ROWS = 1_000_000

# Splitting a chunk is cheap, so a small cache is enough.
_MAX_CACHED_CHUNKS = 200_000

_USAGE_SCHEMA = "doc_id BIGINT, n_bytes BIGINT, common_tokens BIGINT, rare ARRAY<STRUCT<pre_token: BINARY, frequency: BIGINT>>"


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    max_broadcast_bytes: int = MAX_COMMON_VOCAB_BYTES,
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` for every row, using a byte-level BPE that preserves whitespace.

    The most frequent pre-tokens, up to ``max_broadcast_bytes``, are broadcast because they would be hot keys.
    The rest go through a shuffle join.

    A special token in a text counts as one token, and none are added. Texts are never truncated, and null texts are
    treated as empty. Duplicate rows and null ids are preserved, and other columns are ignored.
    """
    spark = documents.sparkSession
    documents = select_id_and_text(documents)
    tokenizer_json = read_tokenizer(tokenizer_file)
    PreTokenizer(tokenizer_json).require_lossless()
    pre_tokenizer = WorkerSingleton(spark, PreTokenizer, tokenizer_json)
    vocabulary = materialize(_build_pre_token_vocabulary(documents, pre_tokenizer))
    broadcast_vocab = spark.sparkContext.broadcast(
        _collect_frequent_pre_tokens(vocabulary, max_broadcast_bytes)
    )

    def join_common_vocab(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _count_pre_token_usage(batch, pre_tokenizer.get(), broadcast_vocab.value)
            for batch in slice_batches(batches, "text")
        )

    usage = documents.mapInArrow(join_common_vocab, _USAGE_SCHEMA)
    usage = materialize(usage.withColumn("row_id", monotonically_increasing_id()))
    rare_token_counts = (
        join_skewed(
            usage.select("row_id", inline("rare")),
            vocabulary.select("pre_token", "pieces"),
            "pre_token",
        )
        .groupBy("row_id")
        .agg(F.sum(col("frequency") * col("pieces")).alias("rare_tokens"))
    )
    return usage.join(rare_token_counts, "row_id", "left").selectExpr(
        "doc_id", "n_bytes", "common_tokens + coalesce(rare_tokens, 0) AS n_tokens"
    )


class PreTokenizer:
    """Splits batches of texts into pre-tokens and counts the subwords in a pre-token."""

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._model = tokenizer.model
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._specials = list(get_special_tokens(tokenizer_json))
        self._split_specials = make_special_token_splitter(self._specials)
        self._memo = CachedChunkEncoder(
            self._cut_chunks, self._specials, _MAX_CACHED_CHUNKS
        )

    def require_lossless(self) -> None:
        """Raise if the tokenizer drops whitespace, since pre-tokens must cover every byte of a text."""
        if not self._split(" "):
            raise ValueError("counting needs a tokenizer that keeps white space")

    def cut(self, column: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the pre-tokens of all texts in order, and the pre-token count per text."""
        sizes = self._memo.apply(column)
        pre_tokens = build_binary_array(
            Texts.of(column).data, lengths_to_offsets(sizes.flatten().to_numpy())
        )
        return pre_tokens.cast(pa.binary()).dictionary_encode(), get_value_lengths(
            sizes
        )

    def pieces(self, pre_token: str) -> int:
        """Return the number of subword tokens in a pre-token."""
        if pre_token in self._specials:
            return 1
        return len(
            self._model.tokenize(
                "".join(symbols for symbols, _ in self._split(pre_token))
            )
        )

    def _cut_chunks(self, chunks: list[str]) -> pa.ListArray:
        return pa.array([self._sizes(chunk) for chunk in chunks], pa.list_(pa.int32()))

    def _sizes(self, chunk: str) -> list[int]:
        # Fast path: Latin letters are classified as letters in every Unicode version, so these words can skip the regex.
        if chunk.removeprefix(" ").isalpha() and max(chunk) <= "ɏ":
            return [len(chunk.encode())]
        sizes = []
        for part in self._split_specials(chunk):
            sizes += (
                [len(part)]
                if part in self._specials
                else [len(symbols) for symbols, _ in self._split(part)]
            )
        return sizes


def _build_pre_token_vocabulary(
    documents: DataFrame, pre_tokenizer: WorkerSingleton[PreTokenizer]
) -> DataFrame:
    """Return ``(pre_token, uses, pieces)`` for every distinct pre-token in the corpus."""

    def merge_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        totals = (
            pa.Table.from_batches(partial_counts)
            .group_by("pre_token", use_threads=False)
            .aggregate([("uses", "sum")])
        )
        return totals.rename_columns({"uses_sum": "uses"}).to_batches()

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in slice_batches(batches, "text"):
            pre_tokens, _ = pre_tokenizer.get().cut(batch["text"])
            buffer.append(
                pa.record_batch(
                    {
                        "pre_token": pre_tokens.dictionary,
                        "uses": np.bincount(pre_tokens.indices),
                    }
                )
            )
            if sum(map(len, buffer)) >= _MAX_BUFFERED_ROWS:
                yield from merge_counts(buffer)
                buffer = []
        if buffer:
            yield from merge_counts(buffer)

    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        return pa.array(
            map(pre_tokenizer.get().pieces, pre_tokens.cast(pa.string()).to_pylist()),
            pa.int64(),
        )

    partial_counts = documents.mapInArrow(
        count_occurrences, "pre_token BINARY, uses BIGINT"
    )
    total_counts = partial_counts.groupBy("pre_token").agg(F.sum("uses").alias("uses"))
    return total_counts.withColumn(
        "pieces", arrow_udf(count_pieces, "long")("pre_token")
    )


def _collect_frequent_pre_tokens(
    vocabulary: DataFrame, max_bytes: int
) -> dict[bytes, int]:
    """Collect subword counts for the top frequency buckets that fit in ``max_bytes``; there are under 512 buckets."""
    bucket = floor(8 * log2("uses"))
    bucket_sizes = sorted(
        vocabulary.groupBy(bucket)
        .agg(F.sum(length("pre_token") + _BYTES_PER_ENTRY))
        .collect()
    )
    while sum(size for _, size in bucket_sizes) > max_bytes:
        bucket_sizes.pop(0)
    if not bucket_sizes:
        return {}
    common_vocab = (
        vocabulary.filter(bucket >= bucket_sizes[0][0])
        .select("pre_token", "pieces")
        .toArrow()
    )
    return dict(
        zip(
            common_vocab["pre_token"].to_pylist(),
            common_vocab["pieces"].to_pylist(),
            strict=True,
        )
    )


def _count_pre_token_usage(
    batch: pa.RecordBatch, pre_tokenizer: PreTokenizer, common_vocab: dict[bytes, int]
) -> pa.RecordBatch:
    """Return each document's token count from common pre-tokens and the frequencies of its rare pre-tokens."""
    pre_tokens, counts = pre_tokenizer.cut(batch["text"])
    pairs, frequencies = np.unique(
        lengths_to_parent_indices(counts) << 32 | pre_tokens.indices.to_numpy(),
        return_counts=True,
    )
    doc_indices = pairs >> 32
    pre_token_indices = pairs & 0xFFFFFFFF
    batch_vocab = pre_tokens.dictionary.to_numpy(zero_copy_only=False)
    piece_counts = np.fromiter(
        map(common_vocab.get, batch_vocab, repeat(0)), np.int64, len(batch_vocab)
    )[pre_token_indices]
    is_rare = piece_counts == 0
    rare_fields = [
        pre_tokens.dictionary.take(pre_token_indices[is_rare]),
        frequencies[is_rare],
    ]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": get_value_lengths(batch["text"]).astype(np.int64),
            "common_tokens": np.bincount(
                doc_indices, frequencies * piece_counts, len(batch)
            ).astype(np.int64),
            "rare": build_list_array(
                np.bincount(doc_indices[is_rare], minlength=len(batch)),
                pa.StructArray.from_arrays(rare_fields, ["pre_token", "frequency"]),
            ),
        }
    )
