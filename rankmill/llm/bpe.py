"""BPE encoding and decoding of documents, matching the output of the ``tokenizers`` library.

The tokenizer file's normalizer and pre-tokenizer split text into words, which ``bpe_merges`` turns into tokens.
Special tokens are neither added nor skipped, and there is no truncation or padding.
"""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from rankmill.llm.batches import (
    get_value_lengths,
    build_list_array,
    lengths_to_offsets,
    slice_batches,
)
from rankmill.llm.bpe_merges import MergeTable
from rankmill.llm.chunks import (
    CachedChunkEncoder,
    read_tokenizer,
    make_special_token_splitter,
    get_special_tokens,
)
from rankmill.llm.tables import select_id_and_text
from rankmill.llm.tasks import WorkerSingleton

# Byte-level vocabularies map these bytes to themselves, and all other bytes to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNICODE_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}), 0x100)
)


def encode_documents(
    documents: DataFrame, tokenizer_file: str, with_decoded: bool = False
) -> DataFrame:
    """Encode each row to ``(doc_id, ids)`` without a shuffle; ``with_decoded`` adds the decoded text.

    Texts are never truncated, and null texts are treated as empty. Duplicate rows and null document ids are
    preserved, and other columns are ignored.
    """
    codec = WorkerSingleton(
        documents.sparkSession, BpeCodec, read_tokenizer(tokenizer_file)
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            encoded = pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": codec.get().encode(batch["text"])}
            )
            yield (
                encoded.append_column("decoded", codec.get().decode(encoded["ids"]))
                if with_decoded
                else encoded
            )

    schema = "doc_id BIGINT, ids ARRAY<INT>" + (
        ", decoded STRING" if with_decoded else ""
    )
    return select_id_and_text(documents).mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``(doc_id, ids)`` to ``(doc_id, text)``. Null lists count as empty; null and unknown ids are skipped."""
    codec = WorkerSingleton(
        encoded.sparkSession, BpeCodec, read_tokenizer(tokenizer_file)
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": codec.get().decode(batch["ids"])}
            )

    return encoded.select(col("doc_id").cast("long"), "ids").mapInArrow(
        decode, "doc_id BIGINT, text STRING"
    )


class BpeCodec:
    """Batch BPE encoder and decoder built from a tokenizer's JSON definition."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._specials = get_special_tokens(tokenizer_json)
        self._split_specials = make_special_token_splitter(list(self._specials))
        self._memo = CachedChunkEncoder(self._encode_chunks, list(self._specials))

        vocab = spec["model"]["vocab"] | self._specials
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        vocab_size = max(vocab.values()) + 1
        self.merges = MergeTable(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            vocab_size,
        )
        # Symbol id of each character: row 0 within a word, row 1 at the end of a word.
        self._symbols = np.zeros((2, max(_UNICODE_TO_BYTE) + 1), np.int32)
        for symbols, suffix in zip(
            self._symbols, ("", spec["model"]["end_of_word_suffix"] or ""), strict=True
        ):
            symbols[list(_UNICODE_TO_BYTE)] = [
                vocab[chr(code_point) + suffix] for code_point in _UNICODE_TO_BYTE
            ]

        self._restores_bytes = spec["decoder"] is not None
        if self._restores_bytes and spec["decoder"]["type"] != "ByteLevel":
            raise ValueError(f"cannot decode with a {spec['decoder']['type']} decoder")
        id_to_bytes = {
            token_id: self._spell(token) for token, token_id in vocab.items()
        }
        self._spellings = pa.array(map(id_to_bytes.get, range(vocab_size)), pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return self._memo.apply(texts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids. If the tokenizer defines no decoder, tokens are joined with spaces."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._spellings)))
        )
        lengths = get_value_lengths(ids)
        if tokens.null_count:
            lengths = np.diff(
                lengths_to_offsets(np.asarray(tokens.is_valid()))[
                    lengths_to_offsets(lengths)
                ]
            )
        joined = pc.binary_join(
            build_list_array(lengths, tokens.drop_null()),
            b"" if self._restores_bytes else b" ",
        )
        if self._restores_bytes:
            return pa.array(
                [data.decode(errors="replace") for data in joined.to_pylist()],
                pa.string(),
            )
        return joined.view(pa.string())

    def symbols(self, words: list[str]) -> pa.ListArray:
        """Convert words in the byte-level alphabet to lists of base symbol ids."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        is_last = np.zeros(len(code_points), np.int8)
        is_last[np.cumsum(lengths) - 1] = 1
        return build_list_array(lengths, self._symbols[is_last, code_points])

    def _spell(self, token: str) -> bytes:
        return (
            token.translate(_UNICODE_TO_BYTE).encode("latin-1")
            if self._restores_bytes
            else token.encode()
        )

    def _encode_chunks(self, chunks: list[str]) -> pa.ListArray:
        special_to_index = {
            special: index for index, special in enumerate(self._specials)
        }
        word_to_index: dict[str, int] = {}
        indices, chunk_offsets = [], [0]
        for chunk in chunks:
            for part in self._split_specials(chunk):
                if part in special_to_index:
                    indices.append(special_to_index[part])
                    continue
                for word, _ in self._split(self._normalize(part)):
                    indices.append(
                        word_to_index.setdefault(
                            word, len(special_to_index) + len(word_to_index)
                        )
                    )
            chunk_offsets.append(len(indices))
        word_tokens = self.merges.encode(self.symbols(list(word_to_index)))
        special_tokens = pa.array(
            [[token_id] for token_id in self._specials.values()], word_tokens.type
        )
        tokens = pa.concat_arrays([special_tokens, word_tokens]).take(
            np.array(indices, np.int64)
        )
        return build_list_array(
            np.diff(tokens.offsets.to_numpy()[chunk_offsets]), tokens.values
        )
