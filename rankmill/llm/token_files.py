"""Compact binary storage for a tokenized corpus: token ids are mapped to frequency ranks and Stream VByte encoded.

An output folder contains the data files in ``tokens/`` and the Parquet table ``manifest/``, which is written last. The
manifest lists each committed file with its starting token offset; files from failed task attempts are never listed.

File layout (little-endian)::

    header  "SVB1", u32 ranks, u32[ranks] the id of each rank
    block*  u64 documents, u64 data bytes, u32 CRC-32 of the rest of the block,
            (i64 doc_id, u8 has_id, u32 tokens)[documents], control bytes, data bytes
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, xxhash64
from tokenizers import Tokenizer

from rankmill.llm import stream_vbyte
from rankmill.llm.batches import (
    build_binary_array,
    get_value_lengths,
    build_list_array,
    lengths_to_offsets,
    slice_batches,
)
from rankmill.llm.chunks import CachedChunkEncoder, read_tokenizer, get_special_tokens
from rankmill.llm.tables import select_id_and_text
from rankmill.llm.tasks import (
    WorkerSingleton,
    task_attempt_tag,
    create_file,
    materialize_with_shuffle_cleanup,
    open_file,
    qualify_path,
)
from rankmill.operators.grouping import with_running_totals
from rankmill.runtime.scratch import materialize
from rankmill.runtime.session import get_shuffle_partitions
from rankmill.sources import folders

_MAGIC = b"SVB1"
_FILE_HEADER = "<4sI"
_BLOCK_HEADER = "<QQI"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("tokens", "<u4")])

# Bytes of input text per block. A block is always decoded in full.
_BLOCK_TEXT_BYTES = 2 * 2**20
_CHUNKS_PER_CALL = 200

_STAGED_SCHEMA = (
    "part INT, block INT, documents BINARY, ids BINARY, uses MAP<INT, BIGINT>"
)
_FILE_SCHEMA = "file STRING, n_documents BIGINT, n_tokens BIGINT, n_bytes BIGINT"


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_file: str, eos_token_id: int
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, write in ascending ``doc_id`` order, and return the manifest.

    Texts are never truncated. Null texts are treated as empty and produce only the EOS token. Every row is written:
    null ids sort first, and ties are broken deterministically by a hash of the text. Other columns are ignored.
    Empty input produces no token files. Raises ``FileExistsError`` if the folder already has a manifest.
    """
    spark = documents.sparkSession
    manifest_path = folders.join(folder, "manifest")
    tokens_folder = qualify_path(spark, folders.join(folder, "tokens"))
    if folders.exists(spark, manifest_path):
        raise FileExistsError(f"{folder} already holds token files")
    staged = materialize_with_shuffle_cleanup(
        _stage_token_blocks(documents, tokenizer_file, eos_token_id)
    )
    # Safe to collect: at most one row per token id in the vocabulary.
    token_frequencies = (
        staged.select(explode("uses")).groupBy("key").agg(F.sum("value")).toArrow()
    )
    ids, counts = (column.to_numpy() for column in token_frequencies.columns)
    ranked_ids = ids[np.lexsort((ids, -counts))].astype("<u4")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = chain.from_iterable(
            batch.to_pylist() for batch in slice_batches(batches, "ids")
        )
        for _, contiguous_blocks in groupby(
            enumerate(blocks),
            lambda pair: (pair[1]["part"], pair[1]["block"] - pair[0]),
        ):
            yield pa.RecordBatch.from_pylist(
                [
                    _write_file(
                        tokens_folder,
                        (block for _, block in contiguous_blocks),
                        ranked_ids,
                    )
                ]
            )

    files = materialize(staged.drop("uses").mapInArrow(write_partition, _FILE_SCHEMA))
    totals = with_running_totals(files, [], ["file"], end=col("n_tokens"))
    totals.selectExpr(*files.columns, "end - n_tokens AS start").write.parquet(
        manifest_path
    )
    return _read_manifest(spark, folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files as ``(doc_id, start, n_tokens, ids)``. ``start`` is the document's global token offset, and
    ``ids`` holds its token ids as little-endian uint32 values. A corrupt or truncated file raises an error.
    """
    tokens_folder = qualify_path(spark, folders.join(folder, "tokens"))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_file(
                tokens_folder, entry["file"], entry["n_bytes"], entry["start"]
            )

    manifest = _read_manifest(spark, folder).repartition(get_shuffle_partitions(spark))
    return manifest.mapInArrow(
        read_partition, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    )


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_FILE_SCHEMA}, start BIGINT").parquet(
        folders.join(folder, "manifest")
    )


def _build_library_encoder(source: str) -> CachedChunkEncoder:
    tokenizer = Tokenizer.from_str(source)

    def encode(chunks: list[str]) -> pa.ListArray:
        ids, lengths = [], []
        for chunk_batch in batched(chunks, _CHUNKS_PER_CALL):
            encoding = tokenizer.encode(
                chunk_batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            lengths.append(
                np.bincount(
                    np.array(encoding.word_ids, np.int64), minlength=len(chunk_batch)
                )
            )
        return build_list_array(np.concatenate(lengths), np.array(ids, np.int32))

    return CachedChunkEncoder(encode, list(get_special_tokens(source)))


def _stage_token_blocks(
    documents: DataFrame, tokenizer_file: str, eos_token_id: int
) -> DataFrame:
    """Build ordered blocks of token ids, staged until their frequencies are known to avoid tokenizing twice."""
    encoder = WorkerSingleton(
        documents.sparkSession, _build_library_encoder, read_tokenizer(tokenizer_file)
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_index, batch in enumerate(
            slice_batches(batches, "text", _BLOCK_TEXT_BYTES)
        ):
            encoded = encoder.get().apply(batch["text"])
            ids = np.insert(
                encoded.flatten().to_numpy(),
                encoded.offsets.to_numpy()[1:],
                eos_token_id,
            )
            fields = [
                batch["doc_id"].fill_null(0),
                batch["doc_id"].is_valid(),
                get_value_lengths(encoded) + 1,
            ]
            counts = np.bincount(ids)
            distinct_ids = np.flatnonzero(counts).astype(np.int32)
            yield pa.record_batch(
                {
                    "part": np.int32([TaskContext.get().partitionId()]),
                    "block": np.int32([block_index]),
                    "documents": [np.rec.fromarrays(fields, _DOCUMENT_DTYPE).tobytes()],
                    "ids": [
                        pa.compress(
                            ids.view(np.uint16).reshape(-1, 2).T.tobytes(),
                            "zstd",
                            asbytes=True,
                        )
                    ],
                    "uses": pa.MapArray.from_arrays(
                        [0, len(distinct_ids)], distinct_ids, counts[distinct_ids]
                    ),
                }
            )

    sort_keys = ["doc_id", xxhash64("text")]
    sorted_documents = (
        select_id_and_text(documents)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return sorted_documents.mapInArrow(tokenize_partition, _STAGED_SCHEMA)


def _decode_staged_ids(compressed: bytes, count: int) -> np.ndarray:
    """Decompress staged token ids. All low 16-bit halves are stored first, since the high halves are mostly zero."""
    low, high = np.frombuffer(
        pa.decompress(compressed, 4 * count, "zstd"), np.uint16
    ).reshape(2, -1)
    return high.astype(np.int64) << 16 | low


def _write_file(folder: str, blocks: Iterable[dict], ranked_ids: np.ndarray) -> dict:
    """Write contiguous blocks to one file and return its metadata. File names sort in block order."""
    id_to_rank = np.zeros(ranked_ids.max() + 1, np.uint32)
    id_to_rank[ranked_ids] = np.arange(len(ranked_ids))
    first_block = next(blocks := iter(blocks))
    name = (
        f"{first_block['part']:07d}-{first_block['block']:07d}-{task_attempt_tag()}.svb"
    )
    n_documents = 0
    n_tokens = 0
    with create_file(folder, name) as file:
        file.write(
            struct.pack(_FILE_HEADER, _MAGIC, len(ranked_ids)) + ranked_ids.tobytes()
        )
        for block in chain([first_block], blocks):
            documents = np.frombuffer(block["documents"], _DOCUMENT_DTYPE)
            count = int(documents["tokens"].sum())
            control, data = stream_vbyte.encode(
                id_to_rank[_decode_staged_ids(block["ids"], count)]
            )
            body = block["documents"] + control + data
            file.write(
                struct.pack(_BLOCK_HEADER, len(documents), len(data), zlib.crc32(body))
                + body
            )
            n_documents, n_tokens = n_documents + len(documents), n_tokens + count
        return {
            "file": name,
            "n_documents": n_documents,
            "n_tokens": n_tokens,
            "n_bytes": file.tell(),
        }


def _read_file(
    folder: str, name: str, expected_size: int, token_offset: int
) -> Iterator[pa.RecordBatch]:
    with open_file(folder, name) as file:
        if file.size() != expected_size:
            raise ValueError(
                f"{name} has {file.size()} bytes instead of {expected_size}"
            )
        magic, n_ranks = _read_header(file, _FILE_HEADER)
        if magic != _MAGIC:
            raise ValueError(f"{name} is no token file")
        ranked_ids = np.frombuffer(file.read(4 * n_ranks), "<u4")
        while file.tell() < expected_size:
            n_documents, data_size, checksum = _read_header(file, _BLOCK_HEADER)
            documents = np.frombuffer(
                file.read(n_documents * _DOCUMENT_DTYPE.itemsize), _DOCUMENT_DTYPE
            )
            offsets = lengths_to_offsets(documents["tokens"])
            control, data = file.read(
                stream_vbyte.control_size(offsets[-1])
            ), file.read(data_size)
            if zlib.crc32(documents.tobytes() + control + data) != checksum:
                raise ValueError(f"{name} has a damaged block")
            ids = ranked_ids.take(stream_vbyte.decode(control, data, offsets[-1]))
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        documents["doc_id"].copy(), mask=~documents["has_id"]
                    ),
                    "start": token_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": build_binary_array(ids, 4 * offsets).cast(pa.binary()),
                }
            )
            token_offset += offsets[-1]


def _read_header(file: pa.NativeFile, header_format: str) -> tuple:
    return struct.unpack(header_format, file.read(struct.calcsize(header_format)))
