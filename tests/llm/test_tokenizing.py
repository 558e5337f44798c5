"""Test encoding, token counts and token files against the ``tokenizers`` library run on unchunked texts."""

import hashlib
import random
import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest

from rankmill.llm import queries, stream_vbyte
from rankmill.llm.bpe import BpeCodec, decode_documents, encode_documents
from rankmill.llm.bpe_merges import MergeTable
from rankmill.llm.chunks import CachedChunkEncoder, read_tokenizer
from rankmill.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from rankmill.llm.token_counts import PreTokenizer, count_tokens
from rankmill.llm.token_files import read_token_files, write_token_files
from tests.llm.support import (
    assert_rows_equal,
    get_data_dir,
    create_documents_df,
    create_df,
    load_reference_tokenizer,
    make_edge_case_rows,
    read_sample_rows,
)
from tests.support.tables import collect_tuples

FUZZ_CHARACTERS = [
    *"  \n\t\r\x1c\x85\xa0\u2003\u3000'''sStdaeéÉ\u0301Σ1٣.,!<|>=\u0338—日😀"
]
FUZZ_CHARACTERS += ["re", "ll", "the", "<|endoftext|>"]


def get_reference_token_ids(tokenizer_name, rows):
    encodings = load_reference_tokenizer(tokenizer_name).encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [(doc_id, encoding.ids) for (doc_id, _), encoding in zip(rows, encodings)]


def make_fuzz_texts():
    rng = random.Random(3)
    return [
        "".join(rng.choices(FUZZ_CHARACTERS, k=rng.randrange(25))) for _ in range(4000)
    ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_codec_matches_reference_on_fuzz_texts(name):
    texts = make_fuzz_texts()
    reference_tokenizer = load_reference_tokenizer(name)
    codec = BpeCodec(read_tokenizer(name))
    expected = [ids for _, ids in get_reference_token_ids(name, list(enumerate(texts)))]
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == reference_tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )


def test_summed_pre_token_counts_match_reference_on_fuzz_texts():
    texts = make_fuzz_texts()
    expected = get_reference_token_ids(
        BYTE_TOKENIZER, list(enumerate(make_fuzz_texts()))
    )
    pre_tokenizer = PreTokenizer(read_tokenizer(BYTE_TOKENIZER))
    pre_tokens, pre_tokens_per_text = pre_tokenizer.cut(pa.array(texts))
    token_counts_by_text = np.split(
        [
            pre_tokenizer.pieces(pre_token.decode())
            for pre_token in pre_tokens.to_pylist()
        ],
        np.cumsum(pre_tokens_per_text)[:-1],
    )
    assert [counts.sum() for counts in token_counts_by_text] == [
        len(ids) for _, ids in expected
    ]


@pytest.mark.parametrize("seed", range(30))
def test_verification_rejects_exactly_the_incorrect_candidates(seed):
    rng, merges = random.Random(seed), {}
    while len(merges) < 14:
        merges.setdefault(
            (rng.randrange(2 + len(merges)), rng.randrange(2 + len(merges) // 2)),
            2 + len(merges),
        )

    def apply_reference_bpe(tokens):
        while applicable_merges := [
            (merges[pair], position)
            for position, pair in enumerate(pairwise(tokens))
            if pair in merges
        ]:
            token, position = min(applicable_merges)
            tokens = [*tokens[:position], token, *tokens[position + 2 :]]
        return tokens

    merge_table = MergeTable([(*pair, token) for pair, token in merges.items()], 16)
    words = [rng.choices([0, 1], k=rng.randint(1, 14)) for _ in range(300)]
    expected = [apply_reference_bpe(word) for word in words]
    word_array = pa.array(words, pa.list_(pa.int32()))
    candidates = merge_table.propose(word_array)
    assert merge_table.failing(candidates).tolist() == [
        i
        for i, candidate in enumerate(candidates.to_pylist())
        if candidate != expected[i]
    ]
    assert merge_table.encode(word_array).to_pylist() == expected


def test_cache_eviction_does_not_change_results():
    cache_misses = []

    def encode_as_lengths(chunks):
        cache_misses.extend(chunks)
        return pa.array([[len(chunk)] for chunk in chunks])

    encoder = CachedChunkEncoder(encode_as_lengths, [], capacity=4)
    for _ in range(2):
        assert encoder.apply(pa.array(["a bb ccc bb d, ee", None])).to_pylist() == [
            [1, 3, 4, 3, 2, 1, 3],
            [],
        ]
    assert cache_misses == ["a", " bb", " ccc", " d", ",", " ee", " d", ",", " ee"]


def test_rejects_tokenizer_incompatible_with_chunking(tmp_path):
    spec = (
        load_reference_tokenizer(BYTE_TOKENIZER)
        .to_str()
        .replace('"add_prefix_space":false', '"add_prefix_space":true')
    )
    (tmp_path / "prefixed.json").write_text(spec, "utf-8")
    with pytest.raises(ValueError, match="split pattern"):
        read_tokenizer(tmp_path / "prefixed.json")


def test_encodes_edge_case_rows(spark):
    expected = get_reference_token_ids(WORD_TOKENIZER, make_edge_case_rows())
    assert_rows_equal(
        encode_documents(
            create_documents_df(spark, make_edge_case_rows()), WORD_TOKENIZER
        ),
        expected,
    )


def test_decoding_skips_unknown_ids(spark):
    reference_tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    ids = reference_tokenizer.encode("café au lait").ids
    rows = [(1, ids), (2, None), (3, []), (None, [None, -4, *ids, 10**6]), (5, [127])]
    decoded_df = decode_documents(
        create_df(spark, rows, doc_id=pa.int64(), ids=pa.list_(pa.int32())),
        BYTE_TOKENIZER,
    )
    assert_rows_equal(
        decoded_df,
        [
            (1, "café au lait"),
            (2, ""),
            (3, ""),
            (None, "café au lait"),
            (5, reference_tokenizer.decode([127])),
        ],
    )


@pytest.mark.parametrize("common_bytes", [0, 100_000])
def test_counts_tokens_in_edge_case_rows(spark, as_if_large, common_bytes):
    rows = make_edge_case_rows()
    counts = [len(ids) for _, ids in get_reference_token_ids(BYTE_TOKENIZER, rows)]
    expected = [
        (doc_id, len((text or "").encode()), count)
        for (doc_id, text), count in zip(rows, counts)
    ]
    assert_rows_equal(
        count_tokens(create_documents_df(spark, rows), BYTE_TOKENIZER, common_bytes),
        expected,
    )


def test_stream_vbyte_layout_and_round_trip():
    assert stream_vbyte.encode(np.array([1, 256, 65536, 2**32 - 1, 7])) == (
        bytes([0b11100100, 0]),
        bytes([1, 0, 1, 0, 0, 1, 255, 255, 255, 255, 7, 0, 0, 0]),
    )
    for count in range(10):
        values = np.random.default_rng(count).integers(
            0, 2**32, count
        ) >> 4 * np.arange(count)
        assert (
            stream_vbyte.decode(*stream_vbyte.encode(values), count).tolist()
            == values.tolist()
        )


def test_token_files_round_trip_and_detect_corruption(spark, as_if_large, tmp_path):
    encoded_rows = get_reference_token_ids(BYTE_TOKENIZER, make_edge_case_rows())
    expected = [
        (doc_id, np.array([*ids, 70_000], "<u4").tobytes())
        for doc_id, ids in encoded_rows
    ]
    output_dir = tmp_path / "a folder"
    manifest = write_token_files(
        create_documents_df(spark, make_edge_case_rows()),
        str(output_dir),
        BYTE_TOKENIZER,
        70_000,
    ).collect()
    (output_dir / "tokens" / "0000000-0000000-failed.svb").write_bytes(
        b"made up: left by a failed attempt"
    )
    stored_df = read_token_files(spark, str(output_dir))
    assert_rows_equal(stored_df.select("doc_id", "ids"), expected)

    offsets, token_counts, doc_ids = zip(
        *sorted(collect_tuples(stored_df.select("start", "n_tokens", "doc_id")))
    )
    assert list(offsets) == [0, *accumulate(token_counts[:-1])]
    assert list(doc_ids) == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in expected if doc_id is not None),
    ]
    assert len(manifest) > 1 and sum(file.n_bytes for file in manifest) < 1.5 * sum(
        token_counts
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            create_documents_df(spark, []), str(output_dir), BYTE_TOKENIZER, 2
        )

    # Simulate corruption by overwriting the file's last byte.
    corrupt_file = output_dir / "tokens" / manifest[0].file
    corrupt_file.write_bytes(corrupt_file.read_bytes()[:-1] + b"\xff")
    with pytest.raises(Exception, match="damaged block"):
        stored_df.count()


def test_empty_input(spark, tmp_path):
    load_reference_tokenizer(BYTE_TOKENIZER)
    empty_df = create_documents_df(spark, [])
    assert (
        encode_documents(empty_df, WORD_TOKENIZER).count()
        == count_tokens(empty_df, BYTE_TOKENIZER).count()
        == 0
    )
    assert write_token_files(empty_df, str(tmp_path), BYTE_TOKENIZER, 2).count() == 0
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_round_trip_query_matches_reference(spark):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    reference_tokenizer = load_reference_tokenizer(WORD_TOKENIZER)
    expected = [
        (
            doc_id,
            len(ids),
            hash_text(" ".join(map(str, ids))),
            hash_text(reference_tokenizer.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in get_reference_token_ids(
            WORD_TOKENIZER, read_sample_rows("documents", "doc_id", "text")
        )
    ]
    assert_rows_equal(queries.bpe_round_trip(spark, get_data_dir()), expected)


def test_token_count_and_checksum_queries_match_reference(spark):
    rows = sorted(read_sample_rows("documents", "doc_id", "text"))
    expected_counts = []
    expected_checksums = []
    offset = 0
    for (_, text), (doc_id, ids) in zip(
        rows, get_reference_token_ids(BYTE_TOKENIZER, rows)
    ):
        expected_counts.append((doc_id, len(text.encode()), len(ids), len(ids) > 512))
        expected_checksums.append(
            (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        offset += len(ids) + 1
    assert_rows_equal(
        queries.document_token_counts(spark, get_data_dir()), expected_counts
    )
    assert_rows_equal(
        queries.token_file_checksums(spark, get_data_dir()), expected_checksums
    )
