"""Cached tokenization: split texts at guaranteed token boundaries and encode each distinct chunk once."""

import json
import os
import re
import string
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa

from rankmill.llm.batches import (
    WHITE_SPACE,
    Texts,
    build_binary_array,
    get_value_lengths,
    build_list_array,
    lengths_to_offsets,
)

# Per-worker cache limits: number of entries and chunk length. A typical entry takes 150 bytes.
MAX_CACHED_CHUNKS = 600_000
_MAX_CACHED_CHUNK_BYTES = 48

# Control characters that some regex engines treat as whitespace, and the UTF-8 lead bytes of all non-ASCII whitespace.
_WHITE_SPACE_LEAD_BYTES = b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3"

# The split pattern used by word-level BPE tokenizers, which drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def read_tokenizer(path: str | Path) -> str:
    """Read and validate a local tokenizer file and return its JSON. Bare names resolve against ``$TOKENIZER_DIR``.

    The tokenizer must be a deterministic byte-level BPE with one of the two standard split patterns, since only
    those are known to produce the same tokens when a text is encoded in chunks.
    """
    tokenizer_json = Path(
        os.environ.get("TOKENIZER_DIR", "") if Path(path).name == str(path) else "",
        path,
    ).read_text("utf-8")
    spec = json.loads(tokenizer_json)
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model = spec["model"]
    *split_steps, last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    is_byte_level = (
        last_step.get("type") == "ByteLevel" and not last_step["add_prefix_space"]
    )
    keeps_spaces = (
        not split_steps and last_step.get("use_regex") and not spec["normalizer"]
    )
    drops_spaces = [step.get("pattern") for step in split_steps] == [
        {"Regex": _WORD_PATTERN}
    ]
    has_plain_special_tokens = all(
        re.fullmatch(r"[!-~]+", token["content"])
        and not any(
            token[flag] for flag in ("lstrip", "rstrip", "single_word", "normalized")
        )
        for token in spec["added_tokens"]
    )
    is_plain_bpe = model["type"] == "BPE" and not any(
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
    )
    if not (
        is_plain_bpe
        and is_byte_level
        and (keeps_spaces or drops_spaces)
        and has_plain_special_tokens
    ):
        raise ValueError(f"{path} is not a byte-level BPE with a known split pattern")
    return json.dumps(spec | {"truncation": None, "padding": None})


def get_special_tokens(tokenizer_json: str) -> dict[str, int]:
    """Return a mapping from each special token to its id."""
    return {
        token["content"]: token["id"]
        for token in json.loads(tokenizer_json)["added_tokens"]
    }


def make_special_token_splitter(
    special_tokens: Sequence[str],
) -> Callable[[str], list[str]]:
    """Return a function that splits a text on special tokens, keeping them as separate elements."""
    longest_first = sorted(special_tokens, key=len, reverse=True)
    return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})").split


class CachedChunkEncoder:
    """Encodes texts chunk by chunk, caching the list of integers that ``encode_fn`` returns for each chunk.

    Texts are split before the last whitespace preceding a word, and between an ASCII letter and punctuation. Both
    split patterns always end a pre-token there, so concatenating the chunk encodings gives the text's encoding.
    """

    def __init__(
        self,
        encode_fn: Callable[[list[str]], pa.ListArray],
        special_tokens: Sequence[str],
        capacity: int = MAX_CACHED_CHUNKS,
    ):
        self._translate = encode_fn
        self._capacity = capacity
        self._no_word_start = (
            WHITE_SPACE
            + _WHITE_SPACE_LEAD_BYTES
            + "".join(token[0] for token in special_tokens).encode()
        )
        self._punctuation = "".join(
            set(string.punctuation).difference(*special_tokens)
        ).encode()
        self._known: dict[bytes, bytes] = {}

    def apply(self, column: pa.Array) -> pa.ListArray:
        """Return the concatenated chunk encodings of each text. A null text yields an empty list."""
        texts = Texts.of(column)
        chunk_offsets = self._cuts(texts)
        chunks = build_binary_array(texts.data, chunk_offsets).dictionary_encode()
        encodings = self._look_up(
            chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        ).take(chunks.indices)
        output_offsets = encodings.offsets.to_numpy()[
            np.searchsorted(chunk_offsets, texts.offsets)
        ]
        return build_list_array(np.diff(output_offsets), encodings.values)

    def _cuts(self, texts: Texts) -> np.ndarray:
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[:-2] = (
            texts.among(WHITE_SPACE)[:-1] & ~texts.among(self._no_word_start)[1:]
        )
        is_boundary[1:-1] |= (
            texts.among(string.ascii_letters.encode())[:-1]
            & texts.among(self._punctuation)[1:]
        )
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, chunks: list[bytes]) -> pa.ListArray:
        encodings = list(map(self._known.get, chunks))
        if miss_indices := [
            i for i, encoding in enumerate(encodings) if encoding is None
        ]:
            new_encodings = self._translate(
                [chunks[i].decode(errors="replace") for i in miss_indices]
            )
            packed = build_binary_array(
                new_encodings.flatten().to_numpy().astype(np.int32),
                4 * lengths_to_offsets(get_value_lengths(new_encodings)),
            )
            for i, encoding in zip(
                miss_indices, packed.to_numpy(zero_copy_only=False), strict=True
            ):
                encodings[i] = encoding
                if len(chunks[i]) <= _MAX_CACHED_CHUNK_BYTES:
                    self._known[chunks[i]] = encoding
        if len(self._known) > self._capacity:
            # Evict the newest entries first, since frequent words tend to be cached early.
            for _ in range(len(self._known) - 3 * self._capacity // 4):
                self._known.popitem()
        return build_list_array(
            np.fromiter(map(len, encodings), np.int64, len(encodings)) // 4,
            np.frombuffer(b"".join(encodings), np.int32),
        )
