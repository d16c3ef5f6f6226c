"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import string
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridelake.llm.batches import Kernel, to_list_array, apply_text_kernel
from ridelake.llm.words import LATIN_LETTERS, split_words

TOKEN_ID_DTYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 1 << 19

# Preprocessing steps of a word-level tokenizer: drop whitespace, lowercase, and split letters from other characters.
_WORD_LEVEL_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


class _TextEncoder:
    """Encoder for any tokenizer that processes one text at a time."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def ids(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN_ID_DTYPE,
        )

    def __call__(self, texts: pa.Array) -> list[bytes]:
        return [self.ids(text).tobytes() for text in texts.to_pylist()]


class _WordEncoder(_TextEncoder):
    """Encoder for word-level tokenizers that produces the same ids as ``_TextEncoder`` using a per-task word cache.

    Most words are letters with optional trailing punctuation. The two parts are looked up separately, with the letters
    lowercased.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        suffix = self.tokenizer.model.end_of_word_suffix
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        self.known: dict[str, bytes] = {}

    def _learn_letter_runs(self, runs: list[str]) -> None:
        """Batch-encode and cache letter runs. Each ends in its only end-of-word token, which delimits the output."""
        for batch_start in range(0, len(runs), 256):
            batch = runs[batch_start : batch_start + 256]
            ids = self.ids(" ".join(batch))
            end_offsets, encoded = (
                (np.flatnonzero(self.ends_word[ids]) + 1) * TOKEN_ID_DTYPE.itemsize
            ).tolist(), ids.tobytes()
            self.known.update(
                zip(
                    batch,
                    (encoded[start:end] for start, end in pairwise([0, *end_offsets])),
                    strict=True,
                )
            )

    def _encoded(self, parts: pa.Array, are_letter_runs: bool) -> pa.Array:
        parts = parts.dictionary_encode()
        distinct = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        cache_misses = [part for part in distinct if part and part not in self.known]
        if are_letter_runs:
            self._learn_letter_runs(cache_misses)
        else:
            self.known.update((part, self.ids(part).tobytes()) for part in cache_misses)
        return (
            pa.array(list(map(self.known.get, distinct)), pa.binary())
            .fill_null(b"")
            .take(parts.indices)
        )

    def __call__(self, texts: pa.Array) -> list[bytes]:
        if len(self.known) > _WORD_CACHE_SIZE:
            self.known.clear()
        words = split_words(texts)
        stripped = pc.ascii_rtrim(words.vocabulary, string.punctuation)
        is_latin = pc.equal(pc.utf8_ltrim(stripped, LATIN_LETTERS), "")
        letters = pc.if_else(is_latin, pc.utf8_lower(stripped), "")
        remainder = pc.if_else(
            is_latin, pc.utf8_ltrim(words.vocabulary, LATIN_LETTERS), words.vocabulary
        )
        encoded = pc.binary_join_element_wise(
            self._encoded(letters, True), self._encoded(remainder, False), b""
        )
        return pc.binary_join(
            to_list_array(encoded.take(words.ids), words.owners, len(texts)), b""
        ).to_pylist()


def _is_word_level(spec: dict) -> bool:
    steps = (spec["normalizer"] or {}).get("normalizers", []) + (
        spec["pre_tokenizer"] or {}
    ).get("pretokenizers", [])
    return (
        steps == _WORD_LEVEL_STEPS
        and bool(spec["model"].get("end_of_word_suffix"))
        and not spec["model"].get("dropout")
    )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: Path | str, capacity: int, eos_token_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split the ids into pieces of at most ``capacity`` tokens.

    Each output row has ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset), ``length`` and ``ids``
    (little-endian uint32). A null or empty text yields one piece containing only the EOS token. Texts are never
    truncated, other columns are ignored, and empty input gives empty output.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder_cls = (
        _WordEncoder if _is_word_level(json.loads(tokenizer_json)) else _TextEncoder
    )
    eos_bytes = np.array([eos_token_id], TOKEN_ID_DTYPE).tobytes()
    itemsize = TOKEN_ID_DTYPE.itemsize

    def split_into_pieces(ids: bytes) -> list[tuple]:
        chunks = (
            ids[start : start + capacity * itemsize]
            for start in range(0, len(ids), capacity * itemsize)
        )
        return [
            (index, index * capacity, len(chunk) // itemsize, chunk)
            for index, chunk in enumerate(chunks)
        ]

    def make_kernel() -> Kernel:
        encode = encoder_cls(tokenizer_json)
        return lambda texts: [
            split_into_pieces(ids + eos_bytes) for ids in encode(texts)
        ]

    pieces = apply_text_kernel(
        make_kernel,
        "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>",
    )
    return docs.select("doc_id", pieces.alias("pieces")).select(
        "doc_id", F.inline("pieces")
    )
