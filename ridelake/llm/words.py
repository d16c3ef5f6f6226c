"""Tokenization and integer encoding for batches of texts."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# ASCII and Western European (Latin-1) letters.
LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts.

    For each token, ``ids`` holds its index in ``vocabulary`` and ``owners`` the index of its text. ``counts`` holds the
    number of tokens per text.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace: the space character and U+0009 to U+000D."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    counts = pc.list_value_length(words).fill_null(0).to_numpy().astype(np.int64)
    encoded = words.flatten().dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.repeat(np.arange(len(texts)), counts),
        counts,
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def factorize(keys: np.ndarray | pa.Array) -> np.ndarray:
    """Encode keys as zero-based integer codes, one per distinct key."""
    return pc.dictionary_encode(keys).indices.to_numpy().astype(np.int64)
