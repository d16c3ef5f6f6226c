"""Exact byte-level BPE token counts for every prefix of a text.

Removing the last token from a prefix's encoding leaves the encoding of the prefix before that token (Berglund and
van der Merwe, "Formalizing BPE Tokenization", 2023). Dynamic programming therefore needs only the last token of each
prefix: ``count[i] = count[i - len(last[i])] + 1``. The counts are a plain array column that can be persisted, so
truncation and token budget queries become array lookups.
"""

from __future__ import annotations

import json
import math
import re
import string
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import accumulate
from operator import sub
from pathlib import Path

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from ridelake.llm import corpus
from ridelake.llm.batches import Kernel, apply_text_kernel
from ridelake.llm.words import LATIN_LETTERS

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024

# The characters with the Unicode property White_Space.
_WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Contractions that the pre-tokenizer splits in two when their last letter is truncated.
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")

_SEGMENT_CACHE_SIZE = 1 << 19
_PAIR_CACHE_SIZE = 1 << 18


def _read_tokenizer(path: Path | str) -> tuple[list[tuple[str, str]], list[str]]:
    """Read the BPE merges and special tokens from a tokenizer file."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    special_tokens = [token["content"] for token in added_tokens]
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex"))
        != ("BPE", "ByteLevel", True)
        or any(
            (
                spec["normalizer"],
                pre_tokenizer["add_prefix_space"],
                *map(model.get, unsupported_options),
            )
        )
        or any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
        or not set(_WHITE_SPACE).isdisjoint("".join(special_tokens))
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return [
        tuple(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in model["merges"]
    ], special_tokens


def _compile_segment_pattern(special_tokens: list[str]) -> re.Pattern:
    """Compile a regex that segments text before whitespace and between a plain word and punctuation.

    No token of any prefix crosses a segment boundary.
    """
    punctuation = re.escape(
        "".join(sorted(set(string.punctuation).difference(*special_tokens)))
    )
    word_pattern = f"[{LATIN_LETTERS}]++(?=[{punctuation} ])|[^{_WHITE_SPACE}]+"
    return re.compile(f"[{_WHITE_SPACE}]*+(?:{word_pattern})|[{_WHITE_SPACE}]+")


def _build_left_merger(
    merges: list[tuple[str, str]],
) -> Callable[[str, str], str | None]:
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    merge_by_token = {
        left + right: (rank, right) for (left, right), rank in ranks.items()
    }

    @lru_cache(_PAIR_CACHE_SIZE)
    def merge_left(left_token: str, token: str) -> str | None:
        """Return the result of the first merge of ``token`` with a prefix ending in ``left_token``, or None.

        ``left_token`` was itself built by merges. Each of its nested right halves is a candidate until the rank at
        which that half was merged, and the earliest valid merge is used.
        """
        merged_token, rank_limit = None, math.inf
        while left_token:
            if ranks.get((left_token, token), math.inf) < rank_limit:
                merged_token = left_token + token
            rank_limit, left_token = merge_by_token.get(left_token, (0, ""))
        return merged_token

    return merge_left


class _SegmentCounter:
    def __init__(self, merges: list[tuple[str, str]], special_tokens: list[str]):
        self.grown = _build_left_merger(merges)
        self.special = re.compile(
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        self.split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self.is_plain_word = re.compile(f" ?[{LATIN_LETTERS}]+").fullmatch
        self.byte_symbols = {
            ord(char): self.split(char)[0][0] for char in f" {LATIN_LETTERS}"
        }

    def _pieces(self, segment: str) -> list[str]:
        """Pre-tokenize a segment into independently encoded pieces of byte-level symbols. A plain word is one piece."""
        if self.is_plain_word(segment):
            return [segment.translate(self.byte_symbols)]
        return [piece for piece, _ in self.split(segment)]

    def _ordinary(self, segment: str) -> list[int]:
        """Count the tokens in each prefix of a segment with no special tokens, starting with the empty prefix."""
        counts, merge_left = [0], self.grown
        for piece in self._pieces(segment):
            last_tokens = [""]
            for token in piece:
                while merged_token := merge_left(last_tokens[-len(token)], token):
                    token = merged_token
                last_tokens.append(token)
                counts.append(counts[-len(token)] + 1)
            if piece in _LONG_CONTRACTIONS:
                counts[-2] = counts[-3] + 1
        if not segment.isascii():
            counts = [
                counts[end]
                for end in accumulate(map(len, map(str.encode, segment)), initial=0)
            ]
        # The last space attaches to the word, but a prefix that ends before the word has all whitespace in one piece.
        n_leading_spaces = len(segment) - len(segment.lstrip(_WHITE_SPACE))
        if 1 < n_leading_spaces < len(segment):
            counts[: n_leading_spaces + 1] = self._ordinary(segment[:n_leading_spaces])
        return counts

    def steps(self, segment: str) -> bytes:
        """Return the token count delta for each character. An incomplete special token counts as ordinary text."""
        deltas, offset = array("b"), 0
        while match := self.special.search(segment, offset):
            counts = self._ordinary(segment[offset : match.end() - 1])
            counts.append(counts[match.start() - offset] + 1)
            deltas.extend(map(sub, counts[1:], counts))
            offset = match.end()
        counts = self._ordinary(segment[offset:])
        deltas.extend(map(sub, counts[1:], counts))
        return deltas.tobytes()


def prefix_counts(tokenizer_path: Path | str, text: Column | str = "text") -> Column:
    """Return an array whose element ``i`` (0-based) is the token count of the text's first ``i`` code points.

    Each count matches encoding that prefix on its own without adding special tokens. Special tokens already in the
    text count as one token each. Null or empty text gives ``[0]``. Counts are not monotonic: completing a word, for
    example, can reduce the count.
    """
    merges, special_tokens = _read_tokenizer(tokenizer_path)

    def make_kernel() -> Kernel:
        split_segments = _compile_segment_pattern(special_tokens).findall
        get_deltas = lru_cache(_SEGMENT_CACHE_SIZE)(
            _SegmentCounter(merges, special_tokens).steps
        )

        def compute_counts(doc_text: str) -> np.ndarray:
            deltas = b"\0" + b"".join(map(get_deltas, split_segments(doc_text)))
            return np.cumsum(np.frombuffer(deltas, np.int8), dtype=np.int32)

        return lambda texts: list(map(compute_counts, texts.to_pylist()))

    return apply_text_kernel(make_kernel, "array<int>", text)


def prefix_token_count(counts: Column, max_chars: Column) -> Column:
    """Return the token count of the text truncated to at most ``max_chars`` code points."""
    return F.get(counts, F.least(max_chars, F.size(counts) - 1).cast("int"))


def longest_prefix(counts: Column, budget: Column) -> Column:
    """Return the length, in code points, of the longest prefix with at most ``budget`` tokens."""
    position_from_end = F.array_position(
        F.transform(F.reverse(counts), lambda count: count <= budget), True
    )
    prefix_length = F.when(
        F.element_at(counts, -1) <= budget, F.size(counts) - 1
    ).otherwise(F.size(counts) - position_from_end)
    return F.when(budget >= 0, prefix_length)


def count_prefix_tokens(docs: DataFrame, tokenizer_path: Path | str) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 size (``n_bytes``) and ``prefix_counts`` without a shuffle.

    Null text is treated as empty. Rows are processed independently, including duplicates and rows with null ids.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        prefix_counts(tokenizer_path).alias("prefix_counts"),
    )


def token_budgets(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the truncation length that fits within ``TOKEN_LIMIT``."""
    counts_df = count_prefix_tokens(
        corpus.read_documents(spark, data_dir),
        corpus.get_tokenizer_path(TOKENIZER, tokenizer_dir),
    )
    counts = F.col("prefix_counts")
    n_tokens = F.element_at(counts, -1).cast("long")
    return counts_df.select(
        "doc_id",
        "n_bytes",
        n_tokens.alias("n_tokens"),
        (n_tokens > TOKEN_LIMIT).alias("over_limit"),
        longest_prefix(counts, F.lit(TOKEN_LIMIT)).alias("fitting_chars"),
    )
