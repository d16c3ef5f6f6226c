"""Word shingles and their HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

Each shingle is hashed into one of 256 buckets. A 16-bit register encodes the bucket's minimum hash as its number of
leading zeros and the ten bits after the first set bit. An empty bucket has register 0.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelake.llm.batches import (
    chunk_texts,
    apply_text_kernel,
    to_struct_array,
    sanitize_text,
)
from ridelake.llm.words import hash_strings, split_words

_BUCKET_BITS = 8
_MANTISSA_BITS = 10
BUCKETS = 1 << _BUCKET_BITS

_REGISTER = np.dtype("<u2")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Maximum probability that two texts at the similarity threshold share no LSH band. It drops sharply above it.
MAX_FALSE_NEGATIVE_RATE = 1e-5


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 31) * _HASH_MULTIPLIER
    return values ^ values >> 29


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted distinct 64-bit shingle hashes of each text, after ASCII lowercasing.

    A text with at least one but fewer than ``width`` words produces a single shingle.
    """
    sets = []
    for chunk in chunk_texts(texts):
        words = split_words(pc.ascii_lower(texts[chunk]))
        starts = np.cumsum(words.counts + width) - (words.counts + width)
        padded = np.zeros(len(words.ids) + width * (len(starts) + 1), np.uint64)
        padded[np.arange(len(words.ids)) + width * words.owners] = hash_strings(
            words.vocabulary
        )[words.ids]
        window_hashes = np.zeros(len(padded) - width, np.uint64)
        for shift in range(width):
            window_hashes = (
                window_hashes * _HASH_MULTIPLIER + padded[shift : shift - width]
            )
        window_hashes = _mix_bits(window_hashes)
        for start, count in zip(starts.tolist(), words.counts.tolist()):
            hashes = np.sort(
                window_hashes[start : start + max(count - width + 1, min(count, 1))]
            )
            sets.append(
                np.concatenate((hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))
            )
    return sets


def _build_registers(sets: list[np.ndarray]) -> np.ndarray:
    hashes = np.concatenate(sets)
    register_indices = np.repeat(
        np.arange(len(sets)) * BUCKETS, list(map(len, sets))
    ) + (hashes >> 64 - _BUCKET_BITS).astype(int)
    min_indices = np.flatnonzero(np.diff(register_indices, prepend=-1))
    mantissa, exponent = np.frexp(
        (hashes[min_indices] << _BUCKET_BITS >> 11 | 1) / 2.0**53
    )
    registers = np.zeros(len(sets) * BUCKETS, _REGISTER)
    registers[register_indices[min_indices]] = (1 - exponent) << _MANTISSA_BITS | (
        (2 * mantissa - 1) * 2**_MANTISSA_BITS
    ).astype(int)
    return registers.reshape(-1, BUCKETS)


def _to_register_matrix(registers: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(registers.to_pylist()), _REGISTER).reshape(
        -1, BUCKETS
    )


def sketch(width: int, text: Column | str = "text") -> Column:
    """Sketch a text's shingle set as a struct of its ``size``, 128-bit ``fingerprint`` and ``registers``."""

    def kernel(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, width)
        return to_struct_array(
            size=list(map(len, sets)),
            fingerprint=list(map(xxhash.xxh3_128_digest, sets)),
            registers=list(map(bytes, _build_registers(sets))),
        )

    return apply_text_kernel(
        lambda: kernel,
        "struct<size: bigint, fingerprint: binary, registers: binary>",
        text,
    )


def shingle_hashes(width: int, text: Column | str = "text") -> Column:
    """Return the hashes of a text's distinct shingles."""

    def kernel(texts: pa.Array) -> list[np.ndarray]:
        return [hashes.view(np.int64) for hashes in shingle_sets(texts, width)]

    return apply_text_kernel(lambda: kernel, "array<bigint>", text)


def count_common_shingles(width: int, left: Column, right: Column) -> Column:
    """Count the distinct shingles shared by two full texts."""

    def count_common(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        boundaries = sorted(
            {
                0,
                *(
                    chunk.stop
                    for texts in (left_texts, right_texts)
                    for chunk in chunk_texts(texts)
                ),
            }
        )
        counts = (
            len(np.intersect1d(left_set, right_set, assume_unique=True))
            for start, end in pairwise(boundaries)
            for left_set, right_set in zip(
                shingle_sets(left_texts[start:end], width),
                shingle_sets(right_texts[start:end], width),
            )
        )
        return pa.array(counts, pa.int64())

    return F.arrow_udf(count_common, "bigint").asNondeterministic()(
        sanitize_text(left), sanitize_text(right)
    )


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty one in its own random probe sequence (Shrivastava, 2017).

    Otherwise all short texts would collide on their empty bands.
    """
    probe_order = np.argsort(
        _mix_bits(
            np.arange(BUCKETS * BUCKETS, dtype=np.uint64) * _HASH_MULTIPLIER
        ).reshape(BUCKETS, -1),
        axis=0,
    )
    dense = registers.copy()
    rows, buckets = np.nonzero(registers == 0)
    for probe in probe_order:
        dense[rows, buckets] = fill_values = registers[rows, probe[buckets]]
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    return dense


def choose_band_width(similarity: float) -> int:
    """Return the largest band width, in registers, that meets ``MAX_FALSE_NEGATIVE_RATE`` at this similarity."""
    widths = range(1, BUCKETS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - similarity**width) ** (BUCKETS // width) <= MAX_FALSE_NEGATIVE_RATE
        ),
        default=1,
    )


def band_keys(registers: Column, similarity: float) -> Column:
    """Return one hash per LSH band of a sketch's registers."""
    width = choose_band_width(similarity)
    num_bands = BUCKETS // width

    def hash_bands(sketches: pa.Array) -> pa.Array:
        dense = _densify(_to_register_matrix(sketches))
        hashes = np.arange(num_bands, dtype=np.uint64)
        for offset in range(width):
            hashes = _mix_bits(
                hashes * _HASH_MULTIPLIER + dense[:, offset : num_bands * width : width]
            )
        return pa.FixedSizeListArray.from_arrays(
            hashes.view(np.int64).ravel(), num_bands
        ).cast(pa.list_(pa.int64()))

    return F.arrow_udf(hash_bands, "array<bigint>")(registers)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Estimate Jaccard similarity as the fraction of non-empty buckets that match, minus expected random collisions."""

    def leading_zero_probs(sizes: np.ndarray) -> np.ndarray:
        thresholds = 2.0 ** -np.arange(_BUCKET_BITS, 62)
        return np.diff(np.exp(np.log1p(-thresholds) * sizes[:, None]), axis=1)

    expected_collisions = (
        (leading_zero_probs(left_sizes) * leading_zero_probs(right_sizes)).sum(axis=1)
        * BUCKETS
        / 2**_MANTISSA_BITS
    )
    num_matches = ((left == right) & (left > 0)).sum(axis=1)
    num_nonempty = ((left | right) > 0).sum(axis=1)
    return np.maximum(num_matches - expected_collisions, 0) / np.maximum(
        num_nonempty, 1
    )


def estimate_jaccard_col(left: Column, right: Column) -> Column:
    """Apply ``estimate_jaccard`` to two struct columns with ``registers`` and ``size`` fields."""

    def estimate(
        left_registers: pa.Array,
        right_registers: pa.Array,
        left_sizes: pa.Array,
        right_sizes: pa.Array,
    ) -> pa.Array:
        return pa.array(
            estimate_jaccard(
                _to_register_matrix(left_registers),
                _to_register_matrix(right_registers),
                left_sizes.to_numpy(),
                right_sizes.to_numpy(),
            )
        )

    return F.arrow_udf(estimate, "double").asNondeterministic()(
        left.registers, right.registers, left.size, right.size
    )
