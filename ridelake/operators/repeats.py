"""Prefilter a table to rows with potentially duplicate keys, without shuffling the non-key columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.text import quoted

# Maximum Bloom filter size in 64-bit words, regardless of the number of duplicate keys.
BITMAP_WORDS = 2**19


def possibly_repeated(
    df: DataFrame, key: Sequence[str], words: int = BITMAP_WORDS
) -> DataFrame:
    """Return all rows with a duplicate key, possibly with some false positives.

    Only key hashes are shuffled. Each duplicate hash sets two bits in a Bloom filter, which is broadcast to
    filter the input. The false positive rate rises as the filter fills, but there are no false negatives.
    """
    hash_expr = f"xxhash64({', '.join(map(quoted, key))})"
    word_index = F.pmod(F.shiftrightunsigned("_hash", 12), F.lit(words))
    bit_mask = F.expr(
        "shiftleft(1L, int(_hash & 63)) | shiftleft(1L, int(shiftright(_hash, 6) & 63))"
    )
    duplicate_hashes = (
        df.groupBy(F.expr(hash_expr).alias("_hash")).count().filter("count > 1")
    )
    bloom_filter = duplicate_hashes.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask) == bit_mask
    )
    return (
        df.withColumn("_hash", F.expr(hash_expr))
        .join(F.broadcast(bloom_filter), might_contain, "left_semi")
        .drop("_hash")
    )
