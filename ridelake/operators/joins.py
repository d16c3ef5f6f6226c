"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.runtime import checkpoint, force_repartition, run_with_metrics

# Maximum rows to broadcast: about 100 MB for a few fixed-width columns.
BROADCAST_ROWS = 1_000_000

# Target rows per key from each side in one tile of a many-to-many join.
TILE_ROWS = 1_000

ShuffleJoin = Literal["merge", "shuffle_hash"]


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str | list[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed rows to a lookup table that has one row per join key.

    Spark broadcasts the lookup if it is small enough. Otherwise, adaptive query execution (AQE) splits skewed
    partitions, but only if both sides come directly from a shuffle. A lookup that was aggregated by the same key
    would not, so it is rebalanced first.
    """
    return rows.join(lookup.hint("rebalance"), key, how)


def with_join_hint(
    lookup: DataFrame, row_count: int, shuffle_strategy: ShuffleJoin = "merge"
) -> DataFrame:
    """Add a broadcast hint to a narrow lookup if ``row_count`` is small enough, otherwise a shuffle join hint.

    In a shuffle join, AQE splits skewed partitions. With "shuffle_hash", a task holds its lookup partition in
    memory and doesn't sort the other side, which helps when that side has far more and wider rows.
    """
    return (
        F.broadcast(lookup)
        if row_count <= BROADCAST_ROWS
        else lookup.hint(shuffle_strategy)
    )


def materialize_lookup(
    lookup: DataFrame, shuffle_strategy: ShuffleJoin = "merge"
) -> DataFrame:
    """Checkpoint a narrow lookup and choose its join strategy from its row count."""
    materialized, metrics = run_with_metrics(checkpoint, lookup, rows=F.count("*"))
    return with_join_hint(materialized, metrics["rows"], shuffle_strategy)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    tile_rows: int = TILE_ROWS,
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Run a salted join for keys with many rows on both sides. The sides must share no non-key column names.

    Such a key is small in bytes, so AQE leaves it in one task however many matches it produces. Here each side
    of a key is hashed into salt buckets of about ``tile_rows`` rows, and every pair of left and right buckets
    (a tile) is joined separately. A key that fits in one tile is not replicated.
    """

    def count_buckets(df: DataFrame, count_col: str) -> DataFrame:
        return (
            df.groupBy(*key)
            .agg(F.ceil(F.count("*") / tile_rows).alias(count_col))
            .filter(F.col(count_col) > 1)
        )

    skewed_keys = materialize_lookup(
        count_buckets(left, "_lefts").join(
            count_buckets(right, "_rights"), list(key), "full"
        )
    )
    salted_key = [*key, "_left", "_right"]

    def salt_and_replicate(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        def get_bucket_count(name: str) -> Column:
            return F.coalesce(f"{name}s", F.lit(1))

        salted = (
            df.join(skewed_keys, list(key), "left")
            .withColumn(
                salt_col, F.pmod(F.xxhash64(*df.columns), get_bucket_count(salt_col))
            )
            .withColumn(
                other_salt_col,
                F.explode(F.sequence(F.lit(0), get_bucket_count(other_salt_col) - 1)),
            )
            .withColumn(f"{other_salt_col}s", get_bucket_count(other_salt_col))
            .drop(f"{salt_col}s")
        )
        return force_repartition(salted, *salted_key)

    joined = salt_and_replicate(left, "_left", "_right").join(
        salt_and_replicate(right, "_right", "_left").hint("merge"), salted_key, how
    )
    if how == "left":
        # A replicated left row always has a match in some tile, so drop its unmatched copies.
        joined = joined.filter(F.col("_lefts").isNotNull() | (F.col("_rights") == 1))
    return joined.drop("_left", "_right", "_lefts", "_rights")
