"""Running sums and lag/lead that scale to groups of any size.

A plain window sorts each group in one task. Here each group is split into ordered blocks: windows run within
each block, and only one summary row per block enters the group-wide window. ``block`` must be non-decreasing
along ``order_cols``, the ordering must be unique within a group, and neither may be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.runtime import checkpoint


def with_range_blocks(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add a ``block`` column from roughly equal range partitions, for orderings with no natural block index.

    Range partitioning samples the rows, so the result is checkpointed to keep the block indexes stable.
    """
    return checkpoint(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "block", F.spark_partition_id()
        )
    )


def with_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    block: Column,
    **amounts: Column,
) -> DataFrame:
    """Add an inclusive running sum per group for each of ``amounts``, named by its keyword. Amounts must be non-null."""
    blocked = df.withColumns({"_block": block, **amounts})
    preceding_blocks = (
        Window.partitionBy(*group_cols)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        blocked.groupBy(*group_cols, "_block")
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .select(
            *group_cols,
            "_block",
            *(
                F.sum(name).over(preceding_blocks).alias(f"_before_{name}")
                for name in amounts
            ),
        )
    )
    block_window = (
        Window.partitionBy(*group_cols, "_block")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: F.coalesce(f"_before_{name}", F.lit(0)) + F.sum(name).over(block_window)
        for name in amounts
    }
    return (
        blocked.join(block_offsets, [*group_cols, "_block"])
        .withColumns(running_sums)
        .select(*df.columns, *amounts)
    )


def with_previous(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    block: Column,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add a ``previous`` struct with the preceding row's ``value_cols``, or null for the first row of a group."""
    return _with_neighbour(
        df, group_cols, order_cols, block, value_cols, "previous", -1
    )


def with_next(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    block: Column,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add a ``next`` struct with the following row's ``value_cols``, or null for the last row of a group."""
    return _with_neighbour(df, group_cols, order_cols, block, value_cols, "next", 1)


def _with_neighbour(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    block: Column,
    value_cols: Sequence[str],
    output_col: str,
    offset: int,
) -> DataFrame:
    blocked = df.withColumns(
        {"_block": block, output_col: F.struct(*order_cols, *value_cols)}
    )
    boundary_agg = F.min if offset > 0 else F.max
    group_window = Window.partitionBy(*group_cols).orderBy("_block")
    boundary_neighbours = (
        blocked.groupBy(*group_cols, "_block")
        .agg(boundary_agg(output_col).alias(output_col))
        .select(
            *group_cols,
            "_block",
            F.lead(output_col, offset).over(group_window).alias("_across"),
        )
    )
    in_block_neighbour = F.lead(output_col, offset).over(
        Window.partitionBy(*group_cols, "_block").orderBy(*order_cols)
    )
    return blocked.join(boundary_neighbours, [*group_cols, "_block"]).select(
        *df.columns, F.coalesce(in_block_neighbour, "_across").alias(output_col)
    )
