"""Slowly changing dimension (SCD Type 2) history built from full snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.calendar import adjacent_snapshot


def snapshots_to_periods(
    df: DataFrame, snapshot_dates: Sequence[date], key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Convert each row of consecutive snapshots into a validity period that ends at the next snapshot."""
    valid_to = adjacent_snapshot(F.col("dt"), snapshot_dates, 1)
    return df.select(
        key,
        F.col("dt").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        *tracked_cols,
    )


def extend_history(
    history: DataFrame,
    periods: DataFrame,
    since: date,
    key: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Merge the snapshot periods from ``since`` onwards into the existing history.

    Existing history from that date on is replaced, so the merge is idempotent. Adjacent periods with equal
    tracked values are collapsed into one version. A key has at most one row per snapshot, which bounds the
    size of each window partition.
    """
    retained_history = history.filter(F.col("valid_from") < since).withColumn(
        "valid_to", F.least("valid_to", F.lit(since))
    )
    window = Window.partitionBy(key).orderBy("valid_from")
    attributes = F.struct(*tracked_cols)
    is_same_version = (F.lag("valid_to").over(window) == F.col("valid_from")) & F.lag(
        attributes
    ).over(window).eqNullSafe(attributes)
    return (
        retained_history.unionByName(periods)
        .withColumn(
            "opened", F.when(is_same_version, None).otherwise(F.col("valid_from"))
        )
        .withColumn("version", F.max("opened").over(window))
        .groupBy(key, "version", *tracked_cols)
        .agg(F.max_by("valid_to", "valid_from").alias("valid_to"))
        .withColumns(
            {"valid_from": F.col("version"), "is_current": F.col("valid_to").isNull()}
        )
        .select(*periods.columns)
    )
