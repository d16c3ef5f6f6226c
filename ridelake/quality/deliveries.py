"""Audits that compare each delivery with earlier ones: volume anomalies and restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.feeds import API_FEEDS, DAILY_FEEDS, FEED_LAG_DAYS, Feed
from ridelake.functions.arithmetic import row_sum
from ridelake.operators.projection import union_all
from ridelake.operators.settle import filter_valid_keys
from ridelake.runtime import map_concurrently
from ridelake.sources.tables import Tables

# A row count is anomalous if it differs from the median of the preceding baseline deliveries by more than the factor.
BASELINE_DELIVERIES = 7
SIZE_ANOMALY_FACTOR = 1.25


def delivery_volume_check(
    spark: SparkSession, data_dir: str, factor: float = SIZE_ANOMALY_FACTOR
) -> DataFrame:
    """Compare row counts with a rolling median to detect partial or duplicated deliveries that pass quality gates."""
    tables = Tables(spark, data_dir)

    def count_delivered_rows(feed: Feed) -> DataFrame:
        deliveries = tables.typed(feed).groupBy(
            F.lit(feed.name).alias("table_name"), "dt"
        )
        return deliveries.agg(F.count("*").alias("row_count"))

    baseline_window = (
        Window.partitionBy("table_name")
        .orderBy("dt")
        .rowsBetween(-BASELINE_DELIVERIES, -1)
    )
    count = F.col("row_count")
    median = F.col("usual_rows")
    status = (
        F.when(median.isNull(), "first")
        .when(count * factor < median, "low")
        .when(count > median * factor, "high")
    )
    return (
        union_all(map_concurrently(spark, count_delivered_rows, API_FEEDS))
        .withColumn("usual_rows", F.percentile(count, 0.5).over(baseline_window))
        .withColumn("status", status.otherwise("usual"))
    )


def restatement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, corrected and repeated keys per daily feed and delay in days, to size the late-data window.

    ``net_change`` is the change in the feed's main measure, so it sums to the feed's settled total across all delays.
    Rows are aggregated to one per key and run date before the window is applied.
    """
    tables = Tables(spark, data_dir)

    def get_revisions(feed: Feed) -> DataFrame:
        key_cols = [*feed.key, "service_day"]
        delivery_window = Window.partitionBy(*key_cols).orderBy("dt")
        return (
            filter_valid_keys(tables.typed_on_all_cores(feed), feed)
            .groupBy(*key_cols, "dt")
            .agg(F.max(feed.measure).alias("amount"))
            .select(
                F.lit(feed.name).alias("table_name"),
                (F.datediff("dt", "service_day") - FEED_LAG_DAYS).alias("delay_days"),
                F.lag("dt").over(delivery_window).isNull().alias("is_new"),
                F.lag("amount").over(delivery_window).alias("replaced"),
                "amount",
            )
        )

    is_new = F.col("is_new")
    is_unchanged = F.col("amount").eqNullSafe(F.col("replaced"))
    return (
        union_all(map_concurrently(spark, get_revisions, DAILY_FEEDS))
        .groupBy("table_name", "delay_days")
        .agg(
            F.count_if(is_new).alias("new_keys"),
            F.count_if(~is_new & ~is_unchanged).alias("corrected_keys"),
            F.count_if(~is_new & is_unchanged).alias("repeated_keys"),
            F.sum(row_sum(["amount"]) - row_sum(["replaced"])).alias("net_change"),
        )
    )
