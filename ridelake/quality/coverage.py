"""Coverage audits of the daily feeds: delivery timeliness and cross-feed reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.feeds import AREA_BOARDINGS, DAILY_FEEDS, FEED_LAG_DAYS, PASSENGERS, Feed
from ridelake.functions.arithmetic import null_to_zero
from ridelake.geo.stops import get_stop_areas
from ridelake.operators.projection import union_all
from ridelake.operators.settle import with_service_day
from ridelake.runtime import checkpoint, map_concurrently
from ridelake.sources.tables import Tables


def feed_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each feed was on time, late or missing for every expected service day."""
    tables = Tables(spark, data_dir)

    def count_delivered_rows(feed: Feed) -> DataFrame:
        return (
            tables.typed(feed)
            .groupBy(F.lit(feed.name).alias("table_name"), "dt", "base_ymd")
            .count()
        )

    def sum_counts_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    counts = checkpoint(
        with_service_day(
            union_all(map_concurrently(spark, count_delivered_rows, DAILY_FEEDS))
        )
    )
    expected_day = F.date_sub("dt", FEED_LAG_DAYS)
    calendar = (
        counts.agg(F.sequence(F.min(expected_day), F.max(expected_day)).alias("days"))
        .select(F.explode("days").alias("service_day"))
        .withColumn("table_name", F.explode(F.lit([feed.name for feed in DAILY_FEEDS])))
    )
    delay_days = F.datediff(expected_day, "service_day")
    status = (
        F.when(F.col("on_time_rows") > 0, "on_time")
        .when(F.col("late_rows") > 0, "late")
        .otherwise("missing")
    )
    return (
        calendar.join(counts, ["table_name", "service_day"], "left")
        .groupBy("table_name", "service_day")
        .agg(
            sum_counts_if(delay_days <= 0).alias("on_time_rows"),
            sum_counts_if(delay_days > 0).alias("late_rows"),
            F.max(delay_days).alias("max_delay_days"),
        )
        .withColumn("status", status)
    )


def dong_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the area feed's boardings with stop-level boardings aggregated by area and service day."""
    tables = Tables(spark, data_dir)
    join_keys = ["dong_id", "service_day"]
    stop_totals = (
        tables.settled(PASSENGERS, through="gton_tnope")
        .groupBy("stop_id", "service_day")
        .agg(F.sum("gton_tnope").alias("boardings"))
        .join(get_stop_areas(tables), "stop_id")
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("stop_count"), F.sum("boardings").alias("stop_boardings")
        )
    )
    feed_totals = tables.settled(AREA_BOARDINGS, through="bus_psng")
    feed_boardings = F.col("bus_psng").cast("double")
    match_status = F.when(F.col("dt").isNull(), "stops_only").when(
        F.col("stop_count").isNull(), "feed_only"
    )
    return stop_totals.join(feed_totals, join_keys, "full").select(
        "service_day",
        "dong_id",
        null_to_zero("stop_count").alias("stop_count"),
        "stop_boardings",
        feed_boardings.alias("feed_boardings"),
        F.try_divide("stop_boardings", feed_boardings).alias("ratio"),
        match_status.otherwise("both").alias("found_in"),
    )
