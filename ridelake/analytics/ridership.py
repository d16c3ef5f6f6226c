"""Ridership rankings, trends, anomalies and hourly profiles, computed from deduplicated rows.

Rows are aggregated to daily totals per stop, route or area before any window function is applied, so window
partition size is bounded by the number of days, even for hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.feeds import AREA_BOARDINGS, HOURLY_BOARDING_COLUMNS, PASSENGERS, STOPS
from ridelake.functions.arithmetic import row_sum
from ridelake.functions.calendar import is_weekend
from ridelake.sources.tables import Tables

TOP_STOPS = 20

# Minimum sample size for a day-of-week baseline, and the anomaly threshold in median absolute deviations (MAD).
MIN_COMPARABLE_DAYS = 6
ANOMALY_DEVIATION_THRESHOLD = 6


def daily_boardings(tables: Tables, key: str) -> DataFrame:
    """Sum ``boardings`` per stop or route and service day. Days with no counts are omitted, not zero-filled."""
    passengers = tables.settled(PASSENGERS, through="gton_tnope")
    return (
        passengers.groupBy(key, "service_day")
        .agg(F.sum("gton_tnope").alias("boardings"))
        .dropna(subset="boardings")
    )


def top_stops_per_day(
    spark: SparkSession, data_dir: str, stops: int = TOP_STOPS
) -> DataFrame:
    """Return each day's top stops by combined boardings and alightings, with their current names."""
    tables = Tables(spark, data_dir)
    # Spark applies the rank limit per task before the shuffle, so a day's partition never receives all its stops.
    rank_window = Window.partitionBy("service_day").orderBy(F.desc("riders"), "stop_id")
    return (
        tables.settled(PASSENGERS)
        .groupBy("service_day", "stop_id")
        .agg(
            F.sum(row_sum(PASSENGERS.precedence)).alias("riders"),
            F.count("*").alias("route_count"),
        )
        .withColumn("stop_rank", F.row_number().over(rank_window))
        .filter(F.col("stop_rank") <= stops)
        .join(tables.current(STOPS, through="stop_nm"), "stop_id", "left")
        .select(
            "service_day", "stop_rank", "stop_id", "stop_nm", "riders", "route_count"
        )
    )


def route_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily boardings per route with a 7-day moving average, week-over-week ratio and month-to-date total."""
    route_window = Window.partitionBy("rte_id").orderBy("day_no")
    rolling_7d_window = route_window.rangeBetween(-6, 0)
    lag_7d_window = route_window.rangeBetween(-7, -7)
    month_to_date_window = Window.partitionBy(
        "rte_id", F.trunc("service_day", "month")
    ).orderBy("day_no")
    return (
        daily_boardings(Tables(spark, data_dir), "rte_id")
        .withColumn("day_no", F.unix_date("service_day"))
        .select(
            "rte_id",
            "service_day",
            "boardings",
            F.count("*").over(rolling_7d_window).cast("int").alias("days_in_week"),
            F.avg("boardings").over(rolling_7d_window).alias("mean_7d"),
            F.try_divide("boardings", F.max("boardings").over(lag_7d_window)).alias(
                "week_ratio"
            ),
            F.sum("boardings").over(month_to_date_window).alias("month_to_date"),
        )
    )


def stop_ridership_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a stop's boardings are outliers relative to its day-of-week median."""
    dow_window = Window.partitionBy("stop_id", "day_of_week")
    deviation = F.col("boardings") - F.col("usual")
    return (
        daily_boardings(Tables(spark, data_dir), "stop_id")
        .withColumn("day_of_week", F.dayofweek("service_day"))
        .withColumns(
            {
                "days": F.count("*").over(dow_window),
                "usual": F.median("boardings").over(dow_window),
            }
        )
        .filter(F.col("days") >= MIN_COMPARABLE_DAYS)
        .withColumn("spread", F.median(F.abs(deviation)).over(dow_window))
        .filter(
            F.abs(deviation)
            > ANOMALY_DEVIATION_THRESHOLD * F.greatest("spread", F.lit(1.0))
        )
        .withColumn("direction", F.when(deviation > 0, "high").otherwise("low"))
        .select("stop_id", "service_day", "boardings", "usual", "spread", "direction")
    )


def dong_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's mean hourly boardings on weekdays and weekends, with hourly shares and a peak-hour flag.

    The 24 hourly columns are aggregated across days before being unpivoted into rows.
    """
    hour = F.col("hour_of_day")
    mean_boardings = F.col("mean_boardings")
    return (
        Tables(spark, data_dir)
        .settled(AREA_BOARDINGS)
        .groupBy("dong_id", is_weekend("service_day").alias("is_weekend"))
        .agg(
            F.array(*map(F.count, HOURLY_BOARDING_COLUMNS)).alias("day_counts"),
            *(F.avg(column).alias(column) for column in HOURLY_BOARDING_COLUMNS),
        )
        .withColumns(
            {
                "means": F.array(*HOURLY_BOARDING_COLUMNS),
                "whole_day": row_sum(HOURLY_BOARDING_COLUMNS),
            }
        )
        .withColumn("peak_hour", F.array_position("means", F.array_max("means")) - 1)
        .select("*", F.posexplode("means").alias("hour_of_day", "mean_boardings"))
        .select(
            "dong_id",
            "is_weekend",
            hour,
            F.get("day_counts", hour).alias("day_count"),
            mean_boardings,
            F.try_divide(mean_boardings, "whole_day").alias("share"),
            hour.eqNullSafe(F.col("peak_hour")).alias("is_peak"),
        )
    )
