"""The feature table for training models of daily boardings per stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ridelake.feeds import FEED_LAG_DAYS, PASSENGERS, STOPS, TRIPS
from ridelake.functions.calendar import is_weekend
from ridelake.lake import Lake
from ridelake.sources.tables import Tables


def ridership_feature_table(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish and return each stop's daily boardings with point-in-time correct features.

    The feeds arrive five days late, so no feature uses counts from the service day or the four days before it.
    """
    tables = Tables(spark, data_dir)

    def lookback_window(max_lag: int, min_lag: int) -> WindowSpec:
        return (
            Window.partitionBy("stop_id")
            .orderBy("day_no")
            .rangeBetween(-max_lag, -min_lag)
        )

    # Union the feeds so they share one aggregation and one window, avoiding a join on offset dates.
    daily_totals = (
        tables.settled(PASSENGERS, through="gton_tnope")
        .unionByName(tables.settled(TRIPS, through="bus_opr"), allowMissingColumns=True)
        .groupBy("stop_id", "service_day")
        .agg(
            F.sum("gton_tnope").alias("boardings"), F.sum("bus_opr").alias("bus_calls")
        )
        .withColumn("day_no", F.unix_date("service_day"))
    )
    features = daily_totals.select(
        "stop_id",
        "service_day",
        "boardings",
        F.dayofweek("service_day").alias("day_of_week"),
        is_weekend("service_day").alias("is_weekend"),
        F.max("boardings").over(lookback_window(7, 7)).alias("lag_7"),
        F.max("boardings").over(lookback_window(14, 14)).alias("lag_14"),
        F.avg("boardings")
        .over(lookback_window(FEED_LAG_DAYS + 27, FEED_LAG_DAYS))
        .alias("mean_28"),
        F.max("bus_calls").over(lookback_window(7, 7)).alias("bus_calls_lag_7"),
    ).dropna(subset="boardings")
    table = (lake or Lake.scratch(spark)).mart("ridership_features")
    return table.overwrite(
        tables.with_master(features, STOPS, "service_day", ["stop_type"])
    )
