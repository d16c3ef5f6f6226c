"""Joined and aggregated data marts published for analysts. All are built from deduplicated rows.

Given run ``dates``, daily marts are refreshed incrementally for the service days those runs delivered or corrected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.feeds import AREA_BOARDINGS, BOUNDARIES, PASSENGERS, ROUTES, STOPS, TRIPS
from ridelake.functions.calendar import is_weekend
from ridelake.lake import Lake
from ridelake.run_dates import ALL_DATES, RunDates
from ridelake.runtime import checkpoint, map_concurrently
from ridelake.sinks.staged import refresh_days
from ridelake.sources.tables import Tables

UNKNOWN = "(unknown)"


def ridership_star_mart(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    dates: RunDates = ALL_DATES,
) -> DataFrame:
    """Publish and return passenger facts with calendar fields, bus calls and as-of route and stop attributes."""
    tables = Tables(spark, data_dir)
    map_concurrently(spark, tables.run_dates, (ROUTES, STOPS))
    changed_days = tables.days_changed(dates, PASSENGERS, TRIPS)
    # Both feeds are deduplicated on the same key, so this join needs no extra shuffle.
    bus_calls = tables.settled(TRIPS, through="bus_opr", days=changed_days).drop("dt")
    facts = tables.settled(PASSENGERS, days=changed_days).join(
        bus_calls.hint("merge"), [*PASSENGERS.key, "service_day"], "left"
    )
    facts = tables.with_master(facts, ROUTES, "service_day", ["rte_nm", "rte_type"])
    facts = tables.with_master(facts, STOPS, "service_day", ["stop_nm", "stop_type"])
    mart = facts.select(
        "service_day",
        "rte_id",
        "stop_id",
        F.dayofweek("service_day").alias("day_of_week"),
        is_weekend("service_day").alias("is_weekend"),
        "rte_nm",
        "rte_type",
        "stop_nm",
        "stop_type",
        "gton_tnope",
        "gtoff_tnope",
        "bus_opr",
    )
    table = (lake or Lake.scratch(spark)).mart(
        "ridership_star_mart", partition_by=("service_day",)
    )
    return refresh_days(table, mart, changed_days)


def route_daily_ridership(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    dates: RunDates = ALL_DATES,
) -> DataFrame:
    """Publish and return each route's daily ridership, busiest stop and share of network boardings."""
    tables = Tables(spark, data_dir)
    boardings = F.col("gton_tnope")
    changed_days = tables.days_changed(dates, PASSENGERS)
    route_totals = checkpoint(
        tables.settled(PASSENGERS, days=changed_days)
        .groupBy("service_day", "rte_id")
        .agg(
            F.count("*").alias("stop_count"),
            F.sum(boardings).alias("boardings"),
            F.sum("gtoff_tnope").alias("alightings"),
            F.min(F.when(boardings.isNotNull(), F.struct(-boardings, "stop_id")))[
                "stop_id"
            ].alias("busiest_stop_id"),
        )
    )
    # Safe to broadcast: one row per calendar day, regardless of network size.
    network_totals = F.broadcast(
        route_totals.groupBy("service_day").agg(F.sum("boardings").alias("network"))
    )
    shares = route_totals.join(network_totals, "service_day").withColumn(
        "network_share", F.try_divide("boardings", "network")
    )
    return refresh_days(
        (lake or Lake.scratch(spark)).mart("route_daily_ridership"),
        shares.drop("network"),
        changed_days,
    )


def district_ridership_rollup(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish and return monthly boardings per area, district and province and for the whole network."""
    tables = Tables(spark, data_dir)
    levels = {"all": 0, "province": 1, "district": 2, "dong": 3}
    area_cols = ["sido_nm", "sgg_nm", "dong_id"]
    depth = len(area_cols) - F.bit_count(F.grouping_id())
    rollup = (
        tables.settled(AREA_BOARDINGS, through="bus_psng")
        .groupBy(F.trunc("service_day", "month").alias("service_month"), "dong_id")
        .agg(F.sum("bus_psng").alias("boardings"))
        .join(
            tables.current(BOUNDARIES, through="sgg_nm").select(*area_cols),
            "dong_id",
            "left",
        )
        .fillna(UNKNOWN, ["sido_nm", "sgg_nm"])
        .groupingSets(
            [["service_month", *area_cols[:level]] for level in levels.values()],
            "service_month",
            *area_cols,
        )
        .agg(
            depth.alias("depth"),
            F.count("*").alias("dong_count"),
            F.sum("boardings").alias("boardings"),
        )
        .withColumn("area_level", F.get(F.lit(list(levels)), "depth"))
        .select("service_month", "area_level", *area_cols, "dong_count", "boardings")
    )
    return (
        (lake or Lake.scratch(spark))
        .mart("district_ridership_rollup")
        .overwrite(rollup)
    )


def route_type_weekday_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ridership cube by route type, stop type and day of week; ``rolled_up`` is the grouping ID bitmask.

    Rows are pre-aggregated by day of week before the master tables are joined and the cube expands the row count.
    """
    tables = Tables(spark, data_dir)
    dimensions = ["rte_type", "stop_type", "day_of_week"]
    return (
        tables.settled(PASSENGERS)
        .groupBy("rte_id", "stop_id", F.dayofweek("service_day").alias("day_of_week"))
        .agg(
            F.sum("gton_tnope").alias("boardings"),
            F.sum("gtoff_tnope").alias("alightings"),
        )
        .join(tables.current(ROUTES).select("rte_id", "rte_type"), "rte_id", "left")
        .join(
            tables.current(STOPS, through="stop_type").select("stop_id", "stop_type"),
            "stop_id",
            "left",
        )
        .fillna(UNKNOWN, ["rte_type", "stop_type"])
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.count_distinct("rte_id").alias("route_count"),
            F.count_distinct("stop_id").alias("stop_count"),
            F.sum("boardings").alias("boardings"),
            F.sum("alightings").alias("alightings"),
        )
        .select(
            "rolled_up",
            *dimensions,
            "route_count",
            "stop_count",
            "boardings",
            "alightings",
        )
    )
