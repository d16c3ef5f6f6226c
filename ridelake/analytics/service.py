"""Bus service supply and demand metrics, computed from deduplicated feed records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.analytics.ridership import daily_boardings
from ridelake.feeds import (
    AREA_BOARDINGS,
    HOURLY_BOARDING_COLUMNS,
    HOURLY_CALL_COLUMNS,
    PASSENGERS,
    ROUTES,
    TRIPS,
)
from ridelake.functions.arithmetic import (
    column_sums,
    safe_divide,
    clamp_non_negative,
    non_negative_sums,
    row_sum,
)
from ridelake.functions.calendar import is_in_dates, is_weekend
from ridelake.geo.stops import get_stop_areas
from ridelake.operators.joins import materialize_lookup
from ridelake.operators.settle import filter_valid_keys, deduplicate_and_join_feeds
from ridelake.run_dates import collect_distinct_dates
from ridelake.runtime import checkpoint
from ridelake.sources.tables import Tables

UNKNOWN_HOUR = -1

_STOP_DAY_KEY = [*TRIPS.key, "service_day"]


def stop_hourly_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bus frequency, headway and route count per stop and hour, separately for weekdays and weekends."""
    tables = Tables(spark, data_dir)
    group_keys = ["stop_id", "is_weekend"]
    weekend_flag = is_weekend("service_day").alias("is_weekend")
    hourly_calls = (
        tables.settled(TRIPS, by_ids=True)
        .groupBy("stop_id", weekend_flag, "rte_id")
        .agg(*non_negative_sums(HOURLY_CALL_COLUMNS))
        .groupBy(*group_keys)
        .agg(
            _build_hourly_array(
                "struct(sum({0}) AS calls, count_if({0} > 0) AS routes)",
                HOURLY_CALL_COLUMNS,
            ).alias("hours")
        )
    )
    valid_trips = filter_valid_keys(tables.published_on_all_cores(TRIPS), TRIPS)
    day_counts = valid_trips.groupBy("stop_id", weekend_flag).agg(
        F.count_distinct("service_day").alias("day_count")
    )
    buses_per_hour = F.col("hour.calls") / F.col("day_count")
    return (
        hourly_calls.join(day_counts, group_keys)
        .select(
            *group_keys, "day_count", F.posexplode("hours").alias("hour_of_day", "hour")
        )
        .filter(F.col("hour.routes") > 0)
        .select(
            *group_keys,
            "hour_of_day",
            "day_count",
            F.col("hour.routes").alias("route_count"),
            buses_per_hour.alias("buses_per_hour"),
            (60 / buses_per_hour).alias("headway_min"),
        )
    )


def stop_hourly_boardings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly boardings per stop by allocating each daily count in proportion to hourly bus calls.

    Boardings with no recorded calls are assigned to hour -1, so the hourly values always sum to the stop's total.
    """
    tables = Tables(spark, data_dir)
    boardings = F.col("gton_tnope")
    calls = F.col("calls")
    unallocated_boardings = F.array(F.sum(F.when(calls == 0, boardings)))
    passengers = tables.unsettled(PASSENGERS, through="gton_tnope")
    trips = tables.unsettled(TRIPS)
    return (
        deduplicate_and_join_feeds(
            _STOP_DAY_KEY, ["stop_id"], passengers=passengers, trips=trips
        )
        .select("stop_id", "passengers.gton_tnope", "trips.*")
        .filter(boardings > 0)
        .withColumns(
            {hour_col: clamp_non_negative(hour_col) for hour_col in HOURLY_CALL_COLUMNS}
        )
        .withColumn("calls", row_sum(HOURLY_CALL_COLUMNS))
        .withColumn("per_call", safe_divide(boardings, calls))
        .groupBy("stop_id")
        .agg(
            F.concat(
                unallocated_boardings,
                _build_hourly_array("sum(per_call * {0})", HOURLY_CALL_COLUMNS),
            ).alias("hours"),
            F.sum(boardings).alias("total"),
        )
        .select(
            "stop_id", "total", F.posexplode("hours").alias("position", "boardings")
        )
        .filter(F.col("boardings") > 0)
        .select(
            "stop_id",
            (F.col("position") + UNKNOWN_HOUR).alias("hour_of_day"),
            "boardings",
            (F.col("boardings") / F.col("total")).alias("share"),
        )
    )


def dong_supply_and_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each area's hourly boardings with the bus calls at its stops, for days present in both feeds."""
    tables = Tables(spark, data_dir)
    area_day_key = ["dong_id", "service_day"]
    stop_areas = materialize_lookup(get_stop_areas(tables), "shuffle_hash")
    # The left join keeps stops outside every area, with a null area, because their calls still mark a day as reported.
    trips = tables.unsettled(TRIPS).transform(
        lambda df: df.join(stop_areas, "stop_id", "left")
    )
    supply = checkpoint(
        deduplicate_and_join_feeds(
            [*_STOP_DAY_KEY, "dong_id"], area_day_key, trips=trips
        )
        .select(*area_day_key, "trips.*")
        .groupBy(*area_day_key)
        .agg(*column_sums(HOURLY_CALL_COLUMNS))
    )
    totals_template = "struct(coalesce(sum({0}), 0D) AS boardings, coalesce(sum({1}), 0D) AS bus_calls)"
    boardings = F.col("boardings")
    calls = F.col("bus_calls")
    return (
        tables.settled(AREA_BOARDINGS)
        .filter(
            is_in_dates("service_day", collect_distinct_dates(supply, "service_day"))
        )
        .join(supply, area_day_key, "left")
        .groupBy("dong_id")
        .agg(
            _build_hourly_array(
                totals_template, HOURLY_BOARDING_COLUMNS, HOURLY_CALL_COLUMNS
            ).alias("hours")
        )
        .select("dong_id", F.posexplode("hours").alias("hour_of_day", "hour"))
        .select("dong_id", "hour_of_day", "hour.*")
        .withColumns(
            {
                "boardings_per_call": safe_divide(boardings, calls),
                "unserved": (boardings > 0) & (calls <= 0),
            }
        )
    )


def route_service_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a route was reported but ran no buses. Unreported days do not end an outage."""
    # Gaps and islands: idle days belong to the same outage if and only if they share the same next operating day.
    route_window_desc = Window.partitionBy("rte_id").orderBy(F.desc("service_day"))
    return (
        Tables(spark, data_dir)
        .settled(TRIPS, through="bus_opr")
        .groupBy("rte_id", "service_day")
        .agg((F.max("bus_opr") > 0).alias("working"))
        .withColumn(
            "resumed_on",
            F.min(F.when(F.col("working"), F.col("service_day"))).over(
                route_window_desc
            ),
        )
        .filter(~F.col("working"))
        .groupBy("rte_id", "resumed_on")
        .agg(
            F.min("service_day").alias("first_day"),
            F.max("service_day").alias("last_day"),
            F.count("*").alias("idle_days"),
        )
        .select("rte_id", "first_day", "last_day", "idle_days", "resumed_on")
    )


def route_boardings_per_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute boardings per trip and per bus kilometre for each current route, using days that have both counts."""
    tables = Tables(spark, data_dir)
    routes = tables.current(ROUTES, through="rte_nm")
    route_day_key = ["rte_id", "service_day"]
    boardings = (
        daily_boardings(tables, "rte_id")
        .join(
            map_to_master_route_ids(tables.published_with_names(PASSENGERS), routes),
            "rte_id",
            "left",
        )
        .groupBy(F.coalesce("master_id", "rte_id").alias("rte_id"), "service_day")
        .agg(F.sum("boardings").alias("boardings"))
    )
    trips = (
        tables.settled(TRIPS, through="bus_opr")
        .groupBy(*route_day_key)
        .agg(F.max("bus_opr").alias("trips"))
    )
    totals = (
        boardings.join(trips.filter(F.col("trips") > 0), route_day_key)
        .groupBy("rte_id")
        .agg(
            F.count("*").alias("day_count"),
            F.sum("boardings").alias("boardings"),
            F.sum("trips").alias("trips"),
        )
        .withColumn("boardings_per_trip", F.col("boardings") / F.col("trips"))
    )
    boardings_per_bus_km = safe_divide(
        F.col("boardings_per_trip"), F.col("dist")
    ).alias("boardings_per_bus_km")
    return (
        routes.join(totals, "rte_id", "left")
        .fillna(0, "day_count")
        .select(*totals.columns, boardings_per_bus_km)
    )


def map_to_master_route_ids(passengers: DataFrame, routes: DataFrame) -> DataFrame:
    """Map each passenger ``rte_id`` missing from the route master to a ``master_id`` by route name.

    Every name the route has had is considered, and the smallest matching ID is used.
    """
    master_ids_by_name = routes.groupBy("rte_nm").agg(
        F.min("rte_id").alias("master_id")
    )
    return (
        passengers.select("rte_id", "rte_nm")
        .distinct()
        .join(master_ids_by_name, "rte_nm")
        .groupBy("rte_id")
        .agg(F.min("master_id").alias("master_id"))
        .join(routes, "rte_id", "left_anti")
    )


def _build_hourly_array(template: str, *hours: Sequence[str]) -> Column:
    """Build an array with one SQL expression per hour by formatting ``template`` with that hour's column names."""
    return F.expr(
        f"array({', '.join(template.format(*columns) for columns in zip(*hours))})"
    )
