"""Final stage: build the star schema's dimension, bridge and fact tables from the typed tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.feeds import (
    AREA_BOARDINGS,
    DAILY_FEEDS,
    MONTHLY_FEEDS,
    PASSENGERS,
    ROUTE_STOPS,
    ROUTES,
    STOPS,
    TRIPS,
    Feed,
)
from ridelake.functions.calendar import is_in_dates
from ridelake.lake import (
    BRIDGE,
    DIM_DATE,
    DIM_ROUTE,
    DIM_STOP,
    UNIQUE_DATES,
    Lake,
    Warehouse,
    fact_name,
)
from ridelake.operators import star
from ridelake.operators.projection import union_all
from ridelake.plans.report import LoadReport
from ridelake.plans.typed import write_typed, load_typed_from_archive
from ridelake.run_dates import ALL_DATES, RunDates
from ridelake.runtime import map_concurrently, with_concurrent_writers
from ridelake.sources.tables import Tables

DIMENSION_INPUTS = (*MONTHLY_FEEDS, PASSENGERS)

TypedFeeds = Mapping[Feed, DataFrame]
StarTables = dict[str, DataFrame]


def build_dimension_tables(
    typed_feeds: TypedFeeds, load_date: date | None = None
) -> StarTables:
    """Build the monthly warehouse tables, keyed by name, from the master and passenger rows of the same deliveries."""
    return {
        DIM_ROUTE: star.build_route_dimension(
            typed_feeds[ROUTES], typed_feeds[PASSENGERS], load_date
        ),
        DIM_STOP: star.with_updated_at(typed_feeds[STOPS], load_date),
        BRIDGE: star.with_updated_at(typed_feeds[ROUTE_STOPS], load_date),
    }


def build_fact_tables(
    typed_feeds: TypedFeeds, load_date: date | None = None
) -> StarTables:
    """Build the fact tables and date dimension, keyed by name, from the three daily feeds."""
    facts = {
        fact_name(feed): star.build_fact_rows(typed_feeds[feed], feed, load_date)
        for feed in DAILY_FEEDS
    }
    return {
        **facts,
        DIM_DATE: star.build_date_dimension(typed_feeds[AREA_BOARDINGS], load_date),
    }


def publish(
    spark: SparkSession,
    warehouse: Warehouse,
    tables: StarTables,
    from_archive: bool = False,
    dates: Collection[date] = (),
) -> None:
    """Load warehouse tables concurrently. Partitions for ``dates`` are overwritten even if they have no new rows.

    The fact tables and stop dimension map one-to-one to their typed partitions and are written without a shuffle.
    When ``from_archive`` is set, rows may arrive in any order, so they are grouped by run date first.
    """

    def load_table(table_name: str) -> None:
        sort_by = star.BRIDGE_ORDER if table_name == BRIDGE else ()
        warehouse.load(
            table_name,
            tables[table_name],
            sort_by,
            from_archive or table_name in (DIM_ROUTE, DIM_DATE),
            dates,
        )
        if table_name == DIM_DATE and warehouse.has_folders:
            warehouse.rebuild(
                UNIQUE_DATES,
                star.deduplicate_dates(
                    warehouse.table(table_name).read(spark, tables[table_name].schema)
                ),
            )

    map_concurrently(spark, load_table, tables)


def load_dimensions(
    spark: SparkSession,
    lake: Lake,
    dates: RunDates = ALL_DATES,
    load_date: date | None = None,
    passenger_date: date | None = None,
) -> LoadReport:
    """Load the route and stop dimensions and the bridge for each run date with all master feeds and passenger rows.

    Earlier snapshots are retained. Set ``passenger_date`` to take route names from another day's passenger rows
    when the snapshot date has none. The returned report lists the missing inputs for each snapshot.
    """
    available_dates = {
        feed: set(lake.typed(feed).dates(spark)) for feed in DIMENSION_INPUTS
    }
    expected_dates = set(
        dates.expected(day for feed in MONTHLY_FEEDS for day in available_dates[feed])
    )
    if passenger_date:
        available_dates[PASSENGERS] = (
            expected_dates if passenger_date in available_dates[PASSENGERS] else set()
        )
    ready_dates = expected_dates.intersection(*available_dates.values())
    if ready_dates:
        partition_dates = dict.fromkeys(MONTHLY_FEEDS, ready_dates) | {
            PASSENGERS: {passenger_date} if passenger_date else ready_dates
        }
        typed_feeds = _read_typed_partitions(spark, lake, partition_dates)
        if passenger_date:
            typed_feeds[PASSENGERS] = typed_feeds[PASSENGERS].withColumn(
                "dt", F.explode(F.lit(sorted(ready_dates)))
            )
        publish(spark, lake.warehouse, build_dimension_tables(typed_feeds, load_date))
    return LoadReport.combined(
        LoadReport.of(feed.name, ready_dates, expected_dates - available_dates[feed])
        for feed in DIMENSION_INPUTS
    )


def load_facts(
    spark: SparkSession,
    lake: Lake,
    dates: RunDates = ALL_DATES,
    load_date: date | None = None,
) -> LoadReport:
    """Load the date dimension and the three fact tables from the typed partitions for the given run dates."""
    available_dates = {
        feed: {day for day in lake.typed(feed).dates(spark) if day in dates}
        for feed in DAILY_FEEDS
    }
    expected_dates = set(dates.expected(set().union(*available_dates.values())))
    typed_feeds = {
        feed: with_concurrent_writers(df)
        for feed, df in _read_typed_partitions(spark, lake, available_dates).items()
    }
    publish(spark, lake.warehouse, build_fact_tables(typed_feeds, load_date))
    return LoadReport.combined(
        LoadReport.of(feed.name, feed_dates, expected_dates - feed_dates)
        for feed, feed_dates in available_dates.items()
    )


def dimension_load(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    dates: RunDates = ALL_DATES,
    load_date: date | None = None,
) -> DataFrame:
    """Rebuild the monthly warehouse tables from an archive and summarize the stored rows per snapshot."""
    lake, tables = lake or Lake.scratch(spark), Tables(spark, data_dir)
    is_snapshot_date = is_in_dates("dt", dates.expected(tables.delivered(ROUTES)))

    def write_typed_feed(feed: Feed) -> None:
        raw_df = dates.select(tables.raw(feed))
        write_typed(
            raw_df.filter(is_snapshot_date) if feed is PASSENGERS else raw_df,
            feed,
            lake,
        )

    map_concurrently(spark, write_typed_feed, DIMENSION_INPUTS)
    load_dimensions(spark, lake, dates, load_date)
    id_schemas = {
        DIM_ROUTE: "rte_id_2 int",
        DIM_STOP: "stop_id int",
        BRIDGE: "stop_id int",
    }
    return _summarize(
        spark,
        lake,
        dates,
        id_schemas,
        ["id"],
        [F.count_distinct("id").alias("id_count")],
    )


def fact_load(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    dates: RunDates = ALL_DATES,
    load_date: date | None = None,
) -> DataFrame:
    """Rebuild the daily warehouse tables from an archive and summarize the stored rows per run date."""
    lake = lake or Lake.scratch(spark)
    load_typed_from_archive(spark, data_dir, lake, DAILY_FEEDS, dates)
    load_facts(spark, lake, dates, load_date)
    schemas = {
        fact_name(feed): f"base_ymd string, {feed.measure} float"
        for feed in DAILY_FEEDS
    }
    schemas[DIM_DATE] = "base_ymd string, no_measure float"
    aggregations = [
        F.count_distinct("base_ymd").alias("day_count"),
        F.sum("measure").alias("measure_sum"),
    ]
    return _summarize(
        spark, lake, dates, schemas, ["base_ymd", "measure"], aggregations
    )


def dim_bus_route(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    load_date: date | None = None,
) -> DataFrame:
    """Publish and return the route dimension, with terminals, for each snapshot that has passenger rows."""

    def build_table(tables: Tables) -> DataFrame:
        snapshot_dates, passenger_dates = map_concurrently(
            spark, tables.delivered, (ROUTES, PASSENGERS)
        )
        is_common_date = is_in_dates("dt", set(snapshot_dates) & set(passenger_dates))
        routes, passengers = (
            tables.typed(feed).filter(is_common_date) for feed in (ROUTES, PASSENGERS)
        )
        return star.build_route_dimension(routes, passengers, load_date)

    return _rebuild(spark, data_dir, lake, DIM_ROUTE, build_table)


def dim_bus_stop(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    load_date: date | None = None,
) -> DataFrame:
    """Publish and return every snapshot of the stop dimension."""
    return _rebuild(
        spark,
        data_dir,
        lake,
        DIM_STOP,
        lambda tables: star.with_updated_at(tables.typed(STOPS), load_date),
    )


def bridge_bus_route_seq(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    load_date: date | None = None,
) -> DataFrame:
    """Publish and return the route-stop bridge table, with each snapshot stored in route and stop order."""
    return _rebuild(
        spark,
        data_dir,
        lake,
        BRIDGE,
        lambda tables: star.with_updated_at(tables.typed(ROUTE_STOPS), load_date),
    )


def fact_bus_stop_passenger(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    load_date: date | None = None,
) -> DataFrame:
    """Publish and return the fact table of boardings and alightings per day, route and stop."""
    return _rebuild_fact(spark, data_dir, lake, PASSENGERS, load_date)


def fact_bus_stop_trip_count(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    load_date: date | None = None,
) -> DataFrame:
    """Publish and return the fact table of hourly bus calls per day, route and stop."""
    return _rebuild_fact(spark, data_dir, lake, TRIPS, load_date)


def fact_bus_dong_passenger(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    load_date: date | None = None,
) -> DataFrame:
    """Publish and return the fact table of hourly boardings per day and area."""
    return _rebuild_fact(spark, data_dir, lake, AREA_BOARDINGS, load_date)


def dim_date(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    load_date: date | None = None,
) -> DataFrame:
    """Publish and return the date dimension across all run dates, with one row per distinct service day string.

    It is stored as ``dim_date_unique``, alongside the table written by daily loads, which repeats a day for each
    delivery.
    """
    date_dimension = star.build_date_dimension(
        Tables(spark, data_dir).published(AREA_BOARDINGS).select("base_ymd"), load_date
    )
    return (lake or Lake.scratch(spark)).warehouse.rebuild(UNIQUE_DATES, date_dimension)


def latest_stops(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return one row per stop from the latest stop dimension snapshot, without reading older partitions."""
    table = warehouse.table(DIM_STOP)
    latest_snapshot = table.read(spark, STOPS.table_schema, table.dates(spark)[-1:])
    return (
        latest_snapshot.filter(F.col("stop_id").isNotNull())
        .groupBy("stop_id", F.col("dt").alias("snapshot_dt"))
        .agg(
            F.max(F.struct(*STOPS.precedence)).alias("stop"),
            F.count("*").alias("listings"),
        )
        .select("stop_id", "stop.*", "snapshot_dt", "listings")
        .select(
            "stop_id",
            "stop_nm",
            "stop_type",
            "stop_no",
            "arr_info",
            "lat",
            "lot",
            "snapshot_dt",
            "listings",
        )
    )


def dim_stop_latest_snapshot(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish the stop dimension and return its latest snapshot with one row per stop."""
    lake = lake or Lake.scratch(spark)
    dim_bus_stop(spark, data_dir, lake)
    return latest_stops(spark, lake.warehouse)


def _read_typed_partitions(
    spark: SparkSession, lake: Lake, dates: Mapping[Feed, set[date]]
) -> dict[Feed, DataFrame]:
    """Read each feed's typed partitions for the given run dates, including all stored columns."""

    def read_feed(feed: Feed) -> DataFrame:
        return lake.typed(feed).read(
            spark, None if dates[feed] else feed.table_schema, dates[feed]
        )

    return dict(zip(dates, map_concurrently(spark, read_feed, dates)))


def _rebuild(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None,
    table_name: str,
    build_table: Callable[[Tables], DataFrame],
) -> DataFrame:
    warehouse = (lake or Lake.scratch(spark)).warehouse
    rebuilt_df = build_table(Tables(spark, data_dir))
    publish(spark, warehouse, {table_name: rebuilt_df}, from_archive=True)
    return warehouse.table(table_name).read(spark, rebuilt_df.schema)


def _rebuild_fact(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None,
    feed: Feed,
    load_date: date | None,
) -> DataFrame:
    def build_table(tables: Tables) -> DataFrame:
        return star.build_fact_rows(tables.typed(feed), feed, load_date)

    return _rebuild(spark, data_dir, lake, fact_name(feed), build_table)


def _summarize(
    spark: SparkSession,
    lake: Lake,
    dates: RunDates,
    schemas: Mapping[str, str],
    aliases: list[str],
    aggregations: list[Column],
) -> DataFrame:
    """Aggregate per table and run date, after renaming each table's columns in ``schemas`` to shared ``aliases``."""

    def read_table(table_name: str) -> DataFrame:
        stored_df = lake.warehouse.table(table_name).read(
            spark, f"{schemas[table_name]}, updated_at date, dt date", dates
        )
        return stored_df.toDF(*aliases, "updated_at", "dt").withColumn(
            "table_name", F.lit(table_name)
        )

    return (
        union_all(map_concurrently(spark, read_table, schemas))
        .groupBy("table_name", "dt")
        .agg(
            F.count("*").alias("row_count"),
            *aggregations,
            F.max("updated_at").alias("updated_at"),
        )
    )
