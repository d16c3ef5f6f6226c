"""Second stage: load raw records into typed Parquet tables, partitioned by run date."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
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
from ridelake.lake import Lake
from ridelake.operators.projection import to_typed, union_all
from ridelake.operators.settle import is_wide
from ridelake.plans.report import LoadReport
from ridelake.run_dates import ALL_DATES, RunDates
from ridelake.runtime import (
    map_concurrently,
    run_with_metrics,
    with_settings,
    with_concurrent_writers,
)
from ridelake.sinks.landing import land_raw_rows
from ridelake.sources.landing import LandedFeed
from ridelake.sources.tables import Tables

logger = logging.getLogger(__name__)

# Whole-stage codegen fuses the casts of a feed with hourly columns into one method that is slow until JIT-compiled.
_WIDE_FEED_SETTINGS = {"spark.sql.codegen.wholeStage": "false"}


def write_typed(
    raw_df: DataFrame,
    feed: Feed,
    lake: Lake,
    expected_dates: Iterable[date] = (),
    max_files: int | None = None,
    regroup: bool = True,
) -> LoadReport:
    """Cast raw rows and overwrite their run date partitions in the feed's typed table.

    Any of the ``expected_dates`` with no rows is reported as rejected, and its partition is left unchanged.
    Rows from the landing zone don't need ``regroup``; disabling it loads them without a shuffle or sort.
    """
    write_partitions = lake.typed(feed, max_files, regroup).replace_partitions
    raw_df = with_settings(raw_df, _WIDE_FEED_SETTINGS) if is_wide(feed) else raw_df
    typed_df = to_typed(
        raw_df if regroup or max_files else with_concurrent_writers(raw_df), feed
    )
    _, metrics = run_with_metrics(
        write_partitions, typed_df, dates=F.collect_set("dt"), rows=F.count("*")
    )
    logger.info(
        "%s: typed %d rows of %d run dates",
        feed.name,
        metrics["rows"],
        len(metrics["dates"]),
    )
    return LoadReport.of(
        feed.name, metrics["dates"], set(expected_dates) - set(metrics["dates"])
    )


def load_typed(
    spark: SparkSession,
    lake: Lake,
    feeds: Sequence[Feed],
    dates: RunDates = ALL_DATES,
    max_files: int | None = None,
    by_portal: bool = False,
) -> LoadReport:
    """Load landed JSON for the given run dates into the typed tables, rejecting empty deliveries.

    Unknown fields in a master feed are added as columns only to the snapshots that contain them. With ``by_portal``,
    rows keep their ``portal_id`` and unknown fields are dropped, so one portal can't alter a shared snapshot's schema.
    """

    def load_feed(feed: Feed) -> LoadReport:
        landed_feed = LandedFeed(spark, lake, feed)
        expected_dates = dates.expected(landed_feed.dates(dates))
        unknown_fields_by_date = (
            landed_feed.unknown_fields(dates)
            if feed.keeps_unknown_fields and not by_portal
            else {}
        )
        dates_by_fields = defaultdict(set)
        for day in expected_dates:
            dates_by_fields[unknown_fields_by_date.get(day, ())].add(day)
        reports = []
        for fields, days in dates_by_fields.items():
            raw_df = (
                landed_feed.read(days, fields)
                if by_portal
                else landed_feed.read(days, fields).drop("portal_id")
            )
            reports.append(
                write_typed(raw_df, feed, lake, days, max_files, regroup=False)
            )
        return LoadReport.combined(reports)

    return LoadReport.combined(map_concurrently(spark, load_feed, feeds))


def load_typed_from_archive(
    spark: SparkSession,
    data_dir: str,
    lake: Lake,
    feeds: Sequence[Feed],
    dates: RunDates,
) -> None:
    """Load the typed tables for the given run dates directly from a raw archive."""
    tables = Tables(spark, data_dir)
    map_concurrently(
        spark,
        lambda feed: write_typed(dates.select(tables.raw(feed)), feed, lake),
        feeds,
    )


def summarize_typed(
    spark: SparkSession, lake: Lake, feeds: Sequence[Feed], dates: RunDates = ALL_DATES
) -> DataFrame:
    """Summarize row counts, distinct IDs and the main measure per table and run date for load reconciliation."""
    combined_df = union_all(
        lake.typed(feed)
        .read(spark, feed.table_schema, dates)
        .select(
            F.lit(feed.name).alias("table_name"),
            "dt",
            F.col(feed.entity).alias("id"),
            F.col(feed.measure).cast("double").alias("measure"),
        )
        for feed in feeds
    )
    return combined_df.groupBy("table_name", "dt").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("id").alias("id_count"),
        F.sum("measure").alias("measure_sum"),
        F.count_if(F.col("measure").isNull()).alias("measure_nulls"),
    )


def daily_typed_load(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    dates: RunDates = ALL_DATES,
    max_files: int | None = None,
) -> DataFrame:
    """Restore the archived daily feeds to the landing zone, load them and summarize the typed tables."""
    return _restore_and_load(
        spark, data_dir, lake or Lake.scratch(spark), DAILY_FEEDS, dates, max_files
    )


def monthly_typed_load(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    dates: RunDates = ALL_DATES,
    max_files: int | None = None,
) -> DataFrame:
    """Restore the archived master feeds to the landing zone, load them and summarize the typed tables."""
    return _restore_and_load(
        spark, data_dir, lake or Lake.scratch(spark), MONTHLY_FEEDS, dates, max_files
    )


def typed_bus_stop_passenger(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write and return the typed table of passenger counts per day, route and stop."""
    return _typed_table(spark, data_dir, lake, PASSENGERS)


def typed_bus_stop_trip_count(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write and return the typed table of hourly trip counts per day, route and stop."""
    return _typed_table(spark, data_dir, lake, TRIPS)


def typed_bus_dong_passenger(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write and return the typed table of hourly boardings per day and area, with retired codes replaced."""
    return _typed_table(spark, data_dir, lake, AREA_BOARDINGS)


def typed_bus_route_stop(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write and return the typed master table of stops per route."""
    return _typed_table(spark, data_dir, lake, ROUTE_STOPS)


def typed_bus_stop(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write and return the typed stop master table."""
    return _typed_table(spark, data_dir, lake, STOPS)


def typed_bus_route(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write and return the typed route master table."""
    return _typed_table(spark, data_dir, lake, ROUTES)


def _restore_and_load(
    spark: SparkSession,
    data_dir: str,
    lake: Lake,
    feeds: Sequence[Feed],
    dates: RunDates,
    max_files: int | None,
) -> DataFrame:
    tables = Tables(spark, data_dir)
    map_concurrently(
        spark,
        lambda feed: land_raw_rows(dates.select(tables.raw(feed)), feed, lake),
        feeds,
    )
    load_typed(spark, lake, feeds, dates, max_files)
    return summarize_typed(spark, lake, feeds, dates)


def _typed_table(
    spark: SparkSession, data_dir: str, lake: Lake | None, feed: Feed
) -> DataFrame:
    table = (lake or Lake.scratch(spark)).typed(feed)
    typed_df = to_typed(Tables(spark, data_dir).raw(feed), feed)
    table.replace_partitions(typed_df)
    return table.read(spark, typed_df.schema)
