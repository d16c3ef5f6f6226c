"""End-to-end pipelines: land raw data, cast types, run quality gates and publish.

Each portal's delivery is published in full or not at all, and a failure in one portal never blocks another. Each
stage overwrites its own run date partitions, so an interrupted pipeline can safely be rerun from the start. If a
rerun rejects a delivery, it also removes any rows that an earlier run published for it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType

from ridelake.feeds import (
    AREA_BOARDINGS,
    DAILY_FEEDS,
    MONTHLY_FEEDS,
    PASSENGERS,
    TRIPS,
    Feed,
)
from ridelake.functions.calendar import is_in_dates
from ridelake.lake import BRIDGE, DIM_ROUTE, DIM_STOP, Lake, Warehouse, fact_name
from ridelake.operators.joins import with_join_hint
from ridelake.operators.projection import DELIVERY_COLUMNS, union_all
from ridelake.plans import warehouse
from ridelake.plans.landing import land_extracts
from ridelake.plans.typed import write_typed
from ridelake.plans.warehouse import DIMENSION_INPUTS, StarTables, TypedFeeds
from ridelake.quality.gates import check_rows, aggregate_failure_reasons
from ridelake.run_dates import ALL_DATES, RunDates, collect_distinct_dates
from ridelake.runtime import checkpoint, map_concurrently, run_with_metrics
from ridelake.sources.landing import LandedFeed
from ridelake.sources.responses import filter_by_feeds
from ridelake.sources.tables import Tables

DELIVERY_KEY = list(DELIVERY_COLUMNS)

FACT_COUNTS = {
    "passenger_rows": fact_name(PASSENGERS),
    "trip_rows": fact_name(TRIPS),
    "dong_rows": fact_name(AREA_BOARDINGS),
}
DIMENSION_COUNTS = {
    "route_rows": DIM_ROUTE,
    "stop_rows": DIM_STOP,
    "bridge_rows": BRIDGE,
}


def run_daily(
    responses: DataFrame,
    lake: Lake,
    dates: RunDates = ALL_DATES,
    load_date: date | None = None,
) -> DataFrame:
    """Load the daily feeds from API responses into the date dimension and fact tables.

    Returns each delivery's ``status`` (published, fetch_failed or gate_failed) and any rejection ``reasons``.
    These are also written to the lake's ``daily_runs`` log.
    """
    extracts, typed_feeds = _land_and_type(responses, lake, DAILY_FEEDS, dates)
    deliveries = _summarize_deliveries(extracts, DAILY_FEEDS)
    statuses = _resolve_delivery_status(
        deliveries, check_rows(typed_feeds, deliveries.select(*DELIVERY_KEY))
    )
    return _publish(
        statuses,
        typed_feeds,
        lambda valid_feeds: warehouse.build_fact_tables(valid_feeds, load_date),
        lake,
        "daily_runs",
    )


def run_monthly(
    responses: DataFrame,
    lake: Lake,
    dates: RunDates = ALL_DATES,
    load_date: date | None = None,
) -> DataFrame:
    """Load the dimensions from API responses for the master feeds and the passenger feed of the same run dates.

    Each master feed must have exactly its declared fields. Returns delivery statuses as :func:`run_daily` does and
    writes them to the ``monthly_runs`` log.
    """
    spark = responses.sparkSession
    snapshot_dates = collect_distinct_dates(
        filter_by_feeds(dates.select(responses), MONTHLY_FEEDS)
    )
    dates = RunDates(snapshot_dates[0], snapshot_dates[-1]) if snapshot_dates else dates
    extracts, typed_feeds = _land_and_type(
        responses.filter(is_in_dates("dt", snapshot_dates)),
        lake,
        DIMENSION_INPUTS,
        dates,
    )
    has_master_feed = F.arrays_overlap(
        "sent", F.lit([feed.name for feed in MONTHLY_FEEDS])
    )
    deliveries = _summarize_deliveries(extracts, DIMENSION_INPUTS).filter(
        has_master_feed
    )
    row_checks = check_rows(
        {feed: typed_feeds[feed] for feed in MONTHLY_FEEDS},
        deliveries.select(*DELIVERY_KEY),
    )
    field_checks = [
        _check_fields(LandedFeed(spark, lake, feed), snapshot_dates)
        for feed in MONTHLY_FEEDS
    ]
    statuses = _resolve_delivery_status(
        deliveries, union_all([row_checks, *field_checks])
    )
    return _publish(
        statuses,
        typed_feeds,
        lambda valid_feeds: warehouse.build_dimension_tables(valid_feeds, load_date),
        lake,
        "monthly_runs",
    )


def with_stored_totals(
    statuses: DataFrame,
    target: Warehouse,
    tables_by_metric: Mapping[str, str],
    dates: RunDates = ALL_DATES,
) -> DataFrame:
    """Join each delivery's status with its row counts and total ``boardings`` in the given warehouse tables."""
    spark = statuses.sparkSession
    join_keys = [column for column in DELIVERY_KEY if column in statuses.columns]

    def read_table(metric: str) -> DataFrame:
        stored_df = target.table(tables_by_metric[metric]).read(
            spark, "gton_tnope float, portal_id bigint, dt date", dates
        )
        return stored_df.withColumn("counted_as", F.lit(metric))

    totals = (
        union_all(map_concurrently(spark, read_table, tables_by_metric))
        .groupBy(*join_keys)
        .agg(
            *(
                F.count_if(F.col("counted_as") == metric).alias(metric)
                for metric in tables_by_metric
            ),
            F.sum("gton_tnope").alias("boardings"),
        )
    )
    return (
        statuses.select(*join_keys, "status")
        .join(totals, join_keys, "left")
        .fillna(0, list(tables_by_metric))
    )


def daily_run_end_to_end(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    dates: RunDates = ALL_DATES,
    load_date: date | None = None,
) -> DataFrame:
    """Run the daily pipeline on stored responses and return the status and warehouse totals per portal and day."""
    lake = lake or Lake.scratch(spark)
    statuses = run_daily(Tables(spark, data_dir).responses(), lake, dates, load_date)
    return with_stored_totals(statuses, lake.warehouse, FACT_COUNTS, dates)


def monthly_run_end_to_end(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    dates: RunDates = ALL_DATES,
    load_date: date | None = None,
) -> DataFrame:
    """Run the monthly pipeline on stored responses and return the status and row counts per portal and snapshot."""
    lake = lake or Lake.scratch(spark)
    statuses = run_monthly(Tables(spark, data_dir).responses(), lake, dates, load_date)
    return with_stored_totals(statuses, lake.warehouse, DIMENSION_COUNTS, dates).drop(
        "boardings"
    )


def _land_and_type(
    responses: DataFrame, lake: Lake, feeds: Sequence[Feed], dates: RunDates
) -> tuple[DataFrame, TypedFeeds]:
    """Land the responses and write the typed tables.

    Returns the extracts and typed rows from this run only, excluding stale data from earlier runs.
    """
    spark = responses.sparkSession
    landing = land_extracts(responses, lake, feeds, dates)

    def load_typed_feed(feed: Feed) -> DataFrame:
        landed_dates = landing.dates[feed]
        report = write_typed(
            LandedFeed(spark, lake, feed).read(landed_dates), feed, lake, regroup=False
        )
        lake.typed(feed).empty(spark, landed_dates.difference(report.loaded[feed.name]))
        schema = feed.typed_schema.add("portal_id", LongType()).add("dt", DateType())
        return lake.typed(feed).read(spark, schema, landed_dates)

    return landing.extracts, dict(
        zip(feeds, map_concurrently(spark, load_typed_feed, feeds))
    )


def _summarize_deliveries(
    extracts: DataFrame, required_feeds: Sequence[Feed]
) -> DataFrame:
    """Summarize extracts per portal and run date.

    ``sent`` lists the feeds received, and ``unfetched`` lists the required feeds that are missing or incomplete.
    """
    complete_feeds = F.collect_set(F.when(F.col("complete"), F.col("feed")))
    unfetched_feeds = F.array_except(
        F.lit([feed.name for feed in required_feeds]), complete_feeds
    ).alias("unfetched")
    return checkpoint(
        extracts.groupBy(*DELIVERY_KEY).agg(
            F.collect_set("feed").alias("sent"), unfetched_feeds
        )
    )


def _check_fields(landed_feed: LandedFeed, dates: Sequence[date]) -> DataFrame:
    """Count schema violations per delivery: undeclared fields plus declared fields absent from every record."""
    is_declared = F.col("field_name").isin(landed_feed.feed.json_fields)
    violations = (
        F.count_if(~is_declared)
        + len(landed_feed.feed.json_fields)
        - F.count_if(is_declared)
    )
    labels = {"table_name": F.lit(landed_feed.feed.name), "check_name": F.lit("fields")}
    return (
        landed_feed.field_names(dates)
        .groupBy(*DELIVERY_KEY)
        .agg(violations.alias("violations"))
        .withColumns(labels)
    )


def _resolve_delivery_status(deliveries: DataFrame, checks: DataFrame) -> DataFrame:
    fetch_failed = F.size("unfetched") > 0
    fetch_failure_reasons = F.transform(
        "unfetched",
        lambda feed: F.concat(
            feed,
            F.when(F.array_contains("sent", feed), ":incomplete").otherwise(":missing"),
        ),
    )
    status = (
        F.when(fetch_failed, "fetch_failed")
        .when(F.size("reasons") > 0, "gate_failed")
        .otherwise("published")
    )
    return deliveries.join(
        aggregate_failure_reasons(checks, DELIVERY_KEY), DELIVERY_KEY
    ).select(
        *DELIVERY_KEY,
        status.alias("status"),
        F.when(fetch_failed, fetch_failure_reasons)
        .otherwise(F.col("reasons"))
        .alias("reasons"),
    )


def _publish(
    statuses: DataFrame,
    typed_feeds: TypedFeeds,
    build_tables: Callable[[TypedFeeds], StarTables],
    lake: Lake,
    log_name: str,
) -> DataFrame:
    """Overwrite each evaluated run date in the warehouse with only the deliveries that passed, and log all statuses."""
    is_published = F.col("status") == "published"
    statuses, metrics = run_with_metrics(
        checkpoint, statuses, dates=F.collect_set("dt"), passed=F.count_if(is_published)
    )
    published_keys = with_join_hint(
        statuses.filter(is_published).select(*DELIVERY_KEY), metrics["passed"]
    )
    tables = build_tables(
        {
            feed: df.join(published_keys, DELIVERY_KEY, "left_semi")
            for feed, df in typed_feeds.items()
        }
    )
    warehouse.publish(
        statuses.sparkSession, lake.warehouse, tables, dates=set(metrics["dates"])
    )
    lake.log(log_name).replace_partitions(statuses)
    return statuses
