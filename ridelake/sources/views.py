"""Temporary views for querying a lake's tables with Spark SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake import files
from ridelake.feeds import API_FEEDS
from ridelake.lake import DIM_DATE, UNIQUE_DATES, Lake
from ridelake.operators.star import deduplicate_dates
from ridelake.run_dates import ALL_DATES, RunDates
from ridelake.runtime import map_concurrently
from ridelake.sinks.table import Table


def register_views(
    spark: SparkSession, lake: Lake, dates: RunDates = ALL_DATES
) -> list[str]:
    """Create a temporary view for each non-empty typed table, warehouse table and mart, and return the view names.

    Tables partitioned by run date are filtered to ``dates``. ``dim_date`` has one row per ``base_ymd``, so joining
    it does not fan out fact rows; its per-delivery rows are available in ``dim_date_by_run``.
    """
    tables = {
        name: lake.mart(name) for name in files.list_dir(spark, lake.marts_folder)
    }
    tables |= {feed.name: lake.typed(feed) for feed in API_FEEDS}
    tables |= {
        name: lake.warehouse.table(name)
        for name in files.list_dir(spark, lake.warehouse.target)
    }
    tables = {
        name: table
        for name, table in tables.items()
        if name.isidentifier() and table.path != lake.marts_folder
    }

    def read_table(table: Table) -> DataFrame | None:
        if partition_dates := files.list_partition_dates(spark, table.path):
            return (
                table.read(spark, dates=dates)
                if any(day in dates for day in partition_dates)
                else None
            )
        return (
            table.read(spark)
            if table.read(spark, "anything string").inputFiles()
            else None
        )

    views = {
        name: df
        for name, df in zip(
            tables, map_concurrently(spark, read_table, tables.values())
        )
        if df is not None
    }
    if DIM_DATE in views:
        views |= {
            f"{DIM_DATE}_by_run": views[DIM_DATE],
            DIM_DATE: deduplicate_dates(views[DIM_DATE]),
        }
    if UNIQUE_DATES in views:
        views[DIM_DATE] = views[UNIQUE_DATES]
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
