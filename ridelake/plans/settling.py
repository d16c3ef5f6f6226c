"""Materialize deduplicated facts so that reports on a lake don't each have to deduplicate the full history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from ridelake.feeds import Feed
from ridelake.functions.calendar import is_in_dates
from ridelake.lake import Lake
from ridelake.operators.settle import deduplicate_daily, with_service_day
from ridelake.run_dates import collect_distinct_dates
from ridelake.sources.freshness import (
    compute_file_versions,
    save_versions,
    read_saved_versions,
)
from ridelake.sources.tables import Tables


def refresh_deduplicated(spark: SparkSession, lake: Lake, feed: Feed) -> list[date]:
    """Incrementally refresh a daily feed's deduplicated table from its fact table and return the rewritten days.

    A service day is rewritten if a new, changed or deleted run date has or had rows for it. Between a load and the
    next refresh, reports deduplicate the fact table on read, so their results remain correct.
    """
    tables = Tables(spark, lake)
    target_table = lake.settled(feed)
    fact_df = tables.published(feed)
    current_versions = compute_file_versions(fact_df)
    saved_versions = read_saved_versions(spark, target_table)
    changed_dates = {
        day for day, _ in current_versions.items() ^ saved_versions.items()
    }
    if not changed_dates:
        return []
    stored_df = target_table.read(spark, deduplicate_daily(fact_df, feed).schema)
    stale_df = (
        stored_df.filter(is_in_dates("dt", changed_dates))
        if saved_versions
        else stored_df
    )
    current_days_df = with_service_day(
        fact_df.filter(is_in_dates("dt", changed_dates)).select("base_ymd").distinct()
    )
    affected_days = collect_distinct_dates(
        stale_df.select("service_day").union(current_days_df.select("service_day")),
        "service_day",
    )
    target_table.replace_dates(tables.settled(feed, days=affected_days), affected_days)
    save_versions(spark, target_table, current_versions)
    return affected_days
