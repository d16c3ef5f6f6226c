"""Quarantine daily rows with an invalid date or id so that the rest of the delivery can be processed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.errors import ReconciliationError
from ridelake.feeds import DAILY_FEEDS, Feed
from ridelake.functions.calendar import parse_day
from ridelake.functions.casts import lenient_int
from ridelake.lake import Lake
from ridelake.operators.projection import to_typed, union_all
from ridelake.operators.settle import filter_valid_keys
from ridelake.run_dates import ALL_DATES, RunDates
from ridelake.runtime import map_concurrently
from ridelake.sinks.table import Table
from ridelake.sources.tables import Tables


def rejection_reasons(feed: Feed) -> Column:
    """Concatenate ``column:null`` or ``column:unreadable`` for each invalid required raw value; '' if all are valid."""

    def build_reason(name: str) -> Column:
        raw = F.col(feed.source_of(name))
        parsed = parse_day(raw) if name == "base_ymd" else lenient_int(raw)
        return F.when(raw.isNull(), f"{name}:null").when(
            parsed.isNull(), f"{name}:unreadable"
        )

    return F.concat_ws(",", *map(build_reason, feed.required))


def quarantine(raw_df: DataFrame, feed: Feed, lake: Lake) -> DataFrame:
    """Write valid rows to the typed table, and invalid raw rows with their ``reasons`` to the quarantine log.

    Both outputs are overwritten for every run date in the input. Raises :class:`ReconciliationError` if their row
    counts for those dates don't sum to the input count. Returns the quarantined rows.
    """
    spark = raw_df.sparkSession
    reasons = rejection_reasons(feed)
    total, days = raw_df.agg(F.count("*"), F.collect_set("dt")).first()

    def write_and_read_back(table: Table, df: DataFrame) -> DataFrame:
        table.replace_dates(df, days)
        return table.read(spark, df.schema, days)

    outputs = [
        (
            lake.typed(feed),
            filter_valid_keys(to_typed(raw_df, feed), feed).select(
                *feed.table_schema.names
            ),
        ),
        (
            lake.log(f"quarantine/{feed.name}"),
            raw_df.filter(reasons != "").withColumn("reasons", reasons),
        ),
    ]
    valid_df, quarantined_df = map_concurrently(
        spark, lambda output: write_and_read_back(*output), outputs
    )
    accepted, rejected = map_concurrently(
        spark, lambda df: df.count(), (valid_df, quarantined_df)
    )
    if accepted + rejected != total:
        raise ReconciliationError(
            f"{feed.name}: {total} rows delivered, {accepted} accepted, {rejected} quarantined"
        )
    return quarantined_df


def required_key_quarantine(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    dates: RunDates = ALL_DATES,
) -> DataFrame:
    """Run :func:`quarantine` on the three daily feeds and report the rejected rows with their raw date and ids."""
    lake, tables = lake or Lake.scratch(spark), Tables(spark, data_dir)

    def quarantine_feed(feed: Feed) -> DataFrame:
        route_id = (
            F.col("rte_id") if "rte_id" in feed.key else F.lit(None).cast("string")
        )
        return quarantine(dates.select(tables.raw(feed)), feed, lake).select(
            F.lit(feed.name).alias("table_name"),
            "dt",
            F.col(feed.source_of("base_ymd")).alias("raw_day"),
            route_id.alias("raw_rte_id"),
            F.col(feed.source_of(feed.entity)).alias("raw_place_id"),
            "reasons",
        )

    return union_all(map_concurrently(spark, quarantine_feed, DAILY_FEEDS))
