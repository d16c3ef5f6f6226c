"""First stage: write complete extracts from the paginated API to the landing zone as raw JSON."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.feeds import DAILY_FEEDS, MONTHLY_FEEDS, PASSENGERS, TRIPS, Feed
from ridelake.functions.arithmetic import null_to_zero
from ridelake.functions.calendar import target_ymd
from ridelake.lake import Lake
from ridelake.operators.projection import to_typed, union_all
from ridelake.run_dates import ALL_DATES, RunDates
from ridelake.runtime import checkpoint, run_with_metrics
from ridelake.sinks.landing import land_records
from ridelake.sources import responses as api
from ridelake.sources.landing import LandedFeed
from ridelake.sources.responses import EXTRACT_KEY, REQUEST_KEY
from ridelake.sources.tables import Tables

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LandingResult:
    """The status of each extract in a run, and the run dates fetched for each feed."""

    extracts: DataFrame
    dates: Mapping[Feed, set[date]]


def land_extracts(
    responses_df: DataFrame,
    lake: Lake,
    feeds: Sequence[Feed],
    dates: RunDates = ALL_DATES,
) -> LandingResult:
    """Write complete extracts to the landing zone, overwriting all data for the fetched feeds and run dates.

    Incomplete extracts are skipped without blocking the others. The status of each extract is also written
    to the lake's ``extracts`` log.
    """
    responses_df = dates.select(responses_df)
    requests_df = checkpoint(
        api.deduplicate_requests(api.parse_response_headers(responses_df, feeds))
    )
    extracts_df, metrics = run_with_metrics(
        checkpoint,
        api.summarize_extracts(requests_df),
        failed=F.count_if(~F.col("complete")),
        fetched=F.collect_set(F.struct("feed", "dt")),
    )
    dates_by_feed = {
        feed: {day for feed_name, day in metrics["fetched"] if feed_name == feed.name}
        for feed in feeds
    }
    pages_df = api.select_accepted_pages(
        responses_df,
        feeds,
        requests_df.join(extracts_df.filter("complete"), EXTRACT_KEY, "left_semi"),
    )
    land_records(api.extract_record_json(pages_df, feeds), lake, dates_by_feed)
    log_table = lake.log("extracts", partition_by=("dt", "feed"))
    log_table.replace_partitions(extracts_df)
    if metrics["failed"]:
        logger.warning(
            "%d extracts are incomplete and were not landed; see %s",
            metrics["failed"],
            log_table.path,
        )
    return LandingResult(extracts_df, dates_by_feed)


def daily_raw_landing(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    dates: RunDates = ALL_DATES,
) -> DataFrame:
    """Land the daily feeds and return each extract with its current record count in the landing zone."""
    lake = lake or Lake.scratch(spark)
    extracts_df = land_extracts(
        Tables(spark, data_dir).responses(), lake, DAILY_FEEDS, dates
    ).extracts
    landed_dfs = {
        feed: LandedFeed(spark, lake, feed).read(dates) for feed in DAILY_FEEDS
    }
    return _with_count(extracts_df, landed_dfs, "landed_rows").select(
        *EXTRACT_KEY,
        target_ymd("dt").alias("target_ymd"),
        F.col("complete").alias("landed"),
        "landed_rows",
    )


def monthly_raw_landing(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    dates: RunDates = ALL_DATES,
) -> DataFrame:
    """Land the master feeds and return each extract with its landed record and field counts."""
    lake = lake or Lake.scratch(spark)
    extracts_df = land_extracts(
        Tables(spark, data_dir).responses(), lake, MONTHLY_FEEDS, dates
    ).extracts
    landed_feeds = [LandedFeed(spark, lake, feed) for feed in MONTHLY_FEEDS]
    extracts_df = _with_count(
        extracts_df,
        {source.feed: source.read(dates) for source in landed_feeds},
        "landed_rows",
    )
    extracts_df = _with_count(
        extracts_df,
        {source.feed: source.field_names(dates) for source in landed_feeds},
        "field_count",
    )
    return extracts_df.select(
        *EXTRACT_KEY, F.col("complete").alias("landed"), "landed_rows", "field_count"
    )


def page_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages expected from each extract's reported total, and whether each has been fetched."""
    requests_df = checkpoint(
        api.deduplicate_requests(
            api.parse_response_headers(Tables(spark, data_dir).responses())
        )
    )
    is_daily = F.col("feed").isin([feed.name for feed in DAILY_FEEDS])
    return (
        api.plan_pages(requests_df)
        .join(requests_df, REQUEST_KEY, "left")
        .select(
            *REQUEST_KEY,
            F.when(is_daily, target_ymd("dt")).alias("target_ymd"),
            F.col("response_id").isNotNull().alias("fetched"),
        )
    )


def passenger_pages_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the passenger feed's accepted pages into raw records, keeping the response ID for lineage."""
    pages_df = api.select_accepted_pages(
        Tables(spark, data_dir).responses(), [PASSENGERS]
    )
    route_cols = ["rte_id", "rte_no", "rte_nm"]
    stop_cols = ["stops_id", "stops_ars_no", "sbwy_stns_nm"]
    return api.flatten_records(pages_df, PASSENGERS).select(
        "response_id",
        "record_no",
        "portal_id",
        "dt",
        "use_ymd",
        *route_cols,
        *stop_cols,
        "gton_tnope",
        "gtoff_tnope",
    )


def trip_pages_day_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target day's typed records, regardless of their position in the trip feed's multi-day response."""
    pages_df = api.prefilter_by_target_day(
        api.select_accepted_pages(Tables(spark, data_dir).responses(), [TRIPS])
    )
    records_df = api.flatten_records(pages_df, TRIPS).filter(
        F.col(TRIPS.source_of("base_ymd")) == target_ymd("dt")
    )
    return to_typed(records_df, TRIPS).select(
        "portal_id", "dt", *TRIPS.typed_schema.names
    )


def _with_count(
    extracts_df: DataFrame, dfs_by_feed: dict[Feed, DataFrame], count_col: str
) -> DataFrame:
    keys_df = union_all(
        df.withColumn("feed", F.lit(feed.name)).select(*EXTRACT_KEY)
        for feed, df in dfs_by_feed.items()
    )
    counts_df = keys_df.groupBy(*EXTRACT_KEY).agg(F.count("*").alias(count_col))
    return extracts_df.join(counts_df, EXTRACT_KEY, "left").withColumn(
        count_col, null_to_zero(count_col)
    )
