"""Streaming join of passenger and trip reports.

Reports that may still find a match are stored in Parquet, partitioned by service day. A native stream-stream join would
use the state store instead, which costs several lookups per row and sends all duplicates of a report to one task.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelake.feeds import PASSENGERS, TRIPS, Feed
from ridelake.functions.arithmetic import safe_divide
from ridelake.lake import Lake
from ridelake.operators.joins import tiled_join
from ridelake.operators.projection import to_typed, union_all
from ridelake.operators.settle import filter_valid_keys
from ridelake.runtime import run_with_metrics, run_concurrently
from ridelake.sinks.table import Table
from ridelake.sources.landing import LandedFeed
from ridelake.sources.tables import Tables
from ridelake.streaming.periods import OpenPeriodState, add_days_clamped
from ridelake.streaming.runner import (
    SMALL_BATCH_ROWS,
    AVAILABLE_NOW,
    Pace,
    Materializer,
    replay,
    with_scratch_storage,
)

PAIRING_DAYS = 7
PAIRED_FEEDS = (PASSENGERS, TRIPS)

PAIR_SCHEMA = (
    "service_day date, rte_id int, stop_id int, passenger_dt date, trip_dt date, "
    "gton_tnope float, bus_opr float, boardings_per_call double"
)

_KEY = ["service_day", "rte_id", "stop_id"]
_REPORT_COLUMNS = [*_KEY, "feed", "dt", "amount"]


def report_pairs_table(lake: Lake) -> Table:
    return lake.mart("boardings_per_call", partition_by=("batch_id",))


def late_reports(lake: Lake) -> Table:
    return lake.log("late_reports", partition_by=("batch_id",))


def start_pairing(
    spark: SparkSession, lake: Lake, pace: Pace = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Join deduplicated passenger and trip reports on service day, route and stop, with run dates at most a week apart.

    Run dates must land in order within each feed, but their files may arrive in any order and one feed may run ahead
    of the other. Reports more than a week behind the watermark of both feeds go to the ``late_reports`` log. Each pair
    is written by the batch that contains its second report, to that batch's own partition, so retries are idempotent.
    A batch reads state only for the service days it affects.
    """
    is_on_time = F.col("in_time")

    def read_report_stream(feed: Feed) -> DataFrame:
        df = filter_valid_keys(
            to_typed(
                LandedFeed(spark, lake, feed).stream(pace.max_files), feed, "file"
            ),
            feed,
        )
        return df.select(*_KEY, F.lit(feed.name), "dt", feed.measure, "file").toDF(
            *_REPORT_COLUMNS, "file"
        )

    def process_batch(
        batch_df: DataFrame, batch_id: int, materialize: Materializer
    ) -> None:
        state = OpenPeriodState(
            batch_df.sparkSession,
            lake,
            "pairing",
            "service_day",
            PAIRED_FEEDS,
            batch_id,
        )
        file_metrics = {
            feed.name: F.collect_set(F.when(F.col("feed") == feed.name, F.col("file")))
            for feed in PAIRED_FEEDS
        }
        flagged_df = batch_df.withColumn(
            "in_time", state.is_open(F.date_add("dt", PAIRING_DAYS))
        )
        df, metrics = run_with_metrics(
            materialize,
            flagged_df,
            rows=F.count("*"),
            late=F.count_if(~is_on_time),
            **file_metrics,
        )
        on_time_df = df.filter(is_on_time).select(*_REPORT_COLUMNS)
        latest_run_dates = dict(
            on_time_df.groupBy("service_day").agg(F.max("dt")).collect()
        )
        reports_df = materialize(
            state.earlier(on_time_df, latest_run_dates)
            .withColumn("is_new", F.lit(False))
            .unionByName(on_time_df.withColumn("is_new", F.lit(True)))
            .groupBy(*_REPORT_COLUMNS)
            .agg(F.bool_and("is_new").alias("is_new"))
        )
        batch_id_col = F.lit(batch_id).alias("batch_id")
        if metrics["late"]:
            late_reports(lake).replace_partitions(
                df.filter(~is_on_time).select(*_REPORT_COLUMNS, batch_id_col)
            )
        expiry_dates = {
            day: add_days_clamped(run_date, PAIRING_DAYS)
            for day, run_date in latest_run_dates.items()
        }
        files_by_feed = {feed: metrics[feed.name] for feed in PAIRED_FEEDS}
        is_small_batch = metrics["rows"] <= SMALL_BATCH_ROWS
        pairs_table = replace(report_pairs_table(lake), regroup=is_small_batch)
        run_concurrently(
            batch_df.sparkSession,
            lambda: pairs_table.replace_partitions(
                _find_new_pairs(reports_df).select("*", batch_id_col)
            ),
            lambda: state.add(
                reports_df.filter("is_new").drop("is_new"),
                expiry_dates,
                files_by_feed,
                regroup=is_small_batch,
            ),
        )

    writer = union_all(map(read_report_stream, PAIRED_FEEDS)).writeStream.foreachBatch(
        with_scratch_storage(process_batch)
    )
    return [pace.start(writer, lake.stream_folder("pairing"))]


def stream_passenger_trip_join(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Replay both stop feeds through the pairing stream and return the pairs with their boardings per bus call."""
    lake = lake or Lake.scratch(spark)
    replay(
        spark,
        Tables(spark, data_dir),
        PAIRED_FEEDS,
        lake,
        lambda: start_pairing(spark, lake),
    )
    return report_pairs_table(lake).read(spark, PAIR_SCHEMA)


def _find_new_pairs(reports_df: DataFrame) -> DataFrame:
    """Return the pairs in which at least one report is flagged ``is_new``."""

    def select_join_side(feed: Feed, name: str) -> DataFrame:
        feed_df = reports_df.filter(F.col("feed") == feed.name).drop("feed")
        return feed_df.toDF(*_KEY, f"{name}_dt", feed.measure, f"new_{name}")

    return (
        tiled_join(
            select_join_side(PASSENGERS, "passenger"),
            select_join_side(TRIPS, "trip"),
            _KEY,
        )
        .filter("new_passenger OR new_trip")
        .filter(F.abs(F.datediff("passenger_dt", "trip_dt")) <= PAIRING_DAYS)
        .select(
            *_KEY,
            "passenger_dt",
            "trip_dt",
            "gton_tnope",
            "bus_opr",
            safe_divide(F.col("gton_tnope"), F.col("bus_opr")).alias(
                "boardings_per_call"
            ),
        )
    )
