"""Passenger feed aggregates that are updated incrementally as files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelake.analytics.marts import UNKNOWN
from ridelake.feeds import FEED_LAG_DAYS, PASSENGERS, STOPS
from ridelake.lake import Lake
from ridelake.operators.projection import to_typed
from ridelake.operators.settle import greatest_per_key, filter_valid_keys
from ridelake.runtime import run_with_metrics, run_concurrently
from ridelake.sinks.table import Table
from ridelake.sources.landing import LandedFeed
from ridelake.sources.tables import Tables
from ridelake.streaming.periods import OpenPeriodState, add_days_clamped
from ridelake.streaming.runner import (
    SMALL_BATCH_ROWS,
    AVAILABLE_NOW,
    StateTable,
    Pace,
    Materializer,
    replay,
    with_scratch_storage,
)

# Corrections to a service day are accepted for two weeks after its regular delivery.
CORRECTION_DAYS = FEED_LAG_DAYS + 14

UNLISTED = "(unlisted)"

WEEKLY_SCHEMA = "week_start date, rte_id int, stop_days bigint, boardings double"
STOP_TYPE_SCHEMA = (
    "dt date, stop_type string, row_count bigint, boardings double, alightings double"
)


def weekly_totals(lake: Lake) -> Table:
    return lake.mart("route_weekly_totals", partition_by=("week_start",))


def late_passengers(lake: Lake) -> Table:
    return lake.log("late_passengers", partition_by=("batch_id",))


def stop_type_totals(lake: Lake) -> Table:
    return lake.mart("stop_type_totals")


def start_weekly_totals(
    spark: SparkSession, lake: Lake, pace: Pace = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Maintain weekly boardings per route. Run dates must land in order, but their files may arrive in any order.

    A correction replaces an earlier value, so a week's on-time rows stay in state while the week can still
    change and are evicted afterwards. Late rows are excluded from the totals and go to the ``late_passengers`` log.
    A batch reads and writes only the weeks it affects.
    """
    key_cols = ["week_start", *PASSENGERS.key, "service_day"]
    order_cols = ["dt", "gton_tnope"]
    week_start = F.col("week_start")
    is_on_time = F.col("counts")
    retention_days = 6 + CORRECTION_DAYS

    def process_batch(
        batch_df: DataFrame, batch_id: int, materialize: Materializer
    ) -> None:
        state = OpenPeriodState(
            batch_df.sparkSession,
            lake,
            "weekly_totals",
            "week_start",
            [PASSENGERS],
            batch_id,
        )
        on_time_expr = state.is_open(F.date_add(week_start, retention_days)) & (
            F.datediff("dt", "service_day") <= CORRECTION_DAYS
        )
        df, metrics = run_with_metrics(
            materialize,
            batch_df.withColumn("counts", on_time_expr),
            rows=F.count("*"),
            weeks=F.collect_set(F.when(is_on_time, week_start)),
            files=F.collect_set("file"),
        )
        on_time_df = df.filter(is_on_time).select(*key_cols, *order_cols)
        totals_df = (
            greatest_per_key(
                on_time_df.unionByName(state.earlier(on_time_df, metrics["weeks"])),
                key_cols,
                order_cols,
            )
            .groupBy("week_start", "rte_id")
            .agg(
                F.count("*").alias("stop_days"), F.sum("gton_tnope").alias("boardings")
            )
        )
        late_df = df.filter(~is_on_time).select(
            *key_cols[1:], *order_cols, F.lit(batch_id).alias("batch_id")
        )
        expiry_dates = {
            week: add_days_clamped(week, retention_days) for week in metrics["weeks"]
        }
        run_concurrently(
            batch_df.sparkSession,
            lambda: weekly_totals(lake).replace_partitions(totals_df),
            lambda: late_passengers(lake).replace_partitions(late_df),
            lambda: state.add(
                on_time_df,
                expiry_dates,
                {PASSENGERS: metrics["files"]},
                regroup=metrics["rows"] <= SMALL_BATCH_ROWS,
            ),
        )

    stop_days_df = filter_valid_keys(
        _read_passenger_stream(spark, lake, pace), PASSENGERS
    )
    stop_days_df = stop_days_df.withColumn(
        "week_start", F.trunc("service_day", "week")
    ).select(*key_cols, *order_cols, "file")
    writer = stop_days_df.writeStream.foreachBatch(with_scratch_storage(process_batch))
    return [pace.start(writer, lake.stream_folder("weekly_totals"))]


def start_stop_type_totals(
    spark: SparkSession,
    lake: Lake,
    masters_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Maintain row counts and passenger totals per run date and stop type. Files may arrive in any order.

    Stop types come from the stop master snapshot as of the run date, read from ``masters_dir`` or else from the lake.
    Each batch is pre-aggregated by stop before the lookup join, so a busy hub joins as one row per run date.
    """
    stream_dir = lake.stream_folder("stop_type_totals")
    state = StateTable(stream_dir, STOP_TYPE_SCHEMA)
    measure_cols = ["row_count", "boardings", "alightings"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        master_tables = Tables(batch_df.sparkSession, masters_dir or lake.root)
        stops_df = master_tables.settled(STOPS, through="stop_type")
        stop_types_df = stops_df.select(
            "stop_id", F.col("dt").alias("snapshot"), "stop_type"
        )
        incoming_df = (
            batch_df.groupBy("dt", "stop_id")
            .agg(F.count("*"), F.sum("gton_tnope"), F.sum("gtoff_tnope"))
            .toDF("dt", "stop_id", *measure_cols)
            .withColumn("snapshot", master_tables.in_force(STOPS, F.col("dt")))
            .join(
                stop_types_df.fillna(UNKNOWN, "stop_type"),
                ["stop_id", "snapshot"],
                "left",
            )
            .fillna(UNLISTED, "stop_type")
            .select("dt", "stop_type", *measure_cols)
        )
        totals_df = (
            incoming_df.unionByName(state.before(batch_df.sparkSession, batch_id))
            .groupBy("dt", "stop_type")
            .agg(*(F.sum(measure).alias(measure) for measure in measure_cols))
        )
        stop_type_totals(lake).overwrite(state.after(batch_id, totals_df))

    passengers_df = _read_passenger_stream(spark, lake, pace).select(
        "dt", "stop_id", *PASSENGERS.precedence
    )
    return [
        pace.start(passengers_df.writeStream.foreachBatch(process_batch), stream_dir)
    ]


def stream_route_weekly_totals(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Replay the passenger feed through the weekly stream and return the stored totals."""
    lake = lake or Lake.scratch(spark)
    replay(
        spark,
        Tables(spark, data_dir),
        [PASSENGERS],
        lake,
        lambda: start_weekly_totals(spark, lake),
    )
    return weekly_totals(lake).read(spark, WEEKLY_SCHEMA)


def stream_stop_type_totals(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Replay the passenger feed through the stop type stream and return the stored totals."""
    lake = lake or Lake.scratch(spark)
    replay(
        spark,
        Tables(spark, data_dir),
        [PASSENGERS],
        lake,
        lambda: start_stop_type_totals(spark, lake, data_dir),
    )
    return stop_type_totals(lake).read(spark, STOP_TYPE_SCHEMA)


def _read_passenger_stream(spark: SparkSession, lake: Lake, pace: Pace) -> DataFrame:
    return to_typed(
        LandedFeed(spark, lake, PASSENGERS).stream(pace.max_files), PASSENGERS, "file"
    )
