"""Incremental merges: upserts into keyed fact tables and SCD Type 2 history for the master feeds."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.feeds import AREA_BOARDINGS, PASSENGERS, ROUTES, STOPS, Feed
from ridelake.functions.arithmetic import row_null_count
from ridelake.lake import Lake
from ridelake.operators.history import extend_history, snapshots_to_periods
from ridelake.operators.settle import (
    greatest_per_key,
    filter_valid_keys,
    deduplicate_daily,
    deduplicate_snapshots,
    with_service_day,
)
from ridelake.run_dates import ALL_DATES, RunDates, collect_distinct_dates
from ridelake.runtime import checkpoint, run_with_metrics
from ridelake.sinks.staged import rewrite
from ridelake.sinks.table import Table
from ridelake.sources.tables import Tables

PASSENGER_FACT_SCHEMA = "service_day date, rte_id int, stop_id int, gton_tnope float, gtoff_tnope float, first_dt date, last_dt date"
AREA_FACT_SCHEMA = "service_day date, dong_id int, dt date, " + ", ".join(
    f"{count_col} float" for count_col in AREA_BOARDINGS.precedence
)


@dataclass(frozen=True)
class HistorySpec:
    """Definition of an SCD Type 2 table, with one row per master entity and period of unchanged ``attributes``."""

    name: str
    master: Feed
    attributes: tuple[str, ...]

    def table(self, lake: Lake) -> Table:
        return lake.mart(self.name)

    def read(self, spark: SparkSession, lake: Lake) -> DataFrame:
        key_field, *value_fields = (
            self.master.typed_schema[name].simpleString()
            for name in (*self.master.key, *self.attributes)
        )
        fields = [
            key_field,
            "valid_from:date",
            "valid_to:date",
            "is_current:boolean",
            *value_fields,
        ]
        return self.table(lake).read(spark, f"struct<{','.join(fields)}>")


STOP_HISTORY = HistorySpec(
    "dim_stop_history",
    STOPS,
    ("stop_nm", "stop_type", "stop_no", "arr_info", "lat", "lot"),
)
ROUTE_HISTORY = HistorySpec("dim_route_history", ROUTES, ("rte_nm", "rte_type", "dist"))


def keyed_passenger_fact(lake: Lake) -> Table:
    return lake.mart("keyed_stop_passenger", partition_by=("service_day",))


def keyed_area_fact(lake: Lake) -> Table:
    return lake.mart("keyed_dong_passenger", partition_by=("service_day",))


def merge_passengers(typed_df: DataFrame, lake: Lake) -> None:
    """Upsert complete deliveries into the keyed passenger fact, inserting late rows and applying corrections.

    The merge uses only max and min aggregates, so it is idempotent and independent of batch order. Rows without
    a valid service day or ID are written to the ``rejected_passengers`` log.
    """
    merge_keys = ["service_day", "rte_id", "stop_id"]

    def deduplicate(df: DataFrame) -> DataFrame:
        latest = F.max(F.struct("last_dt", *PASSENGERS.precedence)).alias("latest")
        return (
            df.groupBy(*merge_keys)
            .agg(latest, F.min("first_dt").alias("first_dt"))
            .select(*merge_keys, "latest.*", "first_dt")
        )

    rejected_df = (
        with_service_day(typed_df)
        .filter(row_null_count(merge_keys) > 0)
        .drop("service_day")
    )
    lake.log("rejected_passengers").replace_dates(
        rejected_df, collect_distinct_dates(typed_df)
    )
    batch_df = filter_valid_keys(typed_df, PASSENGERS).withColumns(
        {"first_dt": F.col("dt"), "last_dt": F.col("dt")}
    )
    _merge_service_days(keyed_passenger_fact(lake), deduplicate(batch_df), deduplicate)


def merge_area_boardings(typed_df: DataFrame, lake: Lake) -> None:
    """Upsert into the keyed area fact, keeping the latest delivery per day and area regardless of batch order."""

    def deduplicate(df: DataFrame) -> DataFrame:
        return greatest_per_key(
            df, ["dong_id", "service_day"], ["dt", *AREA_BOARDINGS.precedence]
        )

    _merge_service_days(
        keyed_area_fact(lake), deduplicate_daily(typed_df, AREA_BOARDINGS), deduplicate
    )


def merge_snapshots(typed_df: DataFrame, spec: HistorySpec, lake: Lake) -> None:
    """Merge the latest master snapshots into a history table, rebuilding it from the earliest input snapshot."""
    snapshot_dates = collect_distinct_dates(typed_df)
    if not snapshot_dates:
        return
    key_col = spec.master.entity
    periods_df = snapshots_to_periods(
        deduplicate_snapshots(typed_df, spec.master),
        snapshot_dates,
        key_col,
        spec.attributes,
    )

    def merge_periods(stored_df: DataFrame) -> DataFrame:
        if not stored_df.filter(
            F.greatest("valid_from", "valid_to") > snapshot_dates[-1]
        ).isEmpty():
            raise ValueError(
                f"the history reaches beyond {snapshot_dates[-1]}; merge the later snapshots as well"
            )
        return extend_history(
            stored_df, periods_df, snapshot_dates[0], key_col, spec.attributes
        )

    rewrite(typed_df.sparkSession, spec.table(lake), periods_df.schema, merge_periods)


def stop_passenger_upsert(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    dates: RunDates = ALL_DATES,
) -> DataFrame:
    """Upsert the passenger feed in monthly batches of run dates and return the keyed fact table."""
    lake = lake or Lake.scratch(spark)
    tables = Tables(spark, data_dir)
    typed_df = tables.published(PASSENGERS)
    for _, month_dates in groupby(
        dates.expected(tables.run_dates(PASSENGERS)),
        key=lambda day: (day.year, day.month),
    ):
        batch_dates = list(month_dates)
        merge_passengers(
            RunDates(batch_dates[0], batch_dates[-1]).select(typed_df), lake
        )
    return keyed_passenger_fact(lake).read(spark, PASSENGER_FACT_SCHEMA)


def dim_stop_history(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Update and return the SCD Type 2 history of stop names, types and coordinates."""
    return _update_history(spark, data_dir, lake or Lake.scratch(spark), STOP_HISTORY)


def dim_route_history(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Update and return the SCD Type 2 history of route names, types and lengths."""
    return _update_history(spark, data_dir, lake or Lake.scratch(spark), ROUTE_HISTORY)


def _update_history(
    spark: SparkSession, data_dir: str, lake: Lake, spec: HistorySpec
) -> DataFrame:
    """Merge the backlog of snapshots in one batch, then merge the latest separately, as a monthly run would."""
    tables = Tables(spark, data_dir)
    snapshots_df = tables.published(spec.master)
    latest_date = tables.newest(spec.master)
    high_watermark = (
        spec.read(spark, lake)
        .agg(F.max(F.greatest("valid_from", "valid_to")))
        .first()[0]
    )
    merge_snapshots(
        RunDates(first=high_watermark)
        .select(snapshots_df)
        .filter(F.col("dt") < latest_date),
        spec,
        lake,
    )
    merge_snapshots(snapshots_df.filter(F.col("dt") == latest_date), spec, lake)
    return spec.read(spark, lake)


def _merge_service_days(
    table: Table, batch_df: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
) -> None:
    """Upsert a batch into the table, rewriting only the affected ``service_day`` partitions."""
    batch_df, metrics = run_with_metrics(
        checkpoint, batch_df, days=F.collect_set("service_day")
    )
    if metrics["days"]:
        spark = batch_df.sparkSession
        affected_days = set(metrics["days"])
        rewrite(
            spark,
            table,
            batch_df.schema,
            lambda stored_df: deduplicate(stored_df.unionByName(batch_df)),
            affected_days,
        )
