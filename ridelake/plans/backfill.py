"""Resumable, batched backfill of the fact tables from archived run dates."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.feeds import DAILY_FEEDS, Feed
from ridelake.functions.arithmetic import null_to_zero
from ridelake.functions.calendar import is_in_dates
from ridelake.lake import Lake
from ridelake.operators.projection import to_typed, union_all
from ridelake.operators.settle import greatest_per_key
from ridelake.plans.warehouse import build_fact_tables, publish
from ridelake.quality.gates import check_rows, aggregate_failure_reasons
from ridelake.run_dates import ALL_DATES, RunDates, collect_distinct_dates
from ridelake.runtime import (
    checkpoint,
    map_concurrently,
    run_with_metrics,
    create_local_df,
)
from ridelake.sinks.table import Table

DATES_PER_STEP = 31

_LEDGER_SCHEMA = "dt date, status string, reasons array<string>, attempt int"


def read_backfill_ledger(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the latest ``status`` (published or held) and failure ``reasons`` for each processed run date."""
    return greatest_per_key(
        _ledger_table(lake).read(spark, _LEDGER_SCHEMA),
        ["dt"],
        ["attempt", "status", "reasons"],
    )


def backfill(
    spark: SparkSession,
    raw_dfs: Mapping[Feed, DataFrame],
    lake: Lake,
    dates: RunDates = ALL_DATES,
    load_date: date | None = None,
    dates_per_step: int = DATES_PER_STEP,
    retry_held: bool = False,
) -> list[date]:
    """Cast, validate and publish the raw daily feeds for run dates not yet recorded in the ledger.

    A run date is published if all three feeds have rows and no required column is null. Otherwise it is marked
    as held, without blocking later dates. A batch is recorded in the ledger only after all its tables are written,
    so an interrupted batch is rerun and overwrites its partial output. Set ``retry_held`` to reprocess held
    dates after their deliveries have been corrected. Returns the processed run dates.
    """
    if lake.warehouse.mode != "replace":
        raise ValueError(
            "a backfill can only be resumed safely in a warehouse that replaces run dates"
        )
    delivered_dates = collect_distinct_dates(
        union_all(dates.select(raw_dfs[feed]).select("dt") for feed in DAILY_FEEDS)
    )
    is_completed = F.col("status") == "published" if retry_held else F.lit(True)
    ledger_df = read_backfill_ledger(spark, lake)
    completed_dates, last_attempt = ledger_df.agg(
        F.collect_set(F.when(is_completed, F.col("dt"))), null_to_zero(F.max("attempt"))
    ).first()
    pending_dates = sorted(set(dates.expected(delivered_dates)) - set(completed_dates))

    def write_typed_batch(feed: Feed, days: list[date]) -> None:
        lake.typed(feed).replace_dates(
            to_typed(raw_dfs[feed].filter(is_in_dates("dt", days)), feed), days
        )

    def read_typed_batch(days: list[date]) -> dict[Feed, DataFrame]:
        return {
            feed: lake.typed(feed).read(spark, feed.table_schema, days)
            for feed in DAILY_FEEDS
        }

    for start in range(0, len(pending_dates), dates_per_step):
        batch_dates = pending_dates[start : start + dates_per_step]
        map_concurrently(
            spark, partial(write_typed_batch, days=batch_dates), DAILY_FEEDS
        )
        checks_df = check_rows(
            read_typed_batch(batch_dates),
            create_local_df(spark, [(day,) for day in batch_dates], "dt date"),
        )
        is_valid = F.size("reasons") == 0
        status = F.when(is_valid, "published").otherwise("held").alias("status")
        status_df = aggregate_failure_reasons(checks_df, ["dt"]).select(
            "dt", status, "reasons"
        )
        status_df, metrics = run_with_metrics(
            checkpoint, status_df, passed=F.collect_set(F.when(is_valid, F.col("dt")))
        )
        publish(
            spark,
            lake.warehouse,
            build_fact_tables(read_typed_batch(list(metrics["passed"])), load_date),
            dates=batch_dates,
        )
        _ledger_table(lake).append(
            status_df.withColumn("attempt", F.lit(last_attempt + 1))
        )
    return pending_dates


def _ledger_table(lake: Lake) -> Table:
    return lake.log("backfill", partition_by=())
