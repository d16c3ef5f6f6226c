"""Distinct counts, quantiles and heavy hitters computed from bounded-size sketches and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.feeds import PASSENGERS
from ridelake.functions.calendar import is_weekend
from ridelake.lake import Lake
from ridelake.operators.settle import filter_valid_keys
from ridelake.run_dates import ALL_DATES, RunDates
from ridelake.runtime import checkpoint
from ridelake.sinks.staged import rewrite
from ridelake.sources.tables import Tables

# 2^14 registers: a sketch of at most 16 kB with a standard error of 0.8 percent.
SKETCH_BITS = 14

# The relative rank error within each group is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

HEAVY_HITTER_SHARE = 0.001

_SKETCH_COLUMNS = ("stops", "pairs")


def build_daily_sketches(passengers: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of the ``stops`` and route-stop ``pairs`` with boardings on each service day."""
    pair_key = F.col("rte_id").cast("bigint") * 2**32 + F.pmod("stop_id", F.lit(2**32))
    stop_sketch, pair_sketch = (
        F.hll_sketch_agg(column, SKETCH_BITS) for column in ("stop_id", pair_key)
    )
    return (
        filter_valid_keys(passengers.filter(F.col("gton_tnope") > 0), PASSENGERS)
        .groupBy("service_day")
        .agg(stop_sketch.alias("stops"), pair_sketch.alias("pairs"))
    )


def estimate_active_network(sketches: DataFrame) -> DataFrame:
    """Estimate distinct active stops and route-stop pairs per day, per month and overall by merging daily sketches."""
    periods = {
        "day": F.date_format("service_day", "yyyyMMdd"),
        "month": F.date_format("service_day", "yyyyMM"),
        "all": F.lit("all"),
    }
    period_map = F.create_map(
        *(
            column
            for kind, period in periods.items()
            for column in (F.lit(kind), period)
        )
    )
    return (
        sketches.select(
            "stops", "pairs", F.explode(period_map).alias("period_kind", "period")
        )
        .groupBy("period_kind", "period")
        .agg(
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"active_{name}")
                for name in _SKETCH_COLUMNS
            )
        )
    )


def approx_active_network(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    dates: RunDates = ALL_DATES,
) -> DataFrame:
    """Merge the selected runs into the stored daily sketches and estimate active stops and route-stop pairs.

    Sketch unions ignore duplicates, so the merge is idempotent and earlier runs do not need to be reread.
    """
    table = (lake or Lake.scratch(spark)).mart("daily_activity_sketches")
    new_sketches = build_daily_sketches(
        dates.select(Tables(spark, data_dir).published_on_all_cores(PASSENGERS))
    )

    def merge_sketches(existing_sketches: DataFrame) -> DataFrame:
        union_aggs = (F.hll_union_agg(name).alias(name) for name in _SKETCH_COLUMNS)
        return (
            existing_sketches.unionByName(new_sketches)
            .groupBy("service_day")
            .agg(*union_aggs)
        )

    rewrite(spark, table, new_sketches.schema, merge_sketches)
    return estimate_active_network(table.read(spark, new_sketches.schema))


def approx_boarding_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles and the maximum of each route's boardings per stop, for weekdays and weekends."""
    return (
        Tables(spark, data_dir)
        .settled(PASSENGERS, through="gton_tnope")
        .dropna(subset="gton_tnope")
        .groupBy("rte_id", is_weekend("service_day").alias("is_weekend"))
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx(
                "gton_tnope", list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
            F.max("gton_tnope").alias("max_boardings"),
        )
        .withColumns(
            {name: F.col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .select("rte_id", "is_weekend", "value_count", *QUANTILES, "max_boardings")
    )


def approx_heavy_stops(
    spark: SparkSession, data_dir: str, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the stops that account for at least the given share of a month's boardings.

    Totals are exact: deduplication already shuffles the rows, and the per-stop aggregates are small by comparison.
    """
    stop_totals = checkpoint(
        Tables(spark, data_dir)
        .settled(PASSENGERS, through="gton_tnope")
        .filter(F.col("gton_tnope") > 0)
        .groupBy(F.trunc("service_day", "month").alias("service_month"), "stop_id")
        .agg(F.sum("gton_tnope").alias("boardings"))
    )
    # Safe to broadcast: one row per calendar month, regardless of network size.
    month_totals = F.broadcast(
        stop_totals.groupBy("service_month").agg(
            F.sum("boardings").alias("month_boardings")
        )
    )
    return stop_totals.join(month_totals, "service_month").filter(
        F.col("boardings") >= share * F.col("month_boardings")
    )
