"""Build a ridership map using only warehouse tables that passed this job's quality gates."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.feeds import AREA_BOARDINGS, BOUNDARIES
from ridelake.functions import geometry
from ridelake.functions.arithmetic import null_to_zero
from ridelake.functions.calendar import is_in_dates
from ridelake.lake import (
    AREA_MAP,
    DIM_AREA,
    DIM_DATE,
    UNIQUE_DATES,
    Lake,
    Warehouse,
    fact_name,
)
from ridelake.operators import star
from ridelake.operators.projection import with_pushdown_barrier
from ridelake.operators.settle import greatest_per_key, filter_valid_keys
from ridelake.plans.areas import publish_releases
from ridelake.plans.warehouse import publish
from ridelake.quality.gates import check_rows, aggregate_failure_reasons
from ridelake.runtime import checkpoint, run_with_metrics, run_concurrently
from ridelake.sources.tables import Tables

logger = logging.getLogger(__name__)

AREA_FACT = fact_name(AREA_BOARDINGS)


def publish_area_boardings(
    typed_df: DataFrame, lake: Lake, load_date: date | None = None
) -> None:
    """Load fact and date dimension rows for run dates with no nulls in required columns.

    The status of each run date is written to the ``area_runs`` log.
    """
    checks = check_rows({AREA_BOARDINGS: typed_df}, typed_df.select("dt").distinct())
    has_failures = F.size("reasons") > 0
    run_statuses = aggregate_failure_reasons(checks, ["dt"]).withColumn(
        "status", F.when(has_failures, "held").otherwise("published")
    )
    run_statuses, metrics = run_with_metrics(
        checkpoint,
        run_statuses,
        checked=F.collect_set("dt"),
        held=F.collect_set(F.when(has_failures, F.col("dt"))),
    )
    lake.log("area_runs", partition_by=()).overwrite(run_statuses)
    if metrics["held"]:
        logger.warning(
            "area boardings of %s are held back",
            ", ".join(map(str, sorted(metrics["held"]))),
        )
    valid_df = typed_df.filter(~is_in_dates("dt", metrics["held"]))
    tables = {
        AREA_FACT: star.build_fact_rows(valid_df, AREA_BOARDINGS, load_date),
        DIM_DATE: star.build_date_dimension(valid_df, load_date),
    }
    publish(
        typed_df.sparkSession,
        lake.warehouse,
        tables,
        from_archive=True,
        dates=set(metrics["checked"]),
    )
    if not lake.warehouse.has_folders:
        lake.warehouse.rebuild(UNIQUE_DATES, star.deduplicate_dates(tables[DIM_DATE]))


def build_ridership_map(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return each area in the latest loaded release with its geometry and totals of deduplicated published boardings."""
    dimension = warehouse.table(DIM_AREA)
    passenger_count = F.col("bus_psng")
    shape = F.col("shape")
    areas = dimension.read(
        spark, "dong_id bigint, geometry string, dt date", dimension.dates(spark)[-1:]
    )
    areas = greatest_per_key(areas, ["dong_id"], ["geometry"]).withColumn(
        "shape", geometry.from_wkt(F.col("geometry"))
    )
    facts = warehouse.table(AREA_FACT).read(
        spark, "base_ymd string, bus_psng float, dong_id int, dt date"
    )
    days = warehouse.table(UNIQUE_DATES, partition_by=()).read(
        spark, "base_ymd string, is_weekend boolean"
    )
    boardings = (
        greatest_per_key(
            filter_valid_keys(facts, AREA_BOARDINGS),
            ["dong_id", "base_ymd"],
            ["dt", "bus_psng"],
        )
        .join(days, "base_ymd")
        .groupBy("dong_id")
        .agg(
            F.count("*").alias("day_count"),
            F.sum(F.when(~F.col("is_weekend"), passenger_count)).alias(
                "weekday_boardings"
            ),
            F.sum(F.when(F.col("is_weekend"), passenger_count)).alias(
                "weekend_boardings"
            ),
        )
    )
    areas_with_boardings = with_pushdown_barrier(areas, ["shape"]).join(
        boardings, "dong_id", "left"
    )
    return areas_with_boardings.select(
        F.col("dong_id").cast("int"),
        geometry.to_wkt(shape).alias("geometry"),
        geometry.planar_area(shape).alias("planar_area"),
        null_to_zero("day_count").alias("day_count"),
        "weekday_boardings",
        "weekend_boardings",
    )


def area_map_publish(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    load_date: date | None = None,
) -> DataFrame:
    """Validate and publish repaired areas, their boardings and the dates, then publish and return the ridership map.

    All tables are written to the lake's warehouse, where both geometry columns are declared as geography.
    """
    lake, tables = lake or Lake.scratch(spark), Tables(spark, data_dir)
    run_concurrently(
        spark,
        lambda: publish_releases(
            tables.raw(BOUNDARIES), lake, load_date, one_per_area=True
        ),
        lambda: publish_area_boardings(
            tables.published_with_names(AREA_BOARDINGS), lake, load_date
        ),
    )
    return lake.warehouse.rebuild(AREA_MAP, build_ridership_map(spark, lake.warehouse))
