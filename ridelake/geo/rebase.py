"""Areal interpolation of boardings onto revised boundaries, so series stay comparable after boundary or code changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.feeds import AREA_BOARDINGS, BOUNDARIES, BOUNDARY_REVISIONS
from ridelake.functions.geometry import DEGENERATE_AREA_THRESHOLD
from ridelake.lake import Lake
from ridelake.operators.joins import join_lookup
from ridelake.operators.overlay import compute_overlaps
from ridelake.operators.repair import make_valid
from ridelake.operators.shapes import select_parseable_shapes
from ridelake.runtime import checkpoint
from ridelake.sources.tables import Tables

AREA_WEIGHTS = "bridge_dong_revision"
REBASED_FACT = "fact_bus_dong_passenger_rebased"


def compute_area_weights(old_areas: DataFrame, new_areas: DataFrame) -> DataFrame:
    """Map each ``old_dong_id`` to every new ``dong_id`` it overlaps, given two deduplicated boundary releases.

    Areas are matched by geometry, not by code. ``weight`` is proportional to ``overlap`` and sums to 1 per old area.
    """

    def tag_shapes(features: DataFrame, is_new: bool) -> DataFrame:
        return select_parseable_shapes(
            features, F.struct(F.lit(is_new).alias("is_new"), "dong_id").alias("area")
        )

    shapes = checkpoint(
        make_valid(
            tag_shapes(old_areas, False).union(tag_shapes(new_areas, True)), "area"
        ).select("area.*", "shape")
    )
    old_shapes = shapes.filter("NOT is_new").withColumnRenamed("dong_id", "old_dong_id")
    overlaps = compute_overlaps(
        old_shapes, "old_dong_id", shapes.filter("is_new"), "dong_id"
    )
    overlaps = checkpoint(
        overlaps.filter(F.col("overlap") >= DEGENERATE_AREA_THRESHOLD)
    )
    overlap_totals = overlaps.groupBy("old_dong_id").agg(
        F.sum("overlap").alias("covered")
    )
    weight = (F.col("overlap") / F.col("covered")).alias("weight")
    return join_lookup(overlaps, overlap_totals, "old_dong_id").select(
        *overlaps.columns, weight
    )


def area_ridership_rebase(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish and return daily boardings reallocated to the areas of the latest boundary revision.

    Daily totals are preserved: boardings from areas that are unknown or overlap no new area get a null ``dong_id``.
    The allocation weights are also published.
    """
    tables = Tables(spark, data_dir)
    warehouse = (lake or Lake.scratch(spark)).warehouse
    old_areas = tables.current(BOUNDARIES)
    new_areas = tables.current(BOUNDARY_REVISIONS)
    weights = warehouse.rebuild(
        AREA_WEIGHTS, compute_area_weights(old_areas, new_areas)
    )
    weighted_boardings = F.col("bus_psng").cast("double") * F.coalesce(
        "weight", F.lit(1.0)
    )
    rebased = (
        tables.settled(AREA_BOARDINGS, through="bus_psng")
        .withColumnRenamed("dong_id", "old_dong_id")
        .join(weights, "old_dong_id", "left")
        .groupBy("service_day", "dong_id")
        .agg(
            F.count("*").alias("source_areas"),
            F.sum(weighted_boardings).alias("boardings"),
        )
    )
    return warehouse.rebuild(REBASED_FACT, rebased, partition_by=("service_day",))
