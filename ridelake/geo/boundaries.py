"""Validation, ring orientation and repair of area boundaries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.feeds import BOUNDARIES
from ridelake.functions import geometry
from ridelake.functions.arithmetic import null_to_zero, row_sum
from ridelake.operators.repair import make_valid
from ridelake.operators.shapes import (
    find_edge_intersections,
    parse_boundary_shape,
    select_parseable_shapes,
)
from ridelake.runtime import checkpoint
from ridelake.sources.tables import Tables


def get_current_areas(tables: Tables) -> DataFrame:
    """Return the latest release's areas that have parseable geometry, with their names and cleaned ``shape``."""
    return select_parseable_shapes(
        tables.current(BOUNDARIES), "dong_id", "sido_nm", "sgg_nm"
    )


def boundary_validity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unclosed, degenerate and self-intersecting rings and repeated points per feature in every release."""
    raw_shape = F.col("source")
    shape = F.col("shape")
    is_parseable = F.col("readable")

    def sum_metric(polygons: Column, metric: Callable[[Column], Column]) -> Column:
        return geometry.sum_over_rings(
            polygons, lambda ring, _: metric(ring).cast("int")
        ).cast("int")

    # Checkpoint to keep the generated feature IDs stable; they distinguish duplicate rows.
    features = checkpoint(
        Tables(spark, data_dir)
        .typed(BOUNDARIES)
        .select("dt", "dong_id", parse_boundary_shape().alias("source"))
        .select(
            F.monotonically_increasing_id().alias("feature_no"),
            "dt",
            "dong_id",
            raw_shape.isNotNull().alias("readable"),
            F.array_size(raw_shape).alias("polygon_count"),
            F.array_size(F.flatten(raw_shape)).alias("ring_count"),
            sum_metric(raw_shape, lambda ring: F.size(ring)).alias("point_count"),
            sum_metric(raw_shape, lambda ring: ~geometry.is_closed(ring)).alias(
                "unclosed_rings"
            ),
            sum_metric(
                raw_shape,
                lambda ring: F.size(ring)
                - F.size(geometry.remove_repeated_points(ring)),
            ).alias("repeated_points"),
            geometry.clean_shape(raw_shape).alias("shape"),
        )
    )
    self_intersections = (
        find_edge_intersections(features, "feature_no")
        .filter("crosses_own_ring")
        .groupBy("feature_no")
        .agg(F.count_distinct("ring").cast("int").alias("crossing_rings"))
    )
    defect_count = row_sum(
        ["unclosed_rings", "repeated_points", "flat_rings", "crossing_rings"]
    )
    return (
        features.withColumn("flat_rings", sum_metric(shape, geometry.is_flat))
        .drop("shape")
        .join(self_intersections, "feature_no", "left")
        .withColumn(
            "crossing_rings", F.when(is_parseable, null_to_zero("crossing_rings"))
        )
        .withColumn("is_valid", is_parseable & (defect_count == 0))
        .drop("feature_no")
    )


def boundary_ring_orientation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rings of all parseable shapes, with exteriors counter-clockwise and holes clockwise."""
    ring = F.col("ring")
    polygon_key = ["dt", "dong_id", "polygon_no"]
    return (
        select_parseable_shapes(
            Tables(spark, data_dir).typed(BOUNDARIES), "dt", "dong_id"
        )
        .select("dt", "dong_id", F.posexplode("shape").alias("polygon_no", "rings"))
        .select(*polygon_key, F.posexplode("rings").alias("ring_no", "ring"))
        .withColumn("was_reversed", geometry.has_wrong_winding(ring, F.col("ring_no")))
        .withColumn(
            "ring", F.when(F.col("was_reversed"), F.reverse(ring)).otherwise(ring)
        )
        .select(
            *polygon_key,
            "ring_no",
            "was_reversed",
            ring["x"].alias("lons"),
            ring["y"].alias("lats"),
        )
    )


def boundary_make_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current boundary as a valid WKT MULTIPOLYGON of the same region, with its area in square degrees."""
    shape = F.col("shape")
    return make_valid(
        get_current_areas(Tables(spark, data_dir)).select("dong_id", shape), "dong_id"
    ).select(
        "dong_id",
        geometry.to_wkt(shape).alias("geometry"),
        geometry.planar_area(shape).alias("planar_area"),
    )
