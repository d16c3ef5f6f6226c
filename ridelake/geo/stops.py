"""Spatial reports on stops: area assignment, nearby pairs and transfer clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.feeds import ROUTE_STOPS, STOPS
from ridelake.functions.sphere import has_valid_coordinates
from ridelake.geo.boundaries import get_current_areas
from ridelake.lake import Lake
from ridelake.operators.containment import find_containing_areas
from ridelake.operators.courses import with_group_sizes
from ridelake.operators.proximity import cluster_by_distance, find_pairs_within
from ridelake.runtime import checkpoint
from ridelake.sources.tables import Tables

WALKING_DISTANCE_M = 300
TRANSFER_DISTANCE_M = 100


def get_current_stops(tables: Tables) -> DataFrame:
    """Return current stops with their name, ``lat`` and ``lon`` as doubles, and a ``located`` validity flag."""
    lat = F.col("lat").cast("double")
    lon = F.col("lot").cast("double")
    location_columns = [
        lat.alias("lat"),
        lon.alias("lon"),
        has_valid_coordinates(lat, lon).alias("located"),
    ]
    return tables.current(STOPS).select("stop_id", "stop_nm", *location_columns)


def match_stops_to_areas(stops: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the ``dong_id`` of each located stop inside an area, taking the lowest ID where areas overlap."""
    # Deduplicate shapes so that one listed under many IDs isn't joined to its stops once per ID.
    shapes = areas.groupBy("shape").agg(F.min("dong_id").alias("dong_id"))
    matches = find_containing_areas(
        stops.filter("located"), "stop_id", shapes, "dong_id"
    )
    return matches.groupBy("stop_id").agg(F.min("dong_id").alias("dong_id"))


def get_stop_areas(tables: Tables) -> DataFrame:
    """Map current stops to current areas, omitting unmatched stops."""
    return match_stops_to_areas(get_current_stops(tables), get_current_areas(tables))


def stop_dong_match(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish and return each current stop's area and match status: unlocated, outside or matched."""
    tables = Tables(spark, data_dir)
    stops = checkpoint(get_current_stops(tables))
    areas = checkpoint(get_current_areas(tables))
    matches = match_stops_to_areas(stops, areas).join(areas.drop("shape"), "dong_id")
    status = (
        F.when(~F.col("located"), "unlocated")
        .when(F.col("dong_id").isNull(), "outside")
        .otherwise("matched")
    )
    stops_with_status = stops.join(matches, "stop_id", "left").withColumn(
        "status", status
    )
    table = (lake or Lake.scratch(spark)).mart("stop_dong_match")
    return table.overwrite(
        stops_with_status.select("stop_id", "status", "dong_id", "sido_nm", "sgg_nm")
    )


def nearby_stop_pairs(
    spark: SparkSession, data_dir: str, metres: float = WALKING_DISTANCE_M
) -> DataFrame:
    """Find transfer candidates: all pairs of current stops with valid coordinates within walking distance."""
    stops = get_current_stops(Tables(spark, data_dir)).filter("located").drop("located")
    return find_pairs_within(stops, "stop_id", metres).select(
        F.col("a.stop_id").alias("stop_id_a"),
        F.col("b.stop_id").alias("stop_id_b"),
        "distance_m",
        F.coalesce(F.col("a.stop_nm") == F.col("b.stop_nm"), F.lit(False)).alias(
            "same_name"
        ),
    )


def stop_transfer_clusters(
    spark: SparkSession, data_dir: str, metres: float = TRANSFER_DISTANCE_M
) -> DataFrame:
    """Return each current stop's cluster (a connected component of nearby stops) with its stop and route counts."""
    tables = Tables(spark, data_dir)
    stops = checkpoint(get_current_stops(tables).drop("stop_nm"))
    clusters = stops.join(
        cluster_by_distance(stops.filter("located"), "stop_id", metres),
        "stop_id",
        "left",
    )
    assignments = clusters.select(
        "stop_id", F.coalesce("cluster_id", "stop_id").alias("cluster_id")
    )
    return with_group_sizes(
        checkpoint(assignments),
        "cluster_id",
        tables.current(ROUTE_STOPS, through="stop_id"),
    )
