"""Stop density and adjacency reports for administrative areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.feeds import ROUTE_STOPS
from ridelake.functions import geometry
from ridelake.functions.sphere import KM_PER_DEGREE, great_circle_m
from ridelake.geo.boundaries import get_current_areas
from ridelake.geo.stops import get_current_stops, match_stops_to_areas
from ridelake.operators.courses import compute_group_sizes, build_route_links
from ridelake.operators.joins import tiled_join
from ridelake.operators.shapes import EDGE_COORDINATES, extract_outline_edges
from ridelake.runtime import checkpoint
from ridelake.sources.tables import Tables

# Areas below this size are sliver polygons, for which density is not meaningful.
MIN_AREA_KM2 = 0.0001


def dong_stop_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, stop count, route count and stops per square kilometre of each current area."""
    tables = Tables(spark, data_dir)
    areas = checkpoint(get_current_areas(tables))
    stop_areas = checkpoint(match_stops_to_areas(get_current_stops(tables), areas))
    shape = F.col("shape")
    area_km2 = F.col("area_km2")
    lats = geometry.ordinates(shape, "y")
    km2_per_square_degree = KM_PER_DEGREE**2 * F.cos(
        F.radians((F.array_min(lats) + F.array_max(lats)) / 2)
    )
    return (
        areas.select(
            "dong_id",
            (geometry.planar_area(shape) * km2_per_square_degree).alias("area_km2"),
        )
        .join(
            compute_group_sizes(
                stop_areas, "dong_id", tables.current(ROUTE_STOPS, through="stop_id")
            ),
            "dong_id",
            "left",
        )
        .fillna(0, ["stop_count", "route_count"])
        .withColumn(
            "stops_per_km2",
            F.when(area_km2 >= MIN_AREA_KM2, F.col("stop_count") / area_km2),
        )
    )


def dong_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of current areas that share edges, with their border length and count of directly linking routes.

    Adjacent areas share border vertices, so an equi-join on edge coordinates avoids pairwise shape comparisons.
    """
    tables = Tables(spark, data_dir)
    areas = checkpoint(get_current_areas(tables))
    pair_key = ["dong_id_a", "dong_id_b"]
    edges = checkpoint(extract_outline_edges(areas, "dong_id"))
    edge_length_m = great_circle_m(*map(F.col, ("y1", "x1", "y2", "x2")))
    borders = (
        tiled_join(
            *(edges.withColumnRenamed("dong_id", column) for column in pair_key),
            EDGE_COORDINATES,
        )
        .filter(F.col("dong_id_a") < F.col("dong_id_b"))
        .groupBy(*pair_key)
        .agg(F.count("*").alias("shared_edges"), F.sum(edge_length_m).alias("border_m"))
    )
    stop_areas = checkpoint(match_stops_to_areas(get_current_stops(tables), areas))
    route_counts = (
        build_route_links(tables.current(ROUTE_STOPS))
        .join(stop_areas.toDF("from_stop_id", "from_area"), "from_stop_id")
        .join(stop_areas.toDF("to_stop_id", "to_area"), "to_stop_id")
        .groupBy(
            F.least("from_area", "to_area").alias(pair_key[0]),
            F.greatest("from_area", "to_area").alias(pair_key[1]),
        )
        .agg(F.count_distinct("rte_id").alias("linking_routes"))
    )
    return borders.join(route_counts, pair_key, "left").fillna(0, "linking_routes")
