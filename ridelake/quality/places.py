"""Geospatial audits of master data: link lengths against stop coordinates, and area codes against boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.feeds import BOUNDARIES, RETIRED_AREA_CODES, ROUTE_STOPS
from ridelake.functions.calendar import adjacent_snapshot, is_in_dates
from ridelake.functions.casts import recode
from ridelake.functions.sphere import great_circle_m
from ridelake.geo.stops import get_current_stops
from ridelake.operators.courses import SECTION_KEY, build_route_links
from ridelake.operators.joins import join_lookup, tiled_join
from ridelake.operators.shapes import (
    EDGE_COORDINATES,
    extract_outline_edges,
    select_parseable_shapes,
)
from ridelake.runtime import checkpoint
from ridelake.sources.tables import Tables

# A link may be this much shorter than the great-circle distance, since stop coordinates mark the sign, not the road.
POSITION_TOLERANCE_M = 50


def link_length_audit(
    spark: SparkSession, data_dir: str, tolerance_m: float = POSITION_TOLERANCE_M
) -> DataFrame:
    """Find current links that lack a valid length or stop coordinates, or are shorter than a straight line."""
    tables = Tables(spark, data_dir)
    stops = checkpoint(
        get_current_stops(tables).filter("located").select("stop_id", "lat", "lon")
    )
    links = build_route_links(tables.current(ROUTE_STOPS))
    for prefix in ("from", "to"):
        links = join_lookup(
            links,
            stops.toDF(*(f"{prefix}_{name}" for name in stops.columns)),
            f"{prefix}_stop_id",
        )
    reported_length = F.col("lnkg_len")
    straight_distance = F.col("straight_m")
    problem = (
        F.when(reported_length.isNull() | (reported_length < 0), "no_length")
        .when(straight_distance.isNull(), "unplaced_stop")
        .when(reported_length < straight_distance - tolerance_m, "too_short")
    )
    coordinates = [F.col(name) for name in ("from_lat", "from_lon", "to_lat", "to_lon")]
    has_coordinates = F.col("from_lat").isNotNull() & F.col("to_lat").isNotNull()
    return (
        links.withColumn(
            "straight_m", F.when(has_coordinates, great_circle_m(*coordinates))
        )
        .select("rte_id", "stop_seq", *SECTION_KEY, reported_length, straight_distance)
        .withColumn("problem", problem)
        .dropna(subset="problem")
    )


def area_code_succession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the area codes retired by each boundary release, their successors, and whether they are already mapped.

    The successor is the newly added area sharing the most edges with the retired one, with ties broken by lowest id;
    null if none shares an edge. A successor that is not ``mapped`` is a candidate for ``RETIRED_AREA_CODES``.
    """
    tables = Tables(spark, data_dir)
    releases = tables.run_dates(BOUNDARIES)
    areas = tables.settled(BOUNDARIES).select(
        "dt", "dong_id", "geom_type", "coordinates"
    )
    current = areas.filter(is_in_dates("dt", releases[1:]))
    prior = areas.filter(is_in_dates("dt", releases[:-1])).withColumn(
        "dt", adjacent_snapshot(F.col("dt"), releases, 1)
    )

    def find_unmatched(release: DataFrame, other: DataFrame, id_col: str) -> DataFrame:
        unmatched_df = release.join(
            other.select("dt", "dong_id"), ["dt", "dong_id"], "left_anti"
        )
        return checkpoint(unmatched_df.withColumnRenamed("dong_id", id_col))

    def get_edges(features: DataFrame, id_col: str) -> DataFrame:
        return checkpoint(
            extract_outline_edges(
                select_parseable_shapes(features, "dt", id_col), "dt", id_col
            )
        )

    retired = find_unmatched(prior, current, "retired_id")
    added = find_unmatched(current, prior, "successor_id")
    successors = (
        tiled_join(
            get_edges(retired, "retired_id"),
            get_edges(added, "successor_id"),
            ["dt", *EDGE_COORDINATES],
        )
        .groupBy("dt", "retired_id", "successor_id")
        .count()
        .groupBy("dt", "retired_id")
        .agg(
            F.min_by("successor_id", F.struct(-F.col("count"), "successor_id")).alias(
                "successor_id"
            ),
            F.max("count").alias("shared_edges"),
        )
    )
    return (
        retired.select("dt", "retired_id")
        .join(successors, ["dt", "retired_id"], "left")
        .fillna(0, "shared_edges")
        .withColumn(
            "mapped",
            recode(F.col("retired_id"), RETIRED_AREA_CODES).eqNullSafe(
                F.col("successor_id")
            ),
        )
    )
