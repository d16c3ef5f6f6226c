"""Proximity joins and clustering of points, using a 3D grid index over the unit sphere."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.sphere import metres_to_chord, great_circle_m, unit_vector
from ridelake.operators.graph import find_connected_components
from ridelake.operators.joins import tiled_join
from ridelake.runtime import checkpoint

_AXES = ("x", "y", "z")
_CUBE_COLUMNS = [f"cube_{axis}" for axis in _AXES]


def find_pairs_within(
    points: DataFrame, id_column: str, max_distance_m: float
) -> DataFrame:
    """Return every pair of points (``lat``, ``lon``) at most ``max_distance_m`` metres apart.

    Each pair has its two rows as structs ``a`` and ``b``, smaller id first, and their ``distance_m``. Points are
    compared only within the same or adjacent grid cubes, and skewed cubes are split across tasks.
    """
    vectors = points.withColumn("at", unit_vector(F.col("lat"), F.col("lon")))
    pairs = _find_close_pairs(
        checkpoint(vectors), id_column, metres_to_chord(max_distance_m), tiled_join
    )
    return pairs.withColumn(
        "distance_m", great_circle_m(*map(F.col, ("a.lat", "a.lon", "b.lat", "b.lon")))
    )


def cluster_by_distance(
    points: DataFrame, id_column: str, max_distance_m: float
) -> DataFrame:
    """Assign each point a ``cluster_id``: the smallest id reachable in hops of at most ``max_distance_m`` metres.

    Point pairs are never materialized, so a million co-located stops remain a million rows. Grid cubes are small
    enough that all points in a cube are neighbours. Two cubes are linked if their lowest-id points are neighbours.
    Otherwise their remaining points are compared in a tiled join, but only if their bounding boxes are in range.
    """
    max_chord = metres_to_chord(max_distance_m)
    position = F.col("at")
    indexed_points = checkpoint(
        points.select(
            id_column, unit_vector(F.col("lat"), F.col("lon")).alias("at")
        ).withColumns(_cube_indexes(position, max_chord / math.sqrt(3)))
    )

    def bbox_corner(agg_func: Callable[[Column], Column]) -> Column:
        return F.struct(*(agg_func(position[axis]).alias(axis) for axis in _AXES))

    cubes = checkpoint(
        indexed_points.groupBy(*_CUBE_COLUMNS).agg(
            F.min(id_column).alias("node"),
            F.min_by("at", id_column).alias("at"),
            bbox_corner(F.min).alias("low"),
            bbox_corner(F.max).alias("high"),
        )
    )
    a, b = F.col("a"), F.col("b")
    # Each cube has one representative point, so this join's fan-out is bounded for any input.
    candidate_pairs = checkpoint(
        _find_close_pairs(cubes, "node", 3 * max_chord, DataFrame.join)
        .filter(_box_distance(a["low"], a["high"], b["low"], b["high"]) <= max_chord)
        .withColumns(
            {
                "src": a["node"],
                "dst": b["node"],
                "linked": _distance(a["at"], b["at"]) <= max_chord,
            }
        )
    )

    def select_candidate_points(own: Column, other: Column, alias: str) -> DataFrame:
        unlinked = candidate_pairs.filter("NOT linked").select(
            "src", "dst", other, *(own[cube].alias(cube) for cube in _CUBE_COLUMNS)
        )
        cube_points = unlinked.join(
            indexed_points.select(*_CUBE_COLUMNS, "at").distinct(), _CUBE_COLUMNS
        )
        return cube_points.filter(
            _box_distance(position, position, other["low"], other["high"]) <= max_chord
        ).select("src", "dst", position.alias(alias))

    point_pairs = tiled_join(
        checkpoint(select_candidate_points(a, b, "here")),
        checkpoint(select_candidate_points(b, a, "there")),
        ["src", "dst"],
    )
    matched = point_pairs.filter(_distance(F.col("here"), F.col("there")) <= max_chord)
    roots = find_connected_components(
        candidate_pairs.filter("linked")
        .select("src", "dst")
        .union(matched.select("src", "dst"))
    )
    clusters = cubes.join(roots, "node", "left").select(
        *_CUBE_COLUMNS, F.coalesce("root", "node").alias("cluster_id")
    )
    return indexed_points.join(clusters, _CUBE_COLUMNS).select(id_column, "cluster_id")


def _find_close_pairs(
    vectors: DataFrame,
    id_column: str,
    max_chord: float,
    join_func: Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    side = 2 * max_chord
    indexed_points = vectors.select(F.struct("*").alias("b")).withColumns(
        _cube_indexes(F.col("b.at"), side)
    )
    probe_points = vectors.select(F.struct("*").alias("a"))
    for axis, cube in zip(_AXES, _CUBE_COLUMNS):
        min_index, max_index = (
            F.floor((F.col(f"a.at.{axis}") + offset) / side)
            for offset in (-max_chord, max_chord)
        )
        probe_points = probe_points.withColumn(
            cube, F.explode(F.sequence(min_index, max_index))
        )
    a, b = F.col("a"), F.col("b")
    is_close = (a[id_column] < b[id_column]) & (
        _distance(a["at"], b["at"]) <= max_chord
    )
    return (
        join_func(probe_points, indexed_points, _CUBE_COLUMNS)
        .filter(is_close)
        .select("a", "b")
    )


def _cube_indexes(position: Column, side: float) -> dict[str, Column]:
    return {
        cube: F.floor(position[axis] / side) for axis, cube in zip(_AXES, _CUBE_COLUMNS)
    }


def _norm(x: Column, y: Column, z: Column) -> Column:
    return F.sqrt(x * x + y * y + z * z)


def _distance(a: Column, b: Column) -> Column:
    return _norm(*(a[axis] - b[axis] for axis in _AXES))


def _box_distance(
    low: Column, high: Column, other_low: Column, other_high: Column
) -> Column:
    """Return the minimum distance between two axis-aligned bounding boxes."""
    return _norm(
        *(
            F.greatest(
                low[axis] - other_high[axis], other_low[axis] - high[axis], F.lit(0.0)
            )
            for axis in _AXES
        )
    )
