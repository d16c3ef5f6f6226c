"""Build valid polygons from rings that cross, touch, overlap or contain each other.

A shape's interior is defined by the even-odd rule. Spark finds the rings that intersect themselves or another ring,
and only those are polygonized in Python. Nesting of the resulting loops and the non-intersecting rings is resolved
with a join, so the cost is near linear in the number of edges regardless of how many rings a shape has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions import geometry
from ridelake.operators.containment import find_containing_areas
from ridelake.operators.shapes import find_edge_intersections
from ridelake.operators.untangle import polygonize_edges
from ridelake.runtime import checkpoint


def make_valid(shapes: DataFrame, key: str) -> DataFrame:
    """Replace each cleaned ``shape`` with oriented, valid polygons of the same region; ``key`` must be unique."""
    shapes = checkpoint(shapes)
    polygons = _assemble_polygons(checkpoint(_extract_loops(shapes, key)), key)
    repaired = polygons.groupBy(key).agg(
        F.sort_array(F.collect_list("rings")).alias("shape")
    )
    result = (
        shapes.drop("shape")
        .join(repaired, key, "left")
        .withColumn("shape", F.coalesce("shape", F.array()))
    )
    return result.select(*shapes.columns)


def find_self_intersections(shapes: DataFrame, key: str) -> DataFrame:
    """Return the ``rings`` that intersect themselves or another, with their ``edges`` and ``cuts``, per affected shape."""
    cuts = checkpoint(find_edge_intersections(shapes, key))
    edges = shapes.select(
        key,
        F.posexplode(geometry.extract_edges(F.col("shape"))).alias("edge_no", "edge"),
    )
    edges = edges.select(key, "edge_no", "edge.*")
    shared_vertices = edges.groupBy(key, "x1", "y1").count().filter("count > 1")
    intersecting_rings = edges.join(shared_vertices, [key, "x1", "y1"], "semi").select(
        key, "ring"
    )
    intersecting_rings = intersecting_rings.union(
        cuts.select(key, F.explode(F.array("ring", "other_ring")))
    )
    return (
        edges.join(intersecting_rings.distinct(), [key, "ring"], "semi")
        .groupBy(key)
        .agg(
            F.collect_set("ring").alias("rings"),
            F.collect_list(F.struct(*edges.columns[1:])).alias("edges"),
        )
        .join(
            cuts.groupBy(key).agg(
                F.collect_list(F.struct("edge_no", "x", "y")).alias("cuts")
            ),
            key,
            "left",
        )
    )


def _extract_loops(shapes: DataFrame, key: str) -> DataFrame:
    """Return the ``points`` of each simple loop in both orientations, identified by a ``loop`` struct.

    A non-intersecting ring is its own connected component (``piece``).
    """
    points = F.col("points")
    intersections = checkpoint(find_self_intersections(shapes, key))
    isolated_rings = (
        shapes.select(key, F.posexplode(F.flatten("shape")).alias("piece", "points"))
        .join(
            intersections.select(key, F.explode("rings").alias("piece")),
            [key, "piece"],
            "anti",
        )
        .withColumn("points", F.explode(F.array(points, F.reverse(points))))
        .select(
            key, "piece", (geometry.signed_area(points) > 0).alias("filled"), "points"
        )
    )
    polygonized = intersections.withColumn(
        "loops", polygonize_edges(F.col("edges"), F.col("cuts"))
    ).select(key, F.inline("loops"))
    loop = F.struct(
        geometry.signed_area(points).alias("area"),
        "piece",
        "filled",
        F.slice(points, 1, 2).alias("edge"),
    )
    return (
        isolated_rings.union(polygonized)
        .select(key, loop.alias("loop"), points)
        .filter("loop.area != 0")
    )


def _assemble_polygons(loops: DataFrame, key: str) -> DataFrame:
    """Return the ``rings`` of each polygon: its counter-clockwise exterior ring, followed by its holes."""
    loop = F.col("loop")
    enclosing_loop = F.col("around")
    is_ccw = F.col("loop.area") > 0
    midpoint = [
        ((loop.edge[0][axis] + loop.edge[1][axis]) / 2).alias(name)
        for axis, name in zip("xy", ("lon", "lat"))
    ]
    outlines = loops.filter(is_ccw).select(
        key, loop.alias("around"), F.array(F.array("points")).alias("shape")
    )
    probes = loops.filter(~is_ccw).select(key, loop, *midpoint)
    nesting = checkpoint(find_containing_areas(probes, "loop", outlines, "around", key))

    # Even-odd rule: a component's fill is inverted if it lies in filled faces of an odd number of other components.
    inverted = checkpoint(
        nesting.filter(loop.piece != enclosing_loop.piece)
        .groupBy(key, loop, enclosing_loop.piece)
        .agg(F.min(enclosing_loop).filled.alias("filled"))
        .groupBy(key, loop)
        .agg((F.count_if("filled") % 2 == 1).alias("inverted"))
        .filter("inverted")
        .select(key, "loop.piece", "inverted")
        .distinct()
    )

    def filter_boundary_loops(df: DataFrame, loop_column: str) -> DataFrame:
        flagged = df.withColumn("piece", F.col(loop_column).piece).join(
            inverted, [key, "piece"], "left"
        )
        return flagged.filter(F.col(loop_column).filled == F.col("inverted").isNull())

    exteriors = (
        filter_boundary_loops(nesting, "around")
        .groupBy(key, loop)
        .agg(F.min(enclosing_loop).alias("around"))
    )
    orphan_hole_error = F.raise_error(
        F.format_string(
            "a hole of shape %s lies in no exterior", F.col(key).cast("string")
        )
    )
    return (
        filter_boundary_loops(loops, "loop")
        .join(exteriors, [key, "loop"], "left")
        .groupBy(
            key,
            F.when(is_ccw, loop).otherwise(
                F.coalesce(enclosing_loop, orphan_hole_error)
            ),
        )
        .agg(
            F.sort_array(F.collect_list(F.struct(~is_ccw, "points"))).points.alias(
                "rings"
            )
        )
    )
