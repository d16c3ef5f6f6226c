"""Planar geometry on nested arrays.

A *shape* is an array of polygons, a polygon is an array of rings (exterior first), and a ring is an array of
``struct<x, y>`` points with longitude as x. Pass plain columns or lambda variables to these functions: arguments
are referenced inside lambdas, where Spark would re-evaluate a derived expression for every point.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelake.functions.arithmetic import array_sum, is_finite
from ridelake.functions.json_text import parse_json_strict

SHAPE_TYPE = "array<array<array<struct<x: double, y: double>>>>"

# A ring whose absolute area is at most this many square degrees is degenerate and has no winding order.
DEGENERATE_AREA_THRESHOLD = 1e-10


def parse_shape(geom_type: Column, coordinates: Column) -> Column:
    """Parse a GeoJSON Polygon or MultiPolygon. Return null for other types or if any part is empty or malformed."""
    is_polygon = geom_type == "Polygon"
    polygons_json = F.when(is_polygon, F.concat(F.lit("["), coordinates, F.lit("]")))
    polygons_json = polygons_json.when(geom_type == "MultiPolygon", coordinates)

    def nonempty_forall(items: Column, predicate: Callable[[Column], Column]) -> Column:
        return (F.size(items) > 0) & F.forall(items, predicate)

    def is_point(coords: Column) -> Column:
        return (F.size(coords) == 2) & F.forall(coords, is_finite)

    def to_point(coords: Column) -> Column:
        return F.struct(coords[0].alias("x"), coords[1].alias("y"))

    def to_shape(polygons: Column) -> Column:
        is_valid = nonempty_forall(
            polygons,
            lambda rings: nonempty_forall(
                rings, lambda ring: nonempty_forall(ring, is_point)
            ),
        )
        matches_type = ~is_polygon | (F.size(polygons) == 1)
        return F.when(
            is_valid & matches_type,
            map_rings(polygons, lambda ring, _: F.transform(ring, to_point)),
        )

    return parse_json_strict(
        polygons_json, "array<array<array<array<double>>>>", to_shape
    )


def map_rings(shape: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply ``func(ring, ring_no)`` to every ring, preserving the nesting. Ring 0 is a polygon's exterior."""
    return F.transform(shape, lambda rings: F.transform(rings, func))


def sum_over_rings(shape: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Sum ``func(ring, ring_no)`` over all rings of a shape, as a double."""
    return array_sum(F.flatten(map_rings(shape, func)))


def remove_repeated_points(ring: Column) -> Column:
    """Remove consecutive duplicate points from a ring."""
    return F.filter(ring, lambda point, i: ~point.eqNullSafe(F.get(ring, i - 1)))


def is_closed(ring: Column) -> Column:
    return ring[0] == F.element_at(ring, -1)


def clean_shape(shape: Column) -> Column:
    """Remove consecutive duplicate points and close every ring."""

    def clean_ring(ring: Column, _: Column) -> Column:
        points = remove_repeated_points(ring)
        return F.when(is_closed(ring), points).otherwise(
            F.concat(points, F.array(ring[0]))
        )

    return map_rings(shape, clean_ring)


def signed_area(ring: Column) -> Column:
    """Compute the signed area of a closed ring with the shoelace formula; counter-clockwise is positive.

    Coordinates are taken relative to the first point to preserve precision for small rings far from the origin.
    """
    x0, y0 = ring[0]["x"], ring[0]["y"]

    def cross_product(point: Column, i: Column) -> Column:
        previous = ring[F.greatest(i - 1, F.lit(0))]
        return (previous["x"] - x0) * (point["y"] - y0) - (point["x"] - x0) * (
            previous["y"] - y0
        )

    return array_sum(F.transform(ring, cross_product)) / 2


def is_flat(ring: Column) -> Column:
    return F.abs(signed_area(ring)) <= DEGENERATE_AREA_THRESHOLD


def has_wrong_winding(ring: Column, ring_no: Column) -> Column:
    """Check whether a closed ring is a clockwise exterior or a counter-clockwise hole."""
    return signed_area(ring) * _ring_sign(ring_no) < -DEGENERATE_AREA_THRESHOLD


def orient_shape(shape: Column) -> Column:
    """Orient a cleaned shape so that exteriors are counter-clockwise and holes are clockwise."""
    return map_rings(
        shape,
        lambda ring, i: F.when(has_wrong_winding(ring, i), F.reverse(ring)).otherwise(
            ring
        ),
    )


def planar_area(shape: Column) -> Column:
    """Return a cleaned shape's area in square degrees (exteriors minus holes), regardless of winding order."""
    return sum_over_rings(
        shape, lambda ring, i: F.abs(signed_area(ring)) * _ring_sign(i)
    )


def ordinates(shape: Column, axis: str) -> Column:
    """Return all ``x`` or all ``y`` values of a shape."""
    return F.flatten(F.flatten(shape))[axis]


def extract_edges(shape: Column) -> Column:
    """Return a cleaned shape's edges as ``struct<ring, x1, y1, x2, y2>``, numbering rings across all polygons."""

    def extract_ring_edges(ring: Column, ring_index: Column) -> Column:
        def build_edge(end: Column, i: Column) -> Column:
            coords = {
                "x1": ring[i]["x"],
                "y1": ring[i]["y"],
                "x2": end["x"],
                "y2": end["y"],
            }
            return F.struct(
                ring_index.alias("ring"),
                *(value.alias(name) for name, value in coords.items()),
            )

        return F.transform(F.slice(ring, 2, F.size(ring)), build_edge)

    return F.flatten(F.transform(F.flatten(shape), extract_ring_edges))


def to_wkt(shape: Column, as_polygon: Column | None = None) -> Column:
    """Serialize a shape as a WKT MULTIPOLYGON, or as a POLYGON if ``as_polygon`` is true and it has exactly one."""

    def format_list(items: Column, formatter: Callable[[Column], Column]) -> Column:
        return F.array_join(F.transform(items, formatter), ", ")

    def add_parens(text: Column) -> Column:
        return F.concat(F.lit("("), text, F.lit(")"))

    def format_point(point: Column) -> Column:
        return F.concat_ws(" ", point["x"].cast("string"), point["y"].cast("string"))

    polygons = format_list(
        shape,
        lambda rings: add_parens(
            format_list(rings, lambda ring: add_parens(format_list(ring, format_point)))
        ),
    )
    wkt = F.when(F.size(shape) == 0, "MULTIPOLYGON EMPTY")
    if as_polygon is not None:
        wkt = wkt.when(
            as_polygon & (F.size(shape) == 1), F.concat(F.lit("POLYGON "), polygons)
        )
    return wkt.otherwise(F.concat(F.lit("MULTIPOLYGON "), add_parens(polygons)))


def from_wkt(wkt: Column) -> Column:
    """Parse a POLYGON or MULTIPOLYGON in the format written by :func:`to_wkt` into a shape."""
    body = F.replace(F.regexp_replace(wkt, r"\A\w+ ", ""), F.lit("EMPTY"), F.lit("()"))
    body_json = F.translate(
        F.regexp_replace(body, r"([^ (),]++) ([^ (),]++)", '{"x":$1,"y":$2}'),
        "()",
        "[]",
    )
    polygons = F.when(
        wkt.startswith("POLYGON"), F.concat(F.lit("["), body_json, F.lit("]"))
    ).otherwise(body_json)
    return F.from_json(polygons, SHAPE_TYPE)


def _ring_sign(ring_no: Column) -> Column:
    return F.when(ring_no == 0, 1).otherwise(-1)
