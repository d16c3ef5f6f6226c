"""Parse shapes, extract their edges and find edge intersections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions import geometry
from ridelake.operators.joins import tiled_join
from ridelake.operators.projection import with_pushdown_barrier
from ridelake.runtime import checkpoint

# Point-on-line tolerance in degrees. Decimal coordinates have a rounding error of about 1e-14 as doubles.
ON_LINE_TOLERANCE = 1e-12

EDGE_COORDINATES = ["x1", "y1", "x2", "y2"]

_MIN_CELL_SIZE = 1000 * ON_LINE_TOLERANCE
_EDGE_COLUMNS = ("edge_no", "ring", *EDGE_COORDINATES, "dx", "dy", "length")
_Edge = dict[str, Column]


def parse_boundary_shape() -> Column:
    """Parse the shape of a boundary row, returning null if it is malformed."""
    return geometry.parse_shape(F.col("geom_type"), F.col("coordinates"))


def select_parseable_shapes(features: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``columns`` and the cleaned ``shape`` of each feature whose geometry can be parsed."""
    parsed = with_pushdown_barrier(
        features.select(*columns, parse_boundary_shape().alias("shape")), ["shape"]
    )
    return parsed.filter("shape IS NOT NULL").withColumn(
        "shape", geometry.clean_shape(F.col("shape"))
    )


def extract_outline_edges(shapes: DataFrame, *key: str) -> DataFrame:
    """Return each cleaned shape's distinct edges, smaller endpoint first, so shared borders match by equality."""
    endpoints = [
        F.struct(F.col(f"x{end}").alias("x"), F.col(f"y{end}").alias("y"))
        for end in (1, 2)
    ]
    return (
        shapes.select(*key, F.inline(geometry.extract_edges(F.col("shape"))))
        .select(
            *key, F.least(*endpoints).alias("low"), F.greatest(*endpoints).alias("high")
        )
        .select(*key, "low.*", "high.*")
        .toDF(*key, *EDGE_COORDINATES)
        .distinct()
    )


def find_edge_intersections(shapes: DataFrame, key: str) -> DataFrame:
    """Find every point in an edge's interior where another edge of the same shape crosses it or has a vertex.

    Returns the shape's unique ``key``, the intersected edge's ``edge_no`` and ``ring``, the point's ``x`` and ``y``,
    ``other_ring`` and ``crosses_own_ring``. Only nearby edges are compared, so a coastline with a million vertices
    takes a few million comparisons, distributed across the cluster.
    """
    edge, other = (
        {name: F.col(f"{side}.{name}") for name in _EDGE_COLUMNS}
        for side in ("edge", "other")
    )
    is_crossing = _separates(edge, other) & _separates(other, edge)

    def intersection_coordinate(axis: str) -> Column:
        # Order the operands by edge number so both crossing edges get bit-identical coordinates.
        return (
            F.when(~F.col("crossing"), other[f"{axis}1"])
            .when(edge["edge_no"] < other["edge_no"], _intersection(edge, other, axis))
            .otherwise(_intersection(other, edge, axis))
            .alias(axis)
        )

    crosses_own_ring = (F.col("crossing") & (edge["ring"] == other["ring"])).alias(
        "crosses_own_ring"
    )
    return (
        find_candidate_edge_pairs(shapes, key)
        .selectExpr(key, "stack(2, edge, other, other, edge) AS (edge, other)")
        .filter(is_crossing | _starts_inside(other, edge))
        .withColumns({"crossing": is_crossing, "other_ring": other["ring"]})
        .select(
            key,
            edge["edge_no"],
            edge["ring"],
            intersection_coordinate("x"),
            intersection_coordinate("y"),
            "other_ring",
            crosses_own_ring,
        )
        .distinct()
    )


def find_candidate_edge_pairs(shapes: DataFrame, key: str) -> DataFrame:
    """Return pairs ``edge`` and ``other`` from the same shape whose bounding boxes intersect.

    Each pair appears at least once, in either order. Each edge is indexed at the finest grid level whose cells fit
    it, and probes that level and the coarser ones its shape uses. Short edges are therefore compared with nearby
    long edges without all being compared with each other in a large cell.
    """
    cell_size, edge = F.col("size"), F.col("edge")

    def get_cell_size(segment: Column) -> Column:
        extent = F.greatest(
            F.abs(segment["x2"] - segment["x1"]),
            F.abs(segment["y2"] - segment["y1"]),
            F.lit(_MIN_CELL_SIZE),
        )
        return F.pow(F.lit(4), F.ceil(F.log(4.0, extent)))

    def explode_cell_indexes(axis: str) -> Column:
        return F.explode(
            F.sequence(
                *(F.floor(bound / cell_size) for bound in _padded_bounds("edge", axis))
            )
        )

    def bounds_overlap(axis: str) -> Column:
        (low, high), (other_low, other_high) = _padded_bounds(
            "edge", axis
        ), _padded_bounds("other", axis)
        return (low <= other_high) & (other_low <= high)

    edges = checkpoint(
        with_pushdown_barrier(
            shapes.select(key, geometry.extract_edges(F.col("shape")).alias("edges")),
            ["edges"],
        )
        .withColumn("sizes", F.array_distinct(F.transform("edges", get_cell_size)))
        .select(key, "sizes", F.posexplode("edges").alias("edge_no", "edge"))
        .selectExpr(
            key,
            "sizes",
            "edge_no",
            "edge.*",
            "edge.x2 - edge.x1 AS dx",
            "edge.y2 - edge.y1 AS dy",
        )
        .withColumn("length", F.hypot("dx", "dy"))
        .select(key, "sizes", F.struct(*_EDGE_COLUMNS).alias("edge"))
        .withColumn("own_size", get_cell_size(edge))
    )
    join_keys = [key, "size", "cell_x", "cell_y"]

    def assign_cells(df: DataFrame, alias: str) -> DataFrame:
        df = df.withColumn("cell_x", explode_cell_indexes("x")).withColumn(
            "cell_y", explode_cell_indexes("y")
        )
        return df.select(*join_keys, edge.alias(alias))

    indexed_edges = assign_cells(edges.withColumnRenamed("own_size", "size"), "edge")
    probe_edges = assign_cells(
        edges.withColumn("size", F.explode("sizes")).filter(
            cell_size >= F.col("own_size")
        ),
        "other",
    )
    boxes_intersect = (
        (edge["edge_no"] != F.col("other.edge_no"))
        & bounds_overlap("x")
        & bounds_overlap("y")
    )
    return (
        tiled_join(indexed_edges, probe_edges, join_keys)
        .filter(boxes_intersect)
        .select(key, "edge", "other")
    )


def _padded_bounds(edge_column: str, axis: str) -> tuple[Column, Column]:
    endpoints = f"{edge_column}.{axis}1", f"{edge_column}.{axis}2"
    return (
        F.least(*endpoints) - ON_LINE_TOLERANCE,
        F.greatest(*endpoints) + ON_LINE_TOLERANCE,
    )


def _signed_distance(line: _Edge, x: Column, y: Column) -> Column:
    """Return the signed distance from a point to the line through an edge, positive on its left."""
    return (line["dx"] * (y - line["y1"]) - line["dy"] * (x - line["x1"])) / line[
        "length"
    ]


def _endpoint_distances(line: _Edge, edge: _Edge) -> tuple[Column, Column]:
    return _signed_distance(line, edge["x1"], edge["y1"]), _signed_distance(
        line, edge["x2"], edge["y2"]
    )


def _separates(line: _Edge, edge: _Edge) -> Column:
    distances = _endpoint_distances(line, edge)
    return (F.least(*distances) < -ON_LINE_TOLERANCE) & (
        F.greatest(*distances) > ON_LINE_TOLERANCE
    )


def _intersection(line: _Edge, edge: _Edge, axis: str) -> Column:
    start_distance, end_distance = _endpoint_distances(line, edge)
    return (
        edge[f"{axis}1"]
        + F.try_divide(start_distance, start_distance - end_distance) * edge[f"d{axis}"]
    )


def _starts_inside(edge: _Edge, other: _Edge) -> Column:
    projection = (
        other["dx"] * (edge["x1"] - other["x1"])
        + other["dy"] * (edge["y1"] - other["y1"])
    ) / other["length"]
    on_line = (
        F.abs(_signed_distance(other, edge["x1"], edge["y1"])) <= ON_LINE_TOLERANCE
    )
    return (
        on_line
        & (projection > ON_LINE_TOLERANCE)
        & (projection < other["length"] - ON_LINE_TOLERANCE)
    )
