"""Overlap areas between two polygon layers, computed by joining edges without constructing intersections.

Along a meridian, the length shared by two polygons is -1/2 times the sum of the distances between every pair of
edges, one from each polygon, negated where the two run in opposite directions. Integrating over longitude gives the
intersection area. The result varies smoothly with the vertices, so coincident or nearly coincident borders need no
special handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions import geometry
from ridelake.functions.arithmetic import array_sum
from ridelake.operators.joins import tiled_join
from ridelake.runtime import checkpoint, run_with_metrics

_SMALLEST_CELL = 2.0**-20


def _ceil_power_of_two(value: Column) -> Column:
    return F.pow(F.lit(2), F.ceil(F.log2(F.greatest(value, F.lit(_SMALLEST_CELL)))))


def _explode_cell_indexes(low: Column, high: Column, size: Column) -> Column:
    return F.explode(F.sequence(F.floor(low / size), F.floor(high / size)))


def _compute_bounding_boxes(
    shapes: DataFrame, key: str
) -> tuple[DataFrame, list[float]]:
    """Return each shape's ``edges`` and bounding ``box``, along with the distinct grid cell sizes.

    Each box includes a ``cell`` size that covers its extent and a ``strip`` width that spans a few edges.
    """
    shape = F.col("shape")
    xs = geometry.ordinates(shape, "x")
    ys = geometry.ordinates(shape, "y")
    bounds = {
        "west": F.array_min(xs),
        "east": F.array_max(xs),
        "south": F.array_min(ys),
        "north": F.array_max(ys),
    }
    width = F.col("east") - F.col("west")
    height = F.col("north") - F.col("south")
    total_edge_width = array_sum(
        F.transform("edges", lambda edge: F.abs(edge.x2 - edge.x1))
    )
    sizes = {
        "cell": _ceil_power_of_two(F.greatest(width, height)),
        "strip": _ceil_power_of_two((total_edge_width + width) / F.size("edges")),
    }
    shape_boxes = (
        shapes.filter(F.size(shape) > 0)
        .withColumns(
            {"id": F.col(key), "edges": geometry.extract_edges(shape), **bounds}
        )
        .withColumns(sizes)
        .select(F.struct("id", *bounds, *sizes).alias("box"), "edges")
    )
    shape_boxes, metrics = run_with_metrics(
        checkpoint, shape_boxes, cells=F.collect_set("box.cell")
    )
    return shape_boxes, list(metrics["cells"])


def _assign_grid_cells(
    shape_boxes: DataFrame, side: str, other_side: str, other_cell_sizes: list[float]
) -> DataFrame:
    """Index each box in the grid of its own cell size and in the other layer's grids of equal or larger cell size."""
    box, cell_size = F.col(side), F.col("cell")
    probe_sizes = F.filter(
        F.lit(other_cell_sizes).cast("array<double>"), lambda size: size >= box.cell
    )
    boxes = shape_boxes.select(F.col("box").alias(side))
    return (
        boxes.select(side, F.lit(side).alias("host"), box.cell.alias("cell"))
        .union(boxes.select(side, F.lit(other_side), F.explode(probe_sizes)))
        .withColumn("cell_x", _explode_cell_indexes(box.west, box.east, cell_size))
        .withColumn("cell_y", _explode_cell_indexes(box.south, box.north, cell_size))
    )


def _split_edges_by_strip(
    pairs: DataFrame, shape_boxes: DataFrame, side: str
) -> DataFrame:
    """Return one side's edge segments in the longitude range that each pair shares.

    Edges are split at their own shape's strip boundaries and keyed by the wider of the pair's two strips.
    """
    a = F.col("a")
    b = F.col("b")
    box = F.col(side)
    strip_width = F.col("box.strip")
    x1, y1, x2, y2, strip_index = map(F.col, ("x1", "y1", "x2", "y2", "number"))
    segment = F.struct(
        F.greatest(F.least(x1, x2), strip_index * strip_width).alias("west"),
        F.least(F.greatest(x1, x2), (strip_index + 1) * strip_width).alias("east"),
        F.signum(x2 - x1).alias("direction"),
        x1,
        y1,
        ((y2 - y1) / (x2 - x1)).alias("slope"),
    )
    segments = (
        shape_boxes.select("box", F.inline("edges"))
        .filter(x1 != x2)
        .withColumn(
            "number",
            _explode_cell_indexes(F.least(x1, x2), F.greatest(x1, x2), strip_width),
        )
        .select("box.id", "number", segment.alias("part"))
    )
    shared_strips = _explode_cell_indexes(
        F.greatest(a.west, b.west), F.least(a.east, b.east), box.strip
    )
    wide_strip_index = F.floor(strip_index * box.strip / F.greatest(a.strip, b.strip))
    return (
        pairs.select("*", box.id.alias("id"), shared_strips.alias("number"))
        .join(segments.hint("merge"), ["id", "number"])
        .select(
            a.id.alias("a_id"),
            b.id.alias("b_id"),
            wide_strip_index.alias("strip"),
            F.col("part").alias(side),
        )
    )


def compute_overlaps(
    left: DataFrame, left_key: str, right: DataFrame, right_key: str
) -> DataFrame:
    """Return the keys and planar ``overlap`` area of each pair of shapes whose bounding boxes intersect.

    Shapes must be valid and oriented.
    """
    a, b = F.col("a"), F.col("b")
    (left_boxes, left_cell_sizes), (right_boxes, right_cell_sizes) = (
        _compute_bounding_boxes(left, left_key),
        _compute_bounding_boxes(right, right_key),
    )
    grids = _assign_grid_cells(
        left_boxes, "a", "b", right_cell_sizes
    ), _assign_grid_cells(right_boxes, "b", "a", left_cell_sizes)
    boxes_intersect = (
        (a.west < b.east)
        & (b.west < a.east)
        & (a.south < b.north)
        & (b.south < a.north)
    )
    candidates = tiled_join(*grids, ["host", "cell", "cell_x", "cell_y"])
    pairs = checkpoint(candidates.filter(boxes_intersect).select(a, b).distinct())

    west = F.greatest(a.west, b.west)
    east = F.least(a.east, b.east)
    dy_west, dy_east = (
        a.y1 - b.y1 + a.slope * (x - a.x1) - b.slope * (x - b.x1) for x in (west, east)
    )
    abs_dy_sum = F.abs(dy_west) + F.abs(dy_east)
    area_between = (
        (east - west)
        / 2
        * F.when(
            dy_west * dy_east < 0, (dy_west * dy_west + dy_east * dy_east) / abs_dy_sum
        ).otherwise(abs_dy_sum)
    )
    return (
        tiled_join(
            _split_edges_by_strip(pairs, left_boxes, "a"),
            _split_edges_by_strip(pairs, right_boxes, "b"),
            ["a_id", "b_id", "strip"],
        )
        .filter(west < east)
        .groupBy(F.col("a_id").alias(left_key), F.col("b_id").alias(right_key))
        .agg((F.sum(a.direction * b.direction * area_between) / -2).alias("overlap"))
    )
