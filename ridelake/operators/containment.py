"""Point-in-polygon spatial join using two equi-joins and a count, with neither side held in memory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions import geometry
from ridelake.functions.arithmetic import array_sum
from ridelake.operators.joins import tiled_join
from ridelake.runtime import checkpoint, run_with_metrics

_MIN_CELL_SIZE = 2.0**-10
_MIN_BAND_SIZE = 1e-9


def find_containing_areas(
    points: DataFrame,
    point_id_col: str,
    areas: DataFrame,
    area_id_col: str,
    *join_keys: str,
) -> DataFrame:
    """Return the id pairs of each point (``lon``, ``lat``) and each area whose cleaned ``shape`` contains it.

    Uses ray casting: a point is inside if an eastward ray crosses the area's rings an odd number of times. Points
    and areas are compared only if they match on ``join_keys``.

    Candidate areas come from a multi-resolution grid index. Each area is indexed at the resolution where its
    bounding box covers a few cells, so large areas cost no more than small ones. A point is then tested only
    against the edges that overlap its latitude band, so long boundaries cost little more than short ones. Cells
    with many points and many areas are split across tasks.
    """
    shape = F.col("shape")
    lon = F.col("lon")
    lat = F.col("lat")
    cell_size = F.col("cell")
    band_height = F.col("band_height")

    def clamp_degrees(degrees: Column, limit: int) -> Column:
        return F.least(F.greatest(degrees, F.lit(-limit)), F.lit(limit))

    def explode_indexes(low: Column, high: Column, size: Column) -> Column:
        return F.explode(F.sequence(F.floor(low / size), F.floor(high / size)))

    xs = geometry.ordinates(shape, "x")
    ys = geometry.ordinates(shape, "y")
    half_extent = (
        F.greatest(F.col("east") - F.col("west"), F.col("north") - F.col("south")) / 2
    )
    total_edge_height = array_sum(
        F.transform("edges", lambda edge: F.abs(edge["y2"] - edge["y1"]))
    )
    area_boxes = areas.select(
        *join_keys,
        area_id_col,
        geometry.extract_edges(shape).alias("edges"),
        clamp_degrees(F.array_min(xs), 180).alias("west"),
        clamp_degrees(F.array_max(xs), 180).alias("east"),
        clamp_degrees(F.array_min(ys), 90).alias("south"),
        clamp_degrees(F.array_max(ys), 90).alias("north"),
    ).withColumns(
        {
            "cell": F.pow(
                F.lit(4),
                F.round(F.log(4.0, F.greatest(half_extent, F.lit(_MIN_CELL_SIZE)))),
            ),
            "band_height": F.greatest(
                F.try_divide(2 * total_edge_height, F.size("edges")),
                F.lit(_MIN_BAND_SIZE),
            ),
        }
    )
    area_boxes, metrics = run_with_metrics(
        checkpoint, area_boxes, cells=F.collect_set("cell")
    )

    area_cells = (
        area_boxes.drop("edges")
        .withColumn("cell_x", explode_indexes(F.col("west"), F.col("east"), cell_size))
        .withColumn(
            "cell_y", explode_indexes(F.col("south"), F.col("north"), cell_size)
        )
    )
    x = clamp_degrees(lon, 180)
    y = clamp_degrees(lat, 90)
    cell_sizes = F.lit(list(metrics["cells"])).cast("array<double>")
    point_cells = checkpoint(
        points.select(*join_keys, point_id_col, "lon", "lat")
    ).withColumn("cell", F.explode(cell_sizes))
    point_cells = point_cells.withColumns(
        {"cell_x": F.floor(x / cell_size), "cell_y": F.floor(y / cell_size)}
    )
    candidates = (
        tiled_join(point_cells, area_cells, [*join_keys, "cell", "cell_x", "cell_y"])
        .filter(
            x.between(F.col("west"), F.col("east"))
            & y.between(F.col("south"), F.col("north"))
        )
        .select(
            *join_keys,
            point_id_col,
            "lon",
            "lat",
            area_id_col,
            F.floor(lat / band_height).alias("band"),
        )
    )
    x1, y1, x2, y2 = map(F.col, ("x1", "y1", "x2", "y2"))
    banded_edges = (
        area_boxes.select(*join_keys, area_id_col, "band_height", F.inline("edges"))
        .filter(y1 != y2)
        .withColumn(
            "band", explode_indexes(F.least(y1, y2), F.greatest(y1, y2), band_height)
        )
    )
    # Force a sort-merge join: Spark estimates the exploded edges' size from the source shapes and would
    # broadcast far too many rows.
    return (
        candidates.join(banded_edges.hint("merge"), [*join_keys, area_id_col, "band"])
        .filter(
            ((y1 > lat) != (y2 > lat))
            & (lon < x1 + F.try_divide((lat - y1) * (x2 - x1), y2 - y1))
        )
        .groupBy(*join_keys, point_id_col, area_id_col)
        .agg((F.count("*") % 2 == 1).alias("inside"))
        .filter("inside")
        .drop("inside")
    )
