"""Polygonize crossing, touching or overlapping rings into simple loops, in time linear in the number of edges."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise, product

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ridelake.operators.shapes import ON_LINE_TOLERANCE
from ridelake.runtime import pickle_module_by_value

Point = tuple[float, float]
Segment = tuple[Point, Point]


def polygonize_edges(edges: Column, cuts: Column) -> Column:
    """Split numbered edges at their intersection points (``cuts``) and return the boundary loops of the faces.

    Each loop has its face on the left. ``piece`` is a negative id for the connected component. A face is
    ``filled`` if an odd number of the component's edges separate it from the outer face.
    """
    return_type = DataType.fromDDL(
        "array<struct<piece: int, filled: boolean, points: array<struct<x: double, y: double>>>>"
    )
    arrow_type = to_arrow_type(return_type)

    def polygonize_batch(edge_lists: pa.Array, cut_lists: pa.Array) -> pa.Array:
        boundaries = (
            _extract_boundary_segments(shape_edges.as_py(), shape_cuts.as_py())
            for shape_edges, shape_cuts in zip(edge_lists, cut_lists)
        )
        return pa.array(
            [list(_extract_loops(segments)) for segments in boundaries], arrow_type
        )

    pickle_module_by_value(__name__)
    return F.arrow_udf(polygonize_batch, return_type).asNondeterministic()(edges, cuts)


def _extract_boundary_segments(
    edges: Iterable[dict], cuts: Iterable[dict] | None
) -> list[Segment]:
    """Split edges at their intersection points and keep the segments that occur an odd number of times."""
    snap_grid: dict[tuple[int, int], Point] = {}

    def snap_point(point: Point) -> Point:
        column = round(point[0] / ON_LINE_TOLERANCE)
        row = round(point[1] / ON_LINE_TOLERANCE)
        nearby_points = (
            snap_grid.get(cell)
            for cell in product(range(column - 1, column + 2), range(row - 1, row + 2))
        )
        return snap_grid.setdefault(
            (column, row), next(filter(None, nearby_points), point)
        )

    cuts_by_edge = defaultdict(list)
    for cut in cuts or ():
        cuts_by_edge[cut["edge_no"]].append((cut["x"], cut["y"]))
    segments: set[Segment] = set()
    for edge in edges:
        start, end = (edge["x1"], edge["y1"]), (edge["x2"], edge["y2"])
        vertices = [
            start,
            *sorted(
                cuts_by_edge[edge["edge_no"]], key=lambda point: math.dist(start, point)
            ),
            end,
        ]
        for a, b in pairwise(map(snap_point, vertices)):
            if a != b:
                segments ^= {(min(a, b), max(a, b))}
    return sorted(segments)


def _extract_loops(segments: list[Segment]) -> Iterator[tuple[int, bool, list[Point]]]:
    """Two-colour each component's faces and yield their loops, starting from the outer face (smallest signed area)."""
    walks = sorted(_trace_faces(segments), key=_signed_area)
    face_left_of = {
        half_edge: face
        for face, walk in enumerate(walks)
        for half_edge in pairwise(walk)
    }
    visited: set[int] = set()
    for outer_face in range(len(walks)):
        stack = [(outer_face, False)]
        while stack:
            face, filled = stack.pop()
            if face not in visited:
                visited.add(face)
                stack += [
                    (face_left_of[b, a], not filled) for a, b in pairwise(walks[face])
                ]
                yield from (
                    (-1 - outer_face, filled, loop)
                    for loop in _split_into_simple_loops(walks[face])
                )


def _trace_faces(segments: list[Segment]) -> Iterator[list[Point]]:
    """Trace face boundaries by traversing every segment in both directions, always taking the sharpest left turn."""
    adjacency = defaultdict(list)
    for a, b in segments:
        adjacency[a].append(b)
        adjacency[b].append(a)
    next_vertex = {}
    for vertex, neighbours in adjacency.items():
        neighbours.sort(
            key=lambda point: math.atan2(point[1] - vertex[1], point[0] - vertex[0])
        )
        next_vertex.update(
            {(origin, vertex): neighbours[i - 1] for i, origin in enumerate(neighbours)}
        )
    for half_edge in list(next_vertex):
        walk = [half_edge[0]]
        while half_edge in next_vertex:
            walk.append(half_edge[1])
            half_edge = (half_edge[1], next_vertex.pop(half_edge))
        if len(walk) > 1:
            yield walk


def _split_into_simple_loops(walk: list[Point]) -> Iterator[list[Point]]:
    """Split a closed walk into loops with no repeated vertices."""
    path: dict[Point, None] = {}
    for point in walk:
        if point in path:
            loop = [point]
            while point in path:
                loop.append(path.popitem()[0])
            yield loop[::-1]
        path[point] = None


def _signed_area(walk: list[Point]) -> float:
    x, y = walk[0]
    return (
        sum(
            (a[0] - x) * (b[1] - y) - (b[0] - x) * (a[1] - y) for a, b in pairwise(walk)
        )
        / 2
    )
