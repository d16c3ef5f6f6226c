"""Unoptimized pure-Python geometry, used as a reference implementation for the Spark expressions."""

from __future__ import annotations

import json
import re
from itertools import combinations, pairwise


def parse_wkt(text: str) -> list:
    """Parse a WKT POLYGON or MULTIPOLYGON into a list of polygons, each a list of rings."""
    geom_type, body = text.split(" ", 1)
    if body == "EMPTY":
        return []
    coordinates = json.loads(
        re.sub(r"([^\s(),]+) ([^\s(),]+)", r"[\1,\2]", body)
        .replace("(", "[")
        .replace(")", "]")
    )
    return [coordinates] if geom_type == "POLYGON" else coordinates


def signed_area(ring: list) -> float:
    return sum(_cross_product(ring[0], a, b) for a, b in pairwise(ring)) / 2


def is_inside(x: float, y: float, rings: list) -> bool:
    """Return whether the point is inside the rings by ray casting (even-odd rule), treating open rings as closed."""
    edges = (edge for ring in rings for edge in pairwise([*ring, ring[0]]))
    spanning_edges = ((a, b) for a, b in edges if (a[1] > y) != (b[1] > y))
    return (
        sum(
            x < a[0] + (y - a[1]) * (b[0] - a[0]) / (b[1] - a[1])
            for a, b in spanning_edges
        )
        % 2
        == 1
    )


def assert_valid(polygons: list) -> None:
    """Assert that rings are closed, simple, correctly oriented and non-crossing, with each hole inside its exterior."""
    for exterior, *holes in polygons:
        assert signed_area(exterior) > 0
        for ring in (exterior, *holes):
            assert ring[0] == ring[-1] and len(set(map(tuple, ring))) == len(ring) - 1
        for hole in holes:
            (x1, y1), (x2, y2) = hole[:2]
            assert signed_area(hole) < 0 and is_inside(
                (x1 + x2) / 2, (y1 + y2) / 2, [exterior]
            )
    edges = [edge for rings in polygons for ring in rings for edge in pairwise(ring)]
    assert not any(
        _separates(edge_a, edge_b) and _separates(edge_b, edge_a)
        for edge_a, edge_b in combinations(edges, 2)
    )


def _cross_product(origin: list, a: list, b: list) -> float:
    return (a[0] - origin[0]) * (b[1] - origin[1]) - (b[0] - origin[0]) * (
        a[1] - origin[1]
    )


def _separates(line: tuple, edge: tuple) -> bool:
    orientations = [_cross_product(*line, endpoint) for endpoint in edge]
    return min(orientations) < -1e-13 and max(orientations) > 1e-13
