"""Tests for GeoJSON releases, the area dimension and polygon repair. All shapes are synthetic."""

from __future__ import annotations

import json
from random import Random

import pytest
from pyspark.sql import functions as F

from ridelake import RunDates
from ridelake.crosscheck import get_equivalent_sql
from ridelake.errors import QualityCheckError
from ridelake.feeds import BOUNDARIES, STOPS
from ridelake.geo.boundaries import boundary_make_valid, boundary_validity_report
from ridelake.geo.stops import stop_dong_match
from ridelake.lake import DIM_STOP
from ridelake.operators.repair import find_self_intersections
from ridelake.operators.shapes import find_candidate_edge_pairs, select_parseable_shapes
from ridelake.plans import areas
from tests import planar
from tests.compare import collect_rows, fetch_sql_rows, collect_values
from tests.samples import (
    RUN_DATE,
    boundary,
    raw_frame,
    run_date_plus,
    square,
    stop,
    typed_frame,
    write_text,
)

BOW_TIE = [[0, 0], [2, 2], [2, 0], [0, 2], [0, 0]]


def generate_grid_rings(rng: Random, num_shapes: int) -> dict[int, list]:
    """Generate random rings on a coarse grid so that edges often cross, touch and overlap."""

    def random_ring() -> list:
        return [
            [rng.randint(1, 6), rng.randint(1, 6)] for _ in range(rng.randint(3, 8))
        ]

    return {
        area_id: [random_ring() for _ in range(rng.randint(1, 3))]
        for area_id in range(num_shapes)
    }


def assert_repaired(result_df, shapes: dict[int, list]) -> None:
    """Assert that each shape is valid, matches its reported area and contains the same random points as its input."""
    rng = Random(3)
    repaired_rows = collect_rows(result_df)
    assert [area_id for area_id, _, _ in repaired_rows] == sorted(shapes)
    for area_id, wkt, area in repaired_rows:
        polygons = planar.parse_wkt(wkt)
        planar.assert_valid(polygons)
        assert area == pytest.approx(
            sum(planar.signed_area(ring) for rings in polygons for ring in rings)
        )
        xs, ys = zip(*(point for ring in shapes[area_id] for point in ring))
        for _ in range(100):
            x, y = rng.uniform(min(xs), max(xs)), rng.uniform(min(ys), max(ys))
            assert sum(
                planar.is_inside(x, y, rings) for rings in polygons
            ) == planar.is_inside(x, y, shapes[area_id])


def test_release_load_maps_source_property_names_and_is_idempotent(spark, lake):
    properties = {
        "full": "도 구 동",
        "dong_id10": 1111051500,
        "dong_id": "07",
        "sido_nm": "도",
        "sgg_nm": None,
    }
    geometry = {"coordinates": [square(127, 37, 0.5)[::-1]], "type": "Polygon"}
    collection = {
        "type": "FeatureCollection",
        "features": [{"properties": properties, "geometry": geometry}],
    }
    write_text(
        f"{lake.landing_folder(BOUNDARIES)}/dt={RUN_DATE}/areas.geojson",
        json.dumps(collection, indent=1),
    )
    for _ in range(2):
        areas.load_areas(
            spark,
            lake,
            RunDates.on(RUN_DATE),
            run_date_plus(4),
            property_names={"dong_nm_detail": "full"},
        )
    wkt = "POLYGON ((127.0 37.0, 127.5 37.0, 127.5 37.5, 127.0 37.5, 127.0 37.0))"
    stored_df = lake.warehouse.table(areas.DIM_AREA).read(spark)
    assert collect_rows(stored_df) == [
        (1111051500, "도", None, 7, wkt, "동", run_date_plus(4), RUN_DATE)
    ]


def test_release_with_one_invalid_feature_is_rejected(spark, archive, lake):
    invalid_overrides = [
        dict(coordinates=None),
        dict(coordinates="[[[1,1],"),
        dict(dong_nm_detail="도 구"),
        dict(dong_id10="1.0"),
    ]
    features = [boundary(1, dt=run_date_plus(offset)) for offset in range(5)]
    folder = archive(
        dong_boundary=features
        + [
            boundary(2, dt=run_date_plus(offset), **overrides)
            for offset, overrides in enumerate(invalid_overrides, 1)
        ]
    )
    assert collect_values(
        areas.dim_dong_load(spark, folder, lake), "dt", "dong_id"
    ) == [(RUN_DATE, 1)]
    rejected_df = lake.log("area_releases").read(spark).filter("NOT passed")
    assert collect_values(
        rejected_df,
        "dt",
        "null_geometry",
        "unreadable_geometry",
        "short_names",
        "bad_codes",
    ) == [
        (run_date_plus(1), 1, 0, 0, 0),
        (run_date_plus(2), 0, 1, 0, 0),
        (run_date_plus(3), 0, 0, 1, 0),
        (run_date_plus(4), 0, 0, 0, 1),
    ]
    with pytest.raises(QualityCheckError, match="4 failed"):
        areas.boundary_release_gate(spark, folder, enforce=True)


def test_geojson_to_wkt_conversion_preserves_coordinates(spark, archive):
    exterior = square(127.123456789012, 37.1, 0.3)
    hole = square(127.2, 37.2, 0.1)
    island = square(0.0001, -0.0002, 0.01)
    unnormalized_exterior = [exterior[0], *exterior[::-1][:-1]]
    folder = archive(
        dong_boundary=[boundary(1, [unnormalized_exterior, hole], [island])] * 2
    )
    shapes = collect_values(areas.dim_dong_load(spark, folder), "geometry")
    assert (
        list(map(planar.parse_wkt, shapes)) == [[[exterior, hole[::-1]], [island]]] * 2
    )


def test_load_repairs_self_intersecting_shapes_when_enabled(spark, archive, lake):
    areas.dim_dong_load(
        spark,
        archive(dong_boundary=[boundary(1, [BOW_TIE]), boundary(2)]),
        lake,
        repair=True,
    )
    repaired_wkt, unchanged_wkt = collect_values(
        lake.warehouse.table(areas.DIM_AREA).read(spark), "geometry"
    )
    assert repaired_wkt.startswith("MULTIPOLYGON") and unchanged_wkt.startswith(
        "POLYGON"
    )
    planar.assert_valid(planar.parse_wkt(repaired_wkt))


def test_only_correctly_nested_numeric_pairs_are_parseable(spark, archive):
    malformed_coordinates = [
        "[]",
        "[[]]",
        "[[[]]]",
        "[[1,1]]",
        "[[[1]]]",
        "[[[1,1,1]]]",
        '[[["1",1]]]',
        "[[[1,null]]]",
        "[[[[1,1]]]]",
    ]
    features = [
        boundary(area_id, coordinates=text)
        for area_id, text in enumerate([" [[[1, 1e0]]] ", *malformed_coordinates])
    ]
    report_df = boundary_validity_report(spark, archive(dong_boundary=features))
    assert collect_values(report_df.filter("readable"), "dong_id") == [0]


def test_repair_keeps_bow_tie_lobes_drops_slivers_and_preserves_valid_shapes(
    spark, archive
):
    ring, hole = square(0, 0, 4), square(1, 1, 1)
    shapes = [
        [BOW_TIE],
        [[[0, 0], [1, 1], [2, 2]]],
        [ring, ring],
        [ring[::-1]],
        [ring, hole],
    ]
    folder = archive(dong_boundary=[boundary(*pair) for pair in enumerate(shapes)])
    repaired_rows = collect_rows(boundary_make_valid(spark, folder))
    assert [area for _, _, area in repaired_rows] == [2, 0, 0, 16, 15]
    assert repaired_rows[1][1] == repaired_rows[2][1] == "MULTIPOLYGON EMPTY"
    assert planar.parse_wkt(repaired_rows[3][1]) == [[ring]]


def test_repair_makes_random_shapes_valid_and_preserves_coverage(spark, archive):
    shapes = generate_grid_rings(Random(3), 150)
    folder = archive(dong_boundary=[boundary(*item) for item in shapes.items()])
    assert_repaired(boundary_make_valid(spark, folder), shapes)


def test_only_intersecting_rings_are_repaired_regardless_of_hole_count(spark, archive):
    holes = [square(x / 2, y / 2, 0.25) for x in range(1, 101) for y in range(1, 101)]
    crossing_holes = [
        square(0, 0, 20),
        square(1, 1, 4),
        square(3, 3, 4),
        square(1.5, 1.5, 1),
        square(10, 10, 1),
    ]
    features = [boundary(1, [square(0, 0, 51), *holes]), boundary(2, crossing_holes)]
    intersections_df = find_self_intersections(
        select_parseable_shapes(raw_frame(spark, BOUNDARIES, features), "dong_id"),
        "dong_id",
    )
    assert collect_rows(intersections_df.select("dong_id", F.sort_array("rings"))) == [
        ("2", [1, 2])
    ]

    repaired_rows = collect_rows(
        boundary_make_valid(spark, archive(dong_boundary=features))
    )
    assert [area for _, _, area in repaired_rows] == [51 * 51 - 625, 400 - 24 + 1 - 1]
    assert [sorted(map(len, planar.parse_wkt(wkt))) for _, wkt, _ in repaired_rows] == [
        [10_001],
        [1, 1, 3],
    ]


def test_sample_releases_load_with_cleaned_and_oriented_rings(spark, sample):
    query = f"""
        SELECT dt, dong_id, polygon_no, ring_no, if(area * if(ring_no = 0, 1, -1) < -1e-10, list_reverse(ring), ring)
        FROM typed_boundaries JOIN readable_shapes USING (geom_type, coordinates) JOIN shape_rings USING (shape_id)
        WHERE dt IN (SELECT dt FROM ({get_equivalent_sql(areas.boundary_release_gate)}) WHERE passed)"""
    rings = [
        (dt, area_id, polygon_no, ring_no, ring)
        for dt, area_id, wkt in collect_values(
            areas.dim_dong_load(spark, sample), "dt", "dong_id", "geometry"
        )
        for polygon_no, polygon in enumerate(planar.parse_wkt(wkt))
        for ring_no, ring in enumerate(polygon)
    ]
    assert sorted(rings) == fetch_sql_rows(query, sample)


def test_repair_makes_sample_areas_valid_and_preserves_coverage(spark, sample):
    query = "SELECT dong_id, list(ring) FROM current_areas JOIN shape_rings USING (shape_id) GROUP BY ALL"
    assert_repaired(
        boundary_make_valid(spark, sample), dict(fetch_sql_rows(query, sample))
    )


def test_mixed_edge_lengths_do_not_produce_quadratic_candidate_pairs(spark):
    dense_vertices = [[i / 1e7, i % 2 / 1e7] for i in range(2000)]
    shapes_df = select_parseable_shapes(
        raw_frame(
            spark, BOUNDARIES, [boundary(1, [[*dense_vertices, [9, 0], [9, 9]]])]
        ),
        "dong_id",
    )
    assert find_candidate_edge_pairs(shapes_df, "dong_id").count() < 50 * len(
        dense_vertices
    )


def test_stop_matching_raises_when_boundaries_are_missing(spark, lake):
    lake.warehouse.load(DIM_STOP, typed_frame(spark, STOPS, [stop()]))
    with pytest.raises(FileNotFoundError, match="dong_boundary"):
        stop_dong_match(spark, lake.root)


def test_stops_match_containing_area_with_lowest_id(spark, archive):
    rng = Random(4)
    shapes = generate_grid_rings(rng, 4) | {
        8: [square(3, 3, 0.01)],
        9: [square(-80, -80, 85)],
        10: [square(-80, -80, 85)],
    }
    points = [
        (rng.randrange(2**19) / 2**16, rng.randrange(2**19) / 2**16) for _ in range(400)
    ] + [(3.005, 3.005)]
    folder = archive(
        dong_boundary=[boundary(*item) for item in shapes.items()],
        bus_stop=[stop(stop_id, y, x) for stop_id, (x, y) in enumerate(points)],
    )
    expected = [
        (
            stop_id,
            min(
                (
                    area_id
                    for area_id, rings in shapes.items()
                    if planar.is_inside(*point, rings)
                ),
                default=None,
            ),
        )
        for stop_id, point in enumerate(points)
    ]
    assert (
        collect_values(stop_dong_match(spark, folder), "stop_id", "dong_id") == expected
    )
