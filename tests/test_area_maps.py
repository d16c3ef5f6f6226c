"""Tests for the ridership map and for rebasing boardings onto revised boundaries. All shapes are synthetic."""

from __future__ import annotations

import math
from itertools import pairwise
from random import Random

import pytest

from ridelake import Lake, Warehouse
from ridelake.crosscheck import get_equivalent_sql
from ridelake.feeds import BOUNDARIES
from ridelake.geo.rebase import AREA_WEIGHTS, area_ridership_rebase
from ridelake.lake import AREA_MAP, DIM_AREA, UNIQUE_DATES
from ridelake.operators.overlay import compute_overlaps
from ridelake.operators.shapes import select_parseable_shapes
from ridelake.plans.area_map import area_map_publish
from ridelake.plans.areas import boundary_release_gate
from tests import planar
from tests.compare import assert_same_rows, collect_rows, fetch_sql_rows, collect_values
from tests.samples import (
    RUN_DATE,
    area_day,
    boundary,
    raw_frame,
    run_date_plus,
    square,
    service_ymd,
)

BOW_TIE = [[0, 0], [2, 2], [2, 0], [0, 2], [0, 0]]


def convex_ring(rng: Random) -> list:
    x = 127 + rng.random()
    y = 37 + rng.random()
    radius = 2 ** rng.uniform(-5, 1)
    angles = sorted(rng.uniform(0, math.tau) for _ in range(rng.choice([3, 5, 200])))
    return [
        [x + radius * math.cos(angle), y + radius * math.sin(angle)]
        for angle in [*angles, angles[0]]
    ]


def clip_ring(ring: list, clip_boundary: list) -> list:
    """Clip a ring to a convex, counter-clockwise boundary (Sutherland-Hodgman)."""
    for a, b in pairwise(clip_boundary):
        clipped = []
        for p, q in pairwise(ring):
            side_p, side_q = (planar.signed_area([a, b, point, a]) for point in (p, q))
            clipped += [p] * (side_p >= 0)
            if side_p * side_q < 0:
                clipped.append(
                    [
                        start + (end - start) * side_p / (side_p - side_q)
                        for start, end in zip(p, q)
                    ]
                )
        ring = clipped + clipped[:1]
    return ring


def test_overlaps_match_clipped_polygon_areas(spark):
    rng = Random(1)
    layers = [[convex_ring(rng) for _ in range(25)] for _ in range(2)]
    raw_dfs = (
        raw_frame(
            spark,
            BOUNDARIES,
            [boundary(area_id, [ring]) for area_id, ring in enumerate(rings)],
        )
        for rings in layers
    )
    old_df, new_df = (select_parseable_shapes(df, "dong_id") for df in raw_dfs)
    overlaps_df = compute_overlaps(
        old_df.withColumnRenamed("dong_id", "old_id"), "old_id", new_df, "dong_id"
    )
    actual = {(int(a), int(b)): area for a, b, area in overlaps_df.collect()}
    expected = {
        (a, b): planar.signed_area(clip_ring(layers[0][a], layers[1][b]))
        for a in range(25)
        for b in range(25)
    }
    assert dict.fromkeys(expected, 0) | actual == pytest.approx(expected, abs=1e-12)


def test_rebase_allocates_boardings_across_splits_merges_and_code_changes(
    spark, archive, lake
):
    old_rings = {
        1: square(10, 0, 2),
        2: square(12, 0, 2)[::-1],
        3: BOW_TIE,
        4: square(14, 0, 2),
    }
    new_rings = {
        2: [[10, 0], [10.5, 0], [10.5, 2], [10, 2]],
        8: [[10.5, -1], [14, -1], [14, 2], [10.5, 2]],
        9: [[-1, -1], [0.5, -1], [0.5, 3], [-1, 3]],
        10: [[0.5, -1], [3, -1], [3, 3], [0.5, 3]],
    }
    boardings_by_area = {1: 100, 2: None, 3: 80, 4: 7, 99: 1}
    folder = archive(
        dong_boundary=[
            boundary(area_id, [ring]) for area_id, ring in old_rings.items()
        ],
        dong_boundary_revision=[
            boundary(5, [old_rings[4]]),
            *(
                boundary(area_id, [ring], dt=run_date_plus(90))
                for area_id, ring in new_rings.items()
            ),
        ],
        bus_dong_passenger=[
            area_day(area=area_id, bus_psng=count)
            for area_id, count in boardings_by_area.items()
        ]
        * 2,
    )
    rebased_df = area_ridership_rebase(spark, folder, lake).drop("service_day")
    assert_same_rows(
        collect_rows(rebased_df),
        [(None, 2, 8.0), (2, 1, 25.0), (8, 2, 75.0), (9, 1, 30.0), (10, 1, 50.0)],
    )
    weights = collect_values(
        lake.warehouse.table(AREA_WEIGHTS).read(spark),
        "old_dong_id",
        "dong_id",
        "weight",
    )
    assert_same_rows(
        weights,
        [(1, 2, 0.25), (1, 8, 0.75), (2, 8, 1.0), (3, 9, 0.375), (3, 10, 0.625)],
    )


def test_rebase_preserves_sample_daily_totals(spark, sample):
    totals_df = (
        area_ridership_rebase(spark, sample).groupBy("service_day").sum("boardings")
    )
    query = "SELECT service_day, sum(bus_psng::DOUBLE) FROM settled_area_boardings GROUP BY ALL"
    assert_same_rows(collect_rows(totals_df), fetch_sql_rows(query, sample))


def test_map_uses_latest_valid_release_and_only_published_boardings(
    spark, archive, tmp_path
):
    lake = Lake(f"{tmp_path}/lake", Warehouse(f"{tmp_path}/elsewhere"))
    features = [
        boundary(1, [BOW_TIE], sgg_nm="나"),
        boundary(1, [square(5, 5, 3)]),
        *[boundary(2)] * 2,
    ]
    features += [
        boundary(3, [BOW_TIE], dt=run_date_plus(-30)),
        boundary(4, dt=run_date_plus(30), coordinates=None),
    ]
    boarding_rows = [
        area_day(bus_psng=1),
        area_day(run_date_plus(1), bus_psng=5, crtr_dd=service_ymd(RUN_DATE)),
        area_day(run_date_plus(3), bus_psng=7),
    ]
    boarding_rows += [
        area_day(run_date_plus(4), bus_psng=1000, crtr_dd=service_ymd(RUN_DATE)),
        area_day(run_date_plus(4), area=None),
    ]
    folder = archive(dong_boundary=features, bus_dong_passenger=boarding_rows * 2)
    for _ in range(2):
        map_df = area_map_publish(spark, folder, lake)
    assert collect_rows(map_df.drop("geometry")) == [
        (1, 2.0, 2, 5.0, 7.0),
        (2, 1.0, 0, None, None),
    ]
    assert all(
        wkt.startswith("MULTIPOLYGON") for wkt in collect_values(map_df, "geometry")
    )

    stored_dfs = {
        name: lake.warehouse.table(name).read(spark)
        for name in (DIM_AREA, AREA_MAP, UNIQUE_DATES)
    }
    assert [df.count() for df in stored_dfs.values()] == [3, 2, 2]
    for name in (DIM_AREA, AREA_MAP):
        assert stored_dfs[name].schema["geometry"].metadata == {"sqlType": "GEOGRAPHY"}
        for wkt in collect_values(stored_dfs[name], "geometry"):
            planar.assert_valid(planar.parse_wkt(wkt))
    assert collect_values(
        lake.log("area_runs").read(spark).filter("status = 'held'"), "dt"
    ) == [run_date_plus(4)]


def test_sample_map_aggregates_boardings_from_valid_run_dates(spark, sample):
    query = f"""
        WITH sound AS (
            SELECT dong_id, try_strptime(base_ymd, '%Y%m%d') AS day,
                   max((dt, coalesce(bus_psng, '-inf'::FLOAT)))[2] AS riders
            FROM typed_area_boardings
            WHERE dt NOT IN (SELECT dt FROM typed_area_boardings WHERE base_ymd IS NULL OR dong_id IS NULL)
              AND regexp_full_match(base_ymd, '[0-9]{{8}}') AND day IS NOT NULL
            GROUP BY ALL)
        SELECT dong_id, count(day), sum(riders::DOUBLE) FILTER (isfinite(riders) AND isodow(day) < 6),
               sum(riders::DOUBLE) FILTER (isfinite(riders) AND isodow(day) > 5)
        FROM (SELECT DISTINCT dong_id FROM typed_boundaries
              WHERE dt = (SELECT max(dt) FROM ({get_equivalent_sql(boundary_release_gate)}) WHERE passed))
        LEFT JOIN sound USING (dong_id) GROUP BY dong_id"""
    map_df = area_map_publish(spark, sample).drop("geometry", "planar_area")
    assert_same_rows(collect_rows(map_df), fetch_sql_rows(query, sample))
