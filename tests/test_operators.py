"""Tests that compare distributed operators with brute-force reference implementations.

Blocks and tiles are kept small so that the test data crosses their boundaries.
"""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import accumulate, combinations, pairwise
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from ridelake.functions.sphere import EARTH_RADIUS_M
from ridelake.network.flows import route_origin_destination
from ridelake.network.reach import fewest_rides_from_hub, shortest_distance_from_hub
from ridelake.operators.fitting import fit_od_flows
from ridelake.operators.graph import find_connected_components
from ridelake.operators.joins import tiled_join
from ridelake.operators.ordered import (
    with_range_blocks,
    with_next,
    with_previous,
    with_running_sums,
)
from ridelake.operators.proximity import cluster_by_distance, find_pairs_within
from ridelake.runtime import new_scratch_path, create_local_df
from tests.compare import assert_same_rows, collect_rows, fetch_sql_rows, collect_values
from tests.samples import route_stop_rows, passenger, run_date_plus


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def haversine_distance_m(a: tuple, b: tuple) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (*a[1:], *b[1:]))
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(haversine))


def reference_proportional_fit(stops: list[tuple], iterations: int) -> list[tuple]:
    """Run iterative proportional fitting (IPF) on rows of (route, stop, first_seq, last_seq, boardings, alightings)."""
    flows = {
        (a, b): 1.0
        for a in stops
        for b in stops
        if a[0] == b[0] and a != b and a[2] < b[3] and a[4] and b[5]
    }
    for endpoint, target_index in [(1, 5), (0, 4)] * iterations:
        marginals = defaultdict(float)
        for pair, flow in flows.items():
            marginals[pair[endpoint]] += flow
        flows = {
            pair: flow * pair[endpoint][target_index] / marginals[pair[endpoint]]
            for pair, flow in flows.items()
        }
    return [(a[0], a[1], b[1], flow) for (a, b), flow in flows.items()]


@pytest.fixture(scope="module")
def points() -> list[tuple]:
    """Return (id, lat, lon) points: a town-sized area, duplicate coordinates, and clusters at the antimeridian and North Pole."""
    rng = Random(5)
    coords = [
        (37.5 + rng.random() / 80, 127 + rng.random() / 80) for _ in range(150)
    ] + [(37.5, 127.0)] * 30
    coords += [
        (rng.random() / 200, rng.choice([-1, 1]) * (180 - rng.random() / 400))
        for _ in range(40)
    ]
    coords += [(90 - rng.random() / 300, rng.uniform(-180, 180)) for _ in range(40)]
    rng.shuffle(coords)
    return [(point_id, *coord) for point_id, coord in enumerate(coords)]


def test_tiled_join_matches_inner_join_and_spreads_hot_key_across_partitions(spark):
    left_rows = [(1, i) for i in range(60)] + [(2, 0), (2, 0), (3, 0), (None, 0)]
    right_rows = [(1, i) for i in range(45)] + [(2, i) for i in range(30)] + [(None, 0)]
    dfs = create_local_df(spark, left_rows, "key int, a int"), create_local_df(
        spark, right_rows, "key int, b int"
    )
    joined = collect_rows(
        tiled_join(*dfs, ["key"], tile_rows=10).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert [row[:3] for row in joined] == sorted(
        (key, a, b)
        for key, a in left_rows
        for right_key, b in right_rows
        if key and key == right_key
    )
    assert len({partition_id for key, _, _, partition_id in joined if key == 1}) > 4


@pytest.mark.parametrize("blocks", ["by value", "even"])
def test_running_sums_lag_and_lead_cross_block_boundaries(spark, blocks):
    rng, session = Random(1), spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    groups = {
        group: sorted(rng.sample(range(-50, 200), size))
        for group, size in enumerate([1, 2, 60])
    }
    df = create_local_df(
        session,
        [(group, value) for group, values in groups.items() for value in values],
        "group int, at int",
    )
    value_blocks_df = df.withColumn("block", F.floor(F.col("at") / 7))
    df = (
        value_blocks_df
        if blocks == "by value"
        else with_range_blocks(df, ["group"], ["at"])
    )
    assert len(set(collect_values(df, "block"))) > 4
    window_args = (["group"], ["at"], F.col("block"))
    df = with_running_sums(
        with_next(with_previous(df, *window_args, []), *window_args, []),
        *window_args,
        total=F.col("at"),
    )
    assert collect_values(df, "group", "at", "previous.at", "next.at", "total") == [
        (group, *row)
        for group, values in groups.items()
        for row in zip(values, [None, *values], [*values[1:], None], accumulate(values))
    ]


def test_connected_components_match_reference_for_chain_star_and_random_edges(spark):
    rng = Random(2)
    edges = (
        list(pairwise(rng.sample(range(300), 300)))
        + [(999, leaf) for leaf in range(900, 950)]
        + [(-5, -5)]
    )
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    roots = collect_rows(
        find_connected_components(create_local_df(spark, edges, "src int, dst int"))
    )
    assert roots == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_find_pairs_within_matches_reference_including_pole_and_antimeridian(
    spark, points
):
    pairs_df = find_pairs_within(
        create_local_df(spark, points, "id int, lat double, lon double"), "id", 300
    )
    expected = {
        (a[0], b[0]): haversine_distance_m(a, b)
        for a, b in combinations(points, 2)
        if haversine_distance_m(a, b) <= 300
    }
    actual = collect_values(pairs_df, "a.id", "b.id", "distance_m")
    assert [(a, b) for a, b, _ in actual] == list(expected)
    assert [distance for _, _, distance in actual] == pytest.approx(
        list(expected.values()), abs=1e-6
    )


def test_distance_clusters_are_connected_components_of_nearby_pairs(spark, points):
    clusters_df = cluster_by_distance(
        create_local_df(spark, points, "id int, lat double, lon double"), "id", 100
    )
    nearby_pairs = [
        (a[0], b[0])
        for a, b in combinations(points, 2)
        if haversine_distance_m(a, b) <= 100
    ]
    assert collect_rows(clusters_df) == sorted(
        reference_connected_components(range(len(points)), nearby_pairs).items()
    )


def test_shortest_paths_from_hub_respect_direction_and_skip_invalid_links(
    spark, archive
):
    route_stops = [
        *route_stop_rows(1, [9, 1, 2, 3, 4], lengths=[0, 5, 10, 0, None], spacing=3000),
        *route_stop_rows(2, [1, 3], lengths=[0, 10]),
        *route_stop_rows(3, [1, 5, 1, 6], lengths=[0, -1, 7, 8]),
        *route_stop_rows(4, [3, 7], lengths=[0, 2**31 - 1]),
    ]
    archive_dir = archive(bus_route_stop=route_stops)
    rides_by_stop = dict(
        collect_values(fewest_rides_from_hub(spark, archive_dir), "stop_id", "rides")
    )
    assert rides_by_stop == {1: 0, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1, 7: 2, 9: None}
    shortest_paths = collect_values(
        shortest_distance_from_hub(spark, archive_dir).dropna(),
        "stop_id",
        "distance_m",
        "link_count",
    )
    assert shortest_paths == [
        (1, 0, 0),
        (2, 10, 1),
        (3, 10, 1),
        (6, 8, 1),
        (7, 2**31 + 9, 2),
    ]


def test_od_flows_from_per_stop_factors_match_pairwise_ipf(spark):
    rng = Random(6)
    stops = []
    for route, visit_count in enumerate([1, 3, 30, 40]):
        stop_sequence = [rng.randrange(15) for _ in range(visit_count)]
        for stop in set(stop_sequence):
            first_seq = stop_sequence.index(stop)
            last_seq = visit_count - 1 - stop_sequence[::-1].index(stop)
            stops.append(
                (
                    route,
                    stop,
                    first_seq,
                    last_seq,
                    float(rng.randrange(4)),
                    float(rng.randrange(4)),
                )
            )
    schema = "rte_id int, stop_id int, first_seq int, last_seq int, boardings double, alightings double"
    assert_same_rows(
        collect_rows(fit_od_flows(create_local_df(spark, stops, schema), 3)),
        reference_proportional_fit(stops, 3),
    )


def test_od_flows_use_positive_deduplicated_counts_since_snapshot(spark, archive):
    counts_by_stop = {1: (90, 7), 2: (5, 40), 3: (-4, 30), 4: (12, None), 8: (50, 50)}
    passengers = [
        passenger(run_date_plus(5), 1, stop, *counts)
        for stop, counts in counts_by_stop.items()
    ] * 2
    passengers.append(passenger(run_date_plus(4), on=999))
    archive_dir = archive(
        bus_route_stop=route_stop_rows(1, [1, 2, 3, 5, 4, 1]),
        bus_stop_passenger=passengers,
    )
    stops = [
        (1, 1, 1, 6, 90, 7),
        (1, 2, 2, 2, 5, 40),
        (1, 3, 3, 3, 0, 30),
        (1, 4, 5, 5, 12, 0),
    ]
    assert_same_rows(
        collect_rows(route_origin_destination(spark, archive_dir)),
        reference_proportional_fit(stops, 20),
    )


def test_od_flows_match_reference_on_sample_network(spark, sample):
    query = """
        SELECT rte_id, stop_id, first_seq, last_seq, sum(greatest(gton_tnope, 0)), sum(greatest(gtoff_tnope, 0))
        FROM (SELECT dt AS since, rte_id, stop_id, min(stop_seq) AS first_seq, max(stop_seq) AS last_seq
              FROM current_route_stops GROUP BY ALL)
        JOIN settled_passengers USING (rte_id, stop_id) WHERE service_day >= since GROUP BY ALL"""
    expected = reference_proportional_fit(fetch_sql_rows(query, sample), 20)
    assert_same_rows(collect_rows(route_origin_destination(spark, sample)), expected)


def test_tiled_left_join_keeps_each_unmatched_row_once(spark):
    left_df = create_local_df(
        spark, [(key, i) for key in (None, 1, 2, 3) for i in range(7)], "key int, a int"
    )
    right_df = create_local_df(
        spark, [(1, 0)] * 9 + [(2, 5), (None, 6)], "key int, b int"
    )
    assert collect_rows(
        tiled_join(left_df, right_df, ["key"], 2, "left")
    ) == collect_rows(left_df.join(right_df, "key", "left"))


def test_connected_components_store_only_two_edge_tables_across_iterations(spark):
    scratch_dir = Path(new_scratch_path(spark, "any")).parent
    paths_before = set(scratch_dir.glob("*"))
    roots_df = find_connected_components(
        spark.range(40).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    )
    assert (
        collect_values(roots_df, "root") == [0] * 40
        and len(set(scratch_dir.glob("*")) - paths_before) == 2
    )
