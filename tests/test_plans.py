"""Tests for the physical plan properties that jobs need to scale on a large cluster."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ridelake.analytics import ridership, service
from ridelake.feeds import PASSENGERS, ROUTES, STOPS, TRIPS
from ridelake.geo.boundaries import boundary_ring_orientation
from ridelake.lake import DIM_STOP, fact_name
from ridelake.network import reach
from ridelake.operators import joins, proximity, star
from ridelake.plans.typed import load_typed
from ridelake.plans.warehouse import load_facts
from ridelake.sinks.table import Table
from ridelake.sources import responses as api
from ridelake.sources.tables import Tables
from tests.compare import collect_values
from tests.samples import (
    write_landing_files,
    passenger,
    route,
    run_date_plus,
    stop,
    typed_frame,
)


@pytest.fixture
def plan_of(capsys):
    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def cluster(spark):
    """Return a session that simulates large inputs with many splits, no auto-broadcast and low skew thresholds."""
    session = spark.newSession()
    settings = {
        "files.maxPartitionBytes": "16k",
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.coalescePartitions.enabled": "false",
        "adaptive.advisoryPartitionSizeInBytes": "1k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "adaptive.skewJoin.skewedPartitionFactor": "2",
        "adaptive.forceOptimizeSkewedJoin": "false",
    }
    for key, value in settings.items():
        session.conf.set(f"spark.sql.{key}", value)
    return session


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: (.*)", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def count_plan_operators(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_fact_build_uses_single_projection_and_prunes_columns(spark, sample, plan_of):
    plan = plan_of(
        star.build_fact_rows(Tables(spark, sample).typed(PASSENGERS), PASSENGERS)
    )
    assert get_scanned_columns(plan) == {
        "dt",
        "use_ymd",
        "rte_id",
        "stops_id",
        "gton_tnope",
        "gtoff_tnope",
    }
    assert (
        count_plan_operators("Project", plan),
        count_plan_operators("Exchange", plan),
    ) == (1, 0)


def test_typed_and_fact_loads_do_not_shuffle(spark, lake, plan_of, monkeypatch):
    written_dfs, original_layout = {}, Table._laid_out

    def spy_layout(table: Table, df):
        written_dfs[Path(table.path).name] = original_layout(table, df)
        return original_layout(table, df)

    monkeypatch.setattr(Table, "_laid_out", spy_layout)
    write_landing_files(lake, PASSENGERS, passenger(), passenger(run_date_plus(1)))
    load_typed(spark, lake, [PASSENGERS])
    load_facts(spark, lake)
    assert [
        count_plan_operators("Exchange", plan_of(written_dfs[name]))
        for name in (PASSENGERS.name, fact_name(PASSENGERS))
    ] == [0, 0]


def test_daily_totals_report_prunes_hourly_columns(spark, sample, plan_of):
    assert not [
        name
        for name in get_scanned_columns(
            plan_of(service.route_service_outages(spark, sample))
        )
        if "opr_" in name
    ]


def test_deduplication_partially_aggregates_before_single_shuffle(
    cluster, sample, plan_of
):
    plan = plan_of(Tables(cluster, sample).settled(PASSENGERS))
    assert count_plan_operators("Exchange", plan) == 1 and "partial_max" in plan


def test_deduplicated_feeds_join_without_extra_shuffle_or_date_parsing(
    cluster, sample, plan_of
):
    tables = Tables(cluster, sample)
    plan = plan_of(
        tables.settled(PASSENGERS).join(
            tables.settled(TRIPS), [*TRIPS.key, "service_day"]
        )
    )
    assert count_plan_operators("Exchange", plan) == 2
    assert plan.count("concat_ws") == 2


def test_current_snapshot_read_prunes_older_snapshots(spark, sample, lake, plan_of):
    assert "EqualTo(dt,2026-05-01)" in plan_of(Tables(spark, sample).current(STOPS))
    lake.warehouse.load(
        DIM_STOP, typed_frame(spark, STOPS, [stop(), stop(dt=run_date_plus(30))])
    )
    assert re.search(
        rf"PartitionFilters: .*= {run_date_plus(30)}",
        plan_of(Tables(spark, lake.root).current(STOPS)),
    )


def test_service_day_filters_are_pushed_down(spark, sample, plan_of):
    plan = plan_of(
        Tables(spark, sample).settled(
            PASSENGERS, days=[run_date_plus(-30), run_date_plus(-9)]
        )
    )
    assert "In(use_ymd, [20260502,20260523])" in plan
    assert "GreaterThanOrEqual(crtr_dd,20260501)" in plan_of(
        Tables(spark, sample).settled_since(TRIPS, ROUTES)
    )


def test_top_stops_applies_partial_window_limit_before_shuffle(spark, sample, plan_of):
    assert re.search(
        r"row_number\(\), 20, Partial",
        plan_of(ridership.top_stops_per_day(spark, sample)),
    )


def test_geometry_uses_no_python_udfs(spark, sample, plan_of):
    assert "Python" not in plan_of(boundary_ring_orientation(spark, sample))


def test_page_bodies_are_not_shuffled(cluster, sample, plan_of):
    pages_df = api.select_accepted_pages(
        Tables(cluster, sample).responses(), [PASSENGERS]
    )
    assert (
        count_plan_operators(
            "Exchange", plan_of(api.flatten_records(pages_df, PASSENGERS))
        )
        == 0
    )


def test_lookup_is_broadcast_only_within_row_threshold(spark, plan_of):
    def get_join_plan(row_count: int) -> str:
        return plan_of(
            spark.range(9).join(joins.with_join_hint(spark.range(3), row_count), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan(joins.BROADCAST_ROWS)
    assert "SortMergeJoin" in get_join_plan(joins.BROADCAST_ROWS + 1)


def test_skewed_route_partition_is_split_when_master_is_too_large_to_broadcast(
    cluster, sample, plan_of
):
    row_id = F.col("id").cast("int")
    facts_df = cluster.range(30_000).select(
        "id", F.when(row_id % 3 == 0, 1).otherwise(row_id).alias("rte_id")
    )
    enriched_df = Tables(cluster, sample).with_master(
        facts_df.withColumn("day", F.lit(run_date_plus(0))), ROUTES, "day", ["rte_nm"]
    )
    assert len(enriched_df.collect()) == 30_000
    assert "skew=true" in plan_of(enriched_df)


def test_route_name_skewed_on_both_sides_is_joined_across_tasks(cluster):
    routes_df = typed_frame(
        cluster,
        ROUTES,
        [route(1)] * 2500 + [route(2, "unmatched"), route(3, None)] * 1500,
    )
    passengers_df = typed_frame(
        cluster, PASSENGERS, [passenger(route=route_id) for route_id in range(2500)]
    )
    partition_counts_df = (
        star.build_route_dimension(routes_df, passengers_df)
        .groupBy("rte_id_1", F.spark_partition_id())
        .count()
    )
    counts = collect_values(partition_counts_df, "rte_id_1", "count")
    assert [
        sum(count for key, count in counts if key == route_id) for route_id in (1, 2, 3)
    ] == [2500**2, 1500, 1500]
    assert max(count for _, count in counts) < 0.4 * 2500**2


def test_shortest_path_search_shuffles_only_frontier_edges(
    cluster, sample, plan_of, monkeypatch
):
    plans = []

    def capture_first_iteration(sources, expand_frontier):
        plans.append(plan_of(expand_frontier(F.broadcast(sources))))
        return sources

    monkeypatch.setattr(reach, "least_costs", capture_first_iteration)
    reach.shortest_distance_from_hub(cluster, sample)
    assert count_plan_operators("Exchange", plans[0]) == 1
    assert re.search(
        r"Window \(.*- Exchange \(.*BroadcastHashJoin LeftSemi", plans[0], re.DOTALL
    )


def test_dense_grid_cells_without_matches_are_compared_across_tasks(
    cluster, monkeypatch
):
    partition_counts = []

    def spy_tiled_join(left, right, key):
        joined_df = joins.tiled_join(left, right, key, tile_rows=50)
        partition_counts.extend(
            collect_values(joined_df.groupBy(F.spark_partition_id()).count(), "count")
        )
        return joined_df

    # Two parallel diagonals 101 m apart, whose bounding boxes are closer than that.
    along = F.col("id") / 40
    across = F.col("id") % 2 * 101 / 2**0.5
    lat = (1 + along + across) / 111_195
    lon = (90 + along - across) / 111_195
    monkeypatch.setattr(proximity, "tiled_join", spy_tiled_join)
    clusters_df = proximity.cluster_by_distance(
        cluster.range(1000).select("id", lat.alias("lat"), lon.alias("lon")), "id", 100
    )
    assert collect_values(
        clusters_df.select("cluster_id").distinct(), "cluster_id"
    ) == [0, 1]
    assert (
        sum(partition_counts) == 500**2
        and max(partition_counts) < sum(partition_counts) / 3
    )
