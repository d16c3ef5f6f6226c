"""Tests for the star schema transformations and warehouse loads."""

from __future__ import annotations

from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from ridelake import Lake, RunDates, Warehouse
from ridelake.analytics.marts import route_daily_ridership
from ridelake.feeds import AREA_BOARDINGS, PASSENGERS, ROUTE_STOPS, ROUTES, STOPS, TRIPS
from ridelake.operators import star
from ridelake.plans import warehouse
from ridelake.plans.typed import write_typed
from ridelake.runtime import map_concurrently
from ridelake.sources.views import register_views
from tests.compare import list_data_files, sort_rows, collect_rows, collect_values
from tests.samples import (
    RUN_DATE,
    area_day,
    route_stop_rows,
    passenger,
    raw_frame,
    route,
    run_date_plus,
    stop,
    trip,
    typed_frame,
    write_text,
)

LOAD_DT = run_date_plus(4)


def load_typed_tables(spark, lake: Lake, rows_by_feed: dict) -> None:
    map_concurrently(
        spark,
        lambda feed: write_typed(
            raw_frame(spark, feed, rows_by_feed[feed]), feed, lake
        ),
        rows_by_feed,
    )


def build_master_data(*days) -> dict:
    return {
        ROUTES: [route(dt=day) for day in days],
        STOPS: [stop(dt=day) for day in days],
        ROUTE_STOPS: [row for day in days for row in route_stop_rows(1, [1], day)],
    }


def test_route_dimension_has_one_row_per_name_variant(spark):
    routes = [route(1, "two"), route(2, "none"), route(3, None), route(4, "plain")]
    passengers = [
        *[passenger(route=11, rte_no="two", rte_nm="two(a~b)")] * 3,
        passenger(route=12, rte_no="two", rte_nm="two(c~d)"),
        passenger(route=13, rte_no=None),
        passenger(route=14, rte_no="plain", rte_nm="plain"),
        passenger(run_date_plus(1), route=15, rte_no="none"),
    ]
    dim_route_df = star.build_route_dimension(
        typed_frame(spark, ROUTES, routes), typed_frame(spark, PASSENGERS, passengers)
    )
    assert collect_values(
        dim_route_df, "rte_id_1", "rte_id_2", "rte_start", "rte_end"
    ) == [
        (1, 11, "a", "b"),
        (1, 12, "c", "d"),
        (2, None, None, None),
        (3, None, None, None),
        (4, 14, "", ""),
    ]


def test_date_dimension_includes_all_distinct_source_dates(spark):
    rows = [
        area_day(crtr_dd=day)
        for day in ("20260301", "20260301", "20260302", "20260231", "20260", None)
    ]
    dim_date_df = star.build_date_dimension(
        typed_frame(spark, AREA_BOARDINGS, rows)
    ).drop("updated_at", "dt")
    assert collect_rows(dim_date_df) == [
        (None, None, None, None, None, False),
        ("20260", "2026", "0", "", None, False),
        ("20260231", "2026", "02", "31", None, False),
        ("20260301", "2026", "03", "01", 1, True),
        ("20260302", "2026", "03", "02", 2, False),
    ]


def test_load_date_defaults_to_today(spark):
    start_date = datetime.now(UTC).date()
    (updated_at,) = collect_values(
        star.with_updated_at(typed_frame(spark, STOPS, [stop()])), "updated_at"
    )
    assert start_date <= updated_at <= datetime.now(UTC).date()


def test_load_dimensions_preserves_earlier_snapshots_and_reports_missing_inputs(
    spark, lake
):
    load_typed_tables(
        spark,
        lake,
        build_master_data(RUN_DATE, run_date_plus(30), run_date_plus(61))
        | {PASSENGERS: [passenger(), passenger(run_date_plus(30), route=7)]},
    )
    report = warehouse.load_dimensions(spark, lake, load_date=LOAD_DT)
    assert report.refused == {PASSENGERS.name: [run_date_plus(61)]}

    warehouse.load_dimensions(
        spark,
        lake,
        RunDates.on(run_date_plus(61)),
        run_date_plus(62),
        passenger_date=run_date_plus(30),
    ).raise_if_refused()
    stored_df = lake.warehouse.table(warehouse.DIM_ROUTE).read(spark)
    expected = [
        (RUN_DATE, 1, LOAD_DT),
        (run_date_plus(30), 7, LOAD_DT),
        (run_date_plus(61), 7, run_date_plus(62)),
    ]
    assert collect_values(stored_df, "dt", "rte_id_2", "updated_at") == expected


def test_load_facts_reads_and_overwrites_only_requested_partition(spark, lake):
    row_factories = {PASSENGERS: passenger, TRIPS: trip, AREA_BOARDINGS: area_day}
    load_typed_tables(
        spark,
        lake,
        {
            feed: [make_row(RUN_DATE), make_row(run_date_plus(1))]
            for feed, make_row in row_factories.items()
        },
    )
    warehouse.load_facts(spark, lake, load_date=LOAD_DT)
    # Add a corrupt file to verify that the other partition is never read.
    write_text(f"{lake.typed(TRIPS).folder_of(RUN_DATE)}/part-9.parquet", "not parquet")
    warehouse.load_facts(
        spark, lake, RunDates.on(run_date_plus(1)), run_date_plus(9)
    ).raise_if_refused()
    for table_name in (warehouse.DIM_DATE, *map(warehouse.fact_name, row_factories)):
        stored_df = lake.warehouse.table(table_name).read(spark)
        assert collect_values(stored_df, "dt", "updated_at") == [
            (RUN_DATE, LOAD_DT),
            (run_date_plus(1), run_date_plus(9)),
        ]


def test_bridge_table_is_sorted_across_files_with_skewed_keys(spark, lake):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        row
        for route_id in (9, None, 2, 30)
        for row in route_stop_rows(route_id, [5, None, 3, 5, 1])
    ] + route_stop_rows(5, [1]) * 400
    repartitioned_df = typed_frame(session, ROUTE_STOPS, rows).repartition(8)
    warehouse.publish(session, lake.warehouse, {warehouse.BRIDGE: repartitioned_df})
    arrow_tables = [
        pq.read_table(path, columns=list(star.BRIDGE_ORDER))
        for path in list_data_files(lake.warehouse.target)
    ]
    stored_rows = [
        tuple(row.values()) for table in arrow_tables for row in table.to_pylist()
    ]
    assert len(stored_rows) == len(rows) and stored_rows == sort_rows(stored_rows)
    assert max(map(len, arrow_tables)) < 400


@pytest.mark.parametrize(
    ("storage", "mode", "copies"), [("orc", "replace", 1), ("json", "append", 2)]
)
def test_retry_duplicates_rows_only_in_append_mode(
    spark, tmp_path, storage, mode, copies
):
    target = Warehouse(str(tmp_path), storage, mode)
    fact_df = star.build_fact_rows(
        typed_frame(spark, PASSENGERS, [passenger()]), PASSENGERS, LOAD_DT
    )
    target.load("fact", fact_df)
    target.load("fact", fact_df)
    assert (
        collect_rows(target.table("fact").read(spark, fact_df.schema))
        == collect_rows(fact_df) * copies
    )


def test_connector_uses_qualified_table_names_and_requires_append_mode(spark):
    target = Warehouse("dataset", "noop", "append")
    assert target.table("dim_date").path == "dataset.dim_date"
    target.load("dim_date", typed_frame(spark, ROUTES, [route()]))
    with pytest.raises(ValueError, match="use mode 'append'"):
        Warehouse("dataset", "noop")


def test_latest_stops_does_not_read_older_snapshots(spark, lake):
    stops = [stop(1, crtr_nm="a"), stop(1, crtr_nm="b"), stop(None)]
    lake.warehouse.load(warehouse.DIM_STOP, typed_frame(spark, STOPS, stops))
    # Use a corrupt file as the older snapshot so that reading it would fail.
    write_text(
        f"{lake.warehouse.table(warehouse.DIM_STOP).folder_of(run_date_plus(-30))}/part-0.parquet",
        "not parquet",
    )
    latest_df = warehouse.latest_stops(spark, lake.warehouse)
    assert collect_values(
        latest_df, "stop_id", "stop_nm", "snapshot_dt", "listings"
    ) == [(1, "b", RUN_DATE, 2)]


def test_rebuild_defaults_updated_at_to_today(spark, archive):
    start_date = datetime.now(UTC).date()
    (updated_at,) = collect_values(
        warehouse.dim_bus_stop(spark, archive(bus_stop=[stop()])), "updated_at"
    )
    assert start_date <= updated_at <= datetime.now(UTC).date()


def test_date_view_join_does_not_duplicate_facts_and_mart_views_are_registered(
    spark, archive, tmp_path
):
    lake = Lake(f"{tmp_path}/lake", Warehouse(f"{tmp_path}/elsewhere", "orc"))
    late_arriving_rows = [
        area_day(run_date_plus(days), crtr_dd="20260527") for days in range(3)
    ]
    warehouse.fact_load(
        spark,
        archive(
            bus_dong_passenger=late_arriving_rows, bus_stop_passenger=[passenger(on=7)]
        ),
        lake,
    )
    route_daily_ridership(spark, lake, lake)
    session = spark.newSession()
    assert {"dim_date_by_run", "route_daily_ridership"} <= set(
        register_views(session, lake)
    )
    joined_df = session.sql(
        "SELECT gton_tnope, day_of_week FROM fact_bus_stop_passenger JOIN dim_date USING (base_ymd)"
    )
    assert (
        collect_rows(joined_df) == [(7, 4)]
        and session.table("dim_date_by_run").count() == 3
    )


def test_date_dimension_is_written_to_warehouse_target(spark, archive, tmp_path):
    lake = Lake(f"{tmp_path}/lake", Warehouse(f"{tmp_path}/elsewhere", "orc"))
    warehouse.dim_date(
        spark,
        archive(
            bus_dong_passenger=[
                area_day(),
                area_day(run_date_plus(1), crtr_dd="20260527"),
            ]
        ),
        lake,
    )
    assert collect_values(
        spark.read.orc(f"{tmp_path}/elsewhere/dim_date_unique"), "base_ymd"
    ) == ["20260527"]


def test_unpartitioned_warehouse_is_read_back_by_run_date(spark, archive, tmp_path):
    # Use Parquet's fully qualified class name to simulate a connector.
    connector_format = (
        "org.apache.spark.sql.execution.datasources.parquet.ParquetFileFormat"
    )
    gzip_options = {"fact_bus_stop_passenger": {"compression": "gzip"}}
    lake = Lake(
        f"{tmp_path}/lake",
        Warehouse(
            f"{tmp_path}/dataset",
            connector_format,
            "append",
            table_options=gzip_options,
        ),
    )
    archive_dir = archive(
        bus_stop_passenger=[passenger(), passenger(run_date_plus(1))],
        bus_dong_passenger=[area_day()],
    )
    warehouse.fact_load(spark, archive_dir, lake, RunDates.on(RUN_DATE))
    load_summary_df = warehouse.fact_load(
        spark, archive_dir, lake, RunDates.on(run_date_plus(1))
    )
    assert collect_values(load_summary_df, "table_name", "dt", "row_count") == [
        ("fact_bus_stop_passenger", run_date_plus(1), 1)
    ]
    assert {path.parent.name for path in tmp_path.glob("*/*.gz.parquet")} == {
        "dataset.fact_bus_stop_passenger"
    }
