"""End-to-end tests for pipeline runs from API responses to the warehouse, and for the backfill."""

from __future__ import annotations

import pytest

from ridelake import Lake, Warehouse
from ridelake.feeds import AREA_BOARDINGS, PASSENGERS, ROUTE_STOPS, ROUTES, STOPS, TRIPS
from ridelake.lake import DIM_DATE, DIM_ROUTE, fact_name
from ridelake.plans import chains
from ridelake.plans.backfill import backfill, read_backfill_ledger
from tests.compare import list_data_files, collect_rows, collect_values
from tests.faults import stopped_at
from tests.samples import (
    RUN_DATE,
    area_day,
    route_stop_rows,
    make_extract_responses,
    passenger,
    raw_frame,
    response_frame,
    route,
    run_date_plus,
    stop,
    trip,
)

DAILY_ROWS = {
    PASSENGERS: [passenger(on=3), passenger(on=4)],
    TRIPS: [trip()],
    AREA_BOARDINGS: [area_day()],
}
MONTHLY_ROWS = {
    ROUTES: [route()],
    STOPS: [stop()],
    ROUTE_STOPS: route_stop_rows(1, [1, 2]),
    PASSENGERS: [passenger()],
}


def make_delivery_responses(spark, *portal_deliveries: dict):
    extracts = (
        (portal, feed, rows)
        for portal, rows_by_feed in enumerate(portal_deliveries, 1)
        for feed, rows in rows_by_feed.items()
    )
    return response_frame(
        spark,
        [
            r
            for portal, feed, rows in extracts
            if rows
            for r in make_extract_responses(feed, rows, portal)
        ],
    )


def test_restarted_daily_run_publishes_only_valid_deliveries(spark, lake):
    responses_df = make_delivery_responses(
        spark,
        DAILY_ROWS,
        DAILY_ROWS | {TRIPS: None},
        DAILY_ROWS
        | {PASSENGERS: [passenger(stop="x")], TRIPS: [trip(crtr_dd="20200101")]},
    )
    with stopped_at(fact_name(TRIPS)):
        chains.run_daily(responses_df, lake)
    status_df = chains.run_daily(responses_df, lake)

    assert collect_values(
        lake.log("daily_runs").read(spark), "portal_id", "status", "reasons"
    ) == [
        (1, "published", []),
        (2, "fetch_failed", ["bus_stop_trip_count:missing"]),
        (
            3,
            "gate_failed",
            ["bus_stop_passenger:not_null:stop_id", "bus_stop_trip_count:non_empty"],
        ),
    ]
    assert collect_rows(
        chains.with_stored_totals(status_df, lake.warehouse, chains.FACT_COUNTS).drop(
            "dt", "status"
        )
    ) == [
        (1, 2, 1, 1, 7.0),
        (2, 0, 0, 0, None),
        (3, 0, 0, 0, None),
    ]
    assert collect_values(
        lake.warehouse.table(DIM_DATE).read(spark), "portal_id", "base_ymd"
    ) == [(1, "20260527")]


def test_rerun_quality_checks_ignore_previously_landed_data(spark, lake):
    chains.run_daily(make_delivery_responses(spark, DAILY_ROWS), lake)
    status_df = chains.run_daily(
        make_delivery_responses(
            spark, DAILY_ROWS | {TRIPS: [trip(crtr_dd="20200101")]}
        ),
        lake,
    )
    assert collect_values(status_df, "status", "reasons") == [
        ("gate_failed", ["bus_stop_trip_count:non_empty"])
    ]
    assert not lake.typed(TRIPS).dates(spark) and not lake.warehouse.table(
        fact_name(PASSENGERS)
    ).dates(spark)


def test_monthly_run_rejects_master_data_with_schema_drift(spark, lake):
    route_without_dist = {
        name: value for name, value in route().items() if name != "dist"
    }
    responses_df = make_delivery_responses(
        spark,
        MONTHLY_ROWS | {ROUTES: [route(dist=None)]},
        MONTHLY_ROWS | {STOPS: [stop(note=None)]},
        MONTHLY_ROWS | {ROUTES: [route_without_dist]},
        MONTHLY_ROWS | {PASSENGERS: None},
        MONTHLY_ROWS | {PASSENGERS: [passenger(route=55)]},
        {PASSENGERS: [passenger()]},
    )
    assert collect_values(
        chains.run_monthly(responses_df, lake), "portal_id", "status", "reasons"
    ) == [
        (1, "published", []),
        (2, "gate_failed", ["bus_stop:fields"]),
        (3, "gate_failed", ["bus_route:fields"]),
        (4, "fetch_failed", ["bus_stop_passenger:missing"]),
        (5, "published", []),
    ]
    assert collect_values(
        lake.warehouse.table(DIM_ROUTE).read(spark), "portal_id", "rte_id_2"
    ) == [(1, 1), (5, 55)]


def test_restarted_backfill_skips_completed_dates_and_loads_remaining(spark, lake):
    run_dates = [run_date_plus(offset) for offset in range(4)]
    rows_by_feed = {
        PASSENGERS: [passenger(dt) for dt in run_dates]
        + [passenger(run_date_plus(1), route=None)],
        TRIPS: [trip(dt) for dt in run_dates],
        AREA_BOARDINGS: [area_day(dt) for dt in run_dates],
    }
    raw_dfs = {
        feed: raw_frame(spark, feed, rows) for feed, rows in rows_by_feed.items()
    }
    with stopped_at(fact_name(TRIPS), after=1):
        backfill(spark, raw_dfs, lake, dates_per_step=2)
    passenger_table, trip_table = (
        lake.warehouse.table(fact_name(feed)) for feed in (PASSENGERS, TRIPS)
    )
    assert (passenger_table.dates(spark), trip_table.dates(spark)) == (
        [RUN_DATE, run_date_plus(2), run_date_plus(3)],
        [RUN_DATE],
    )

    files_before_restart = list_data_files(passenger_table.folder_of(RUN_DATE))
    assert backfill(spark, raw_dfs, lake, dates_per_step=2) == [
        run_date_plus(2),
        run_date_plus(3),
    ]
    assert backfill(spark, raw_dfs, lake) == []
    assert list_data_files(passenger_table.folder_of(RUN_DATE)) == files_before_restart
    assert (
        collect_values(passenger_table.read(spark), "dt")
        == collect_values(trip_table.read(spark), "dt")
        == [RUN_DATE, run_date_plus(2), run_date_plus(3)]
    )
    held_df = read_backfill_ledger(spark, lake).filter("status = 'held'")
    assert collect_values(held_df, "dt", "reasons") == [
        (run_date_plus(1), ["bus_stop_passenger:not_null:rte_id"])
    ]

    raw_dfs[PASSENGERS] = raw_frame(spark, PASSENGERS, rows_by_feed[PASSENGERS][:-1])
    assert backfill(spark, raw_dfs, lake, retry_held=True) == [run_date_plus(1)]
    assert collect_values(read_backfill_ledger(spark, lake), "dt", "status") == [
        (dt, "published") for dt in run_dates
    ]


def test_backfill_rejects_append_mode_warehouse(spark, tmp_path):
    with pytest.raises(ValueError, match="replaces run dates"):
        backfill(
            spark, {}, Lake(str(tmp_path), Warehouse(str(tmp_path), mode="append"))
        )
