"""Tests that reruns with changed input overwrite their run dates and that lake reports read only published data."""

from __future__ import annotations

import pytest

from ridelake import RunDates
from ridelake.analytics.marts import ridership_star_mart, route_daily_ridership
from ridelake.feeds import AREA_BOARDINGS, PASSENGERS, ROUTE_STOPS, ROUTES, STOPS, TRIPS
from ridelake.lake import fact_name
from ridelake.plans import chains, landing
from ridelake.plans.backfill import backfill
from ridelake.plans.merges import merge_passengers
from ridelake.plans.settling import refresh_deduplicated
from ridelake.quality.quarantine import required_key_quarantine
from ridelake.sources.landing import LandedFeed
from ridelake.sources.tables import Tables
from tests.compare import list_data_files, collect_rows, collect_values
from tests.samples import (
    RUN_DATE,
    area_day,
    route_stop_rows,
    make_extract_responses,
    passenger,
    raw_frame,
    route,
    run_date_plus,
    stop,
    trip,
    typed_frame,
    service_ymd,
)


def build_daily_responses(dt=RUN_DATE, portal=1, **passenger_overrides) -> list[dict]:
    row_by_feed = {
        PASSENGERS: passenger(dt, **passenger_overrides),
        TRIPS: trip(dt),
        AREA_BOARDINGS: area_day(dt),
    }
    return [
        response
        for feed, row in row_by_feed.items()
        for response in make_extract_responses(feed, [row], portal, dt)
    ]


def test_failed_daily_rerun_unpublishes_day_and_preserves_other_partitions(
    spark, archive, lake
):
    def run_daily(*responses: dict) -> list[tuple]:
        return collect_rows(
            chains.daily_run_end_to_end(
                spark, archive(api_responses=list(responses)), lake
            ).drop("dt")
        )

    run_daily(*build_daily_responses(), *build_daily_responses(run_date_plus(1), on=3))
    chains.monthly_run_end_to_end(spark, archive(), lake)
    ridership_star_mart(spark, lake.root, lake)
    unaffected_partition = lake.warehouse.table(fact_name(PASSENGERS)).folder_of(
        run_date_plus(1)
    )
    files_before = list_data_files(unaffected_partition)
    assert run_daily(*build_daily_responses(stop="x")) == [
        (1, "gate_failed", 0, 0, 0, None)
    ]
    assert files_before and list_data_files(unaffected_partition) == files_before
    assert collect_values(
        ridership_star_mart(spark, lake.root, lake, RunDates.on(RUN_DATE)), "gton_tnope"
    ) == [3]
    assert run_daily(*build_daily_responses(on=5)) == [(1, "published", 1, 1, 1, 5.0)]


def test_failed_monthly_rerun_unpublishes_snapshot(spark, archive, lake):
    def run_monthly(stop_id) -> list[tuple]:
        rows_by_feed = {
            ROUTES: [route()],
            STOPS: [stop(stop_id)],
            ROUTE_STOPS: route_stop_rows(1, [1, 2]),
            PASSENGERS: [passenger()],
        }
        archive_dir = archive(
            api_responses=[
                response
                for feed, rows in rows_by_feed.items()
                for response in make_extract_responses(feed, rows)
            ]
        )
        return collect_rows(
            chains.monthly_run_end_to_end(spark, archive_dir, lake).drop(
                "portal_id", "dt"
            )
        )

    assert run_monthly(1) == [("published", 1, 1, 2)]
    assert run_monthly("x") == [("gate_failed", 0, 0, 0)]
    assert Tables(spark, lake).current(ROUTES).isEmpty()


@pytest.mark.parametrize(
    ("job", "feed", "row"),
    [
        (landing.daily_raw_landing, PASSENGERS, passenger()),
        (landing.monthly_raw_landing, ROUTES, route()),
    ],
)
def test_failed_fetch_removes_previously_landed_records(
    spark, archive, lake, job, feed, row
):
    def run_landing(total: int) -> list[tuple]:
        archive_dir = archive(
            api_responses=make_extract_responses(feed, [row], total=total)
        )
        return collect_values(job(spark, archive_dir, lake), "landed", "landed_rows")

    assert run_landing(total=1) == [(True, 1)]
    assert run_landing(total=2) == [(False, 0)]
    assert LandedFeed(spark, lake, feed).dates() == []


def test_redelivered_row_is_never_both_accepted_and_quarantined(spark, archive, lake):
    def run_quarantine(*stop_ids) -> tuple[int, int]:
        archive_dir = archive(
            bus_stop_passenger=[passenger(stop=stop_id) for stop_id in stop_ids]
        )
        quarantined_count = required_key_quarantine(spark, archive_dir, lake).count()
        assert (
            quarantined_count
            == lake.log(f"quarantine/{PASSENGERS.name}").read(spark, "dt date").count()
        )
        return (
            lake.typed(PASSENGERS).read(spark, PASSENGERS.table_schema).count(),
            quarantined_count,
        )

    assert [run_quarantine(1, "x"), run_quarantine(1, 2), run_quarantine("x", "y")] == [
        (1, 1),
        (2, 0),
        (0, 2),
    ]


def test_corrected_delivery_clears_its_rejected_rows_from_log(spark, lake):
    merge_passengers(
        typed_frame(
            spark,
            PASSENGERS,
            [passenger(stop="x"), passenger(run_date_plus(1), stop="x")],
        ),
        lake,
    )
    merge_passengers(typed_frame(spark, PASSENGERS, [passenger()]), lake)
    assert collect_values(lake.log("rejected_passengers").read(spark), "dt") == [
        run_date_plus(1)
    ]


def test_reports_exclude_portal_that_failed_quality_gate(spark, archive, lake):
    invalid_responses = make_extract_responses(
        PASSENGERS,
        [passenger(route=2, on=1000, rte_no="held"), passenger(stop="x")],
        portal=2,
    )
    chains.daily_run_end_to_end(
        spark,
        archive(
            api_responses=[
                *build_daily_responses(on=4),
                *build_daily_responses(portal=2)[2:],
                *invalid_responses,
            ]
        ),
        lake,
    )
    assert collect_values(
        route_daily_ridership(spark, lake.root), "rte_id", "boardings", "network_share"
    ) == [(1, 4, 1)]
    assert collect_values(
        Tables(spark, lake).published_with_names(PASSENGERS), "rte_nm"
    ) == ["10"]
    assert Tables(spark, lake).typed(PASSENGERS).count() == 3


def test_reports_include_only_dates_published_by_backfill(spark, lake):
    rows_by_feed = {PASSENGERS: [passenger(), passenger(run_date_plus(1), stop=None)]}
    rows_by_feed |= {
        feed: [make_row(RUN_DATE), make_row(run_date_plus(1))]
        for feed, make_row in ((TRIPS, trip), (AREA_BOARDINGS, area_day))
    }
    backfill(
        spark,
        {feed: raw_frame(spark, feed, rows) for feed, rows in rows_by_feed.items()},
        lake,
    )
    assert collect_values(route_daily_ridership(spark, lake.root), "service_day") == [
        run_date_plus(-5)
    ]
    assert collect_values(
        Tables(spark, lake).published_with_names(PASSENGERS), "dt", "rte_nm"
    ) == [(RUN_DATE, "10")]


def test_materialized_deduplicated_rows_are_read_without_shuffle_until_stale(
    spark, lake, capsys
):
    def publish(rows: list[dict], *dates) -> None:
        lake.warehouse.load(
            fact_name(PASSENGERS), typed_frame(spark, PASSENGERS, rows), dates=dates
        )

    def get_boardings_and_shuffle_flag() -> tuple[list, bool]:
        deduplicated_df = Tables(spark, lake).settled(PASSENGERS, through="gton_tnope")
        deduplicated_df.explain()
        return (
            collect_values(deduplicated_df, "gton_tnope"),
            "Exchange" in capsys.readouterr().out,
        )

    publish([passenger(on=1), passenger(run_date_plus(1), on=2)])
    assert refresh_deduplicated(spark, lake, PASSENGERS) == [
        run_date_plus(-5),
        run_date_plus(-4),
    ]
    assert get_boardings_and_shuffle_flag() == ([1, 2], False)
    publish(
        [
            passenger(run_date_plus(2), on=3),
            passenger(run_date_plus(2), on=9, use_ymd=service_ymd(RUN_DATE)),
        ]
    )
    assert get_boardings_and_shuffle_flag() == ([2, 3, 9], True)
    assert refresh_deduplicated(spark, lake, PASSENGERS) == [
        run_date_plus(-5),
        run_date_plus(-3),
    ]
    assert get_boardings_and_shuffle_flag() == ([2, 3, 9], False)
    publish([], run_date_plus(2))
    assert refresh_deduplicated(spark, lake, PASSENGERS) == [
        run_date_plus(-5),
        run_date_plus(-3),
    ]
    assert get_boardings_and_shuffle_flag() == ([1, 2], False)
    assert refresh_deduplicated(spark, lake, PASSENGERS) == []
