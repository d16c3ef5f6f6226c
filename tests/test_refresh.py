"""Tests for incremental refresh of derived tables."""

from __future__ import annotations

import pytest

from ridelake import RunDates
from ridelake.analytics.marts import ridership_star_mart, route_daily_ridership
from ridelake.analytics.summaries import approx_active_network
from tests.compare import list_data_files, collect_rows, collect_values
from tests.samples import RUN_DATE, passenger, run_date_plus, trip, service_ymd

EARLIER_ROWS = [
    passenger(on=5),
    passenger(route=2, on=5),
    passenger(run_date_plus(1), stop=2),
]
LATEST_ROWS = [
    passenger(run_date_plus(2)),
    passenger(run_date_plus(2), on=15, use_ymd=service_ymd(RUN_DATE)),
    passenger(run_date_plus(2), stop=3, use_ymd=service_ymd(RUN_DATE)),
]


@pytest.mark.parametrize(
    "report", [ridership_star_mart, route_daily_ridership, approx_active_network]
)
def test_repeated_incremental_refresh_matches_full_rebuild(
    spark, archive, lake, report
):
    report(spark, archive(bus_stop_passenger=EARLIER_ROWS), lake)
    archive_dir = archive(
        bus_stop_passenger=[
            *EARLIER_ROWS,
            *LATEST_ROWS,
            passenger(run_date_plus(2), use_ymd="20260231"),
        ]
    )
    report(spark, archive_dir, lake, RunDates.on(run_date_plus(2)))
    assert collect_rows(
        report(spark, archive_dir, lake, RunDates.on(run_date_plus(2)))
    ) == collect_rows(report(spark, archive_dir))


def test_late_trip_row_refreshes_only_affected_star_mart_partition(
    spark, archive, lake
):
    ridership_star_mart(spark, archive(bus_stop_passenger=EARLIER_ROWS), lake)
    unaffected_partition = lake.mart("ridership_star_mart", ("service_day",)).folder_of(
        run_date_plus(-4)
    )
    files_before = list_data_files(unaffected_partition)
    archive_dir = archive(
        bus_stop_passenger=EARLIER_ROWS,
        bus_stop_trip_count=[trip(run_date_plus(9), crtr_dd=service_ymd(RUN_DATE))],
    )
    assert collect_values(
        ridership_star_mart(spark, archive_dir, lake, RunDates.on(run_date_plus(9))),
        "bus_opr",
    ) == [None, None, 24]
    assert files_before and list_data_files(unaffected_partition) == files_before
