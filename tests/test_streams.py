"""Tests for streaming queries with incremental file input, mid-batch failures and restarts."""

from __future__ import annotations

import os
import time
from pathlib import Path

import pytest

from ridelake.feeds import AREA_BOARDINGS, PASSENGERS, ROUTES, STOPS, TRIPS
from ridelake.lake import DIM_STOP
from ridelake.plans.merges import keyed_area_fact
from ridelake.streaming import completion, ingest, pairing, totals
from ridelake.streaming.periods import OpenPeriodState
from ridelake.streaming.runner import Pace, await_all
from tests.compare import list_data_files, collect_rows, collect_values
from tests.faults import stopped_at
from tests.samples import (
    RUN_DATE,
    area_day,
    api_envelope,
    make_extract_responses,
    write_landing_files,
    passenger,
    response,
    response_frame,
    run_date_plus,
    stop,
    trip,
    typed_frame,
    service_ymd,
)

MONDAY = run_date_plus(-7)


def delete_last_commits(lake) -> None:
    """Delete each stream's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in Path(lake.root).glob("streams/**/checkpoint/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def test_typed_ingest_writes_each_record_exactly_once(spark, lake):
    write_landing_files(lake, TRIPS, trip(stop=1), trip(stop=1), trip(stop="x"))
    write_landing_files(lake, TRIPS, trip(run_date_plus(1), stop=2, crtr_dd="20260231"))
    await_all(ingest.start_typed_ingest(spark, lake, pace=Pace(max_files=1)))
    delete_last_commits(lake)
    write_landing_files(lake, TRIPS, trip(stop=3))
    await_all(ingest.start_typed_ingest(spark, lake))

    accepted_df, rejected_df = (
        table.read(spark) for table in ingest.get_ingest_tables(lake, TRIPS)
    )
    assert collect_values(accepted_df, "stop_id", "dt") == [
        (1, RUN_DATE),
        (1, RUN_DATE),
        (2, run_date_plus(1)),
        (3, RUN_DATE),
    ]
    assert collect_values(rejected_df, "stops_id") == ["x"]


def test_area_upsert_does_not_overwrite_newer_records(spark, lake):
    write_landing_files(
        lake,
        AREA_BOARDINGS,
        area_day(
            run_date_plus(3), 11060810, bus_psng=None, crtr_dd=service_ymd(RUN_DATE)
        ),
    )
    await_all(ingest.start_area_upsert(spark, lake))
    write_landing_files(
        lake,
        AREA_BOARDINGS,
        area_day(RUN_DATE, 11060920, bus_psng=50),
        area_day(RUN_DATE, 2, bus_psng=7),
    )
    with stopped_at("keyed_dong_passenger"):
        await_all(ingest.start_area_upsert(spark, lake))
    await_all(ingest.start_area_upsert(spark, lake))
    stored_rows = collect_values(
        keyed_area_fact(lake).read(spark), "dong_id", "dt", "bus_psng"
    )
    assert stored_rows == [(2, RUN_DATE, 7), (11060920, run_date_plus(3), None)]


def test_weekly_totals_accept_corrections_for_two_weeks_then_evict_state(spark, lake):
    def ingest_rows(*rows: dict) -> None:
        write_landing_files(lake, PASSENGERS, *rows)
        await_all(totals.start_weekly_totals(spark, lake))

    ingest_rows(
        passenger(stop=1, on=10), passenger(stop=1, on=10), passenger(stop=2, on=5)
    )
    on_time_row, late_row = (
        passenger(run_date_plus(days), stop=1, on=days, use_ymd=service_ymd(RUN_DATE))
        for days in (14, 15)
    )
    with stopped_at("late_passengers"):
        ingest_rows(on_time_row, late_row, passenger(run_date_plus(70), on=1))
    ingest_rows(passenger(run_date_plus(71), on=2))

    weekly_df = totals.weekly_totals(lake).read(spark, totals.WEEKLY_SCHEMA)
    assert collect_rows(weekly_df) == [
        (MONDAY, 1, 2, 19.0),
        (run_date_plus(63), 1, 2, 3.0),
    ]
    assert collect_values(totals.late_passengers(lake).read(spark), "dt") == [
        run_date_plus(15)
    ]
    state_df = OpenPeriodState.table(lake, "weekly_totals", "week_start").read(spark)
    assert collect_values(state_df, "dt") == [run_date_plus(70), run_date_plus(71)]


def test_stop_type_totals_use_effective_snapshot_and_count_replayed_batch_once(
    spark, lake
):
    stops = [
        stop(1, crtr_type="old"),
        stop(2, crtr_type=None),
        stop(1, dt=run_date_plus(9), crtr_type="new"),
    ]
    lake.warehouse.load(DIM_STOP, typed_frame(spark, STOPS, stops))
    write_landing_files(
        lake,
        PASSENGERS,
        passenger(run_date_plus(9), stop=1),
        passenger(run_date_plus(9), stop=2),
        passenger(stop=1, on=2),
    )
    await_all(totals.start_stop_type_totals(spark, lake))
    write_landing_files(
        lake, PASSENGERS, passenger(stop=1, on=3), passenger(stop=2, on=None)
    )
    with stopped_at("marts/stop_type_totals", write="overwrite"):
        await_all(totals.start_stop_type_totals(spark, lake))
    await_all(totals.start_stop_type_totals(spark, lake))

    assert collect_values(
        totals.stop_type_totals(lake).read(spark),
        "dt",
        "stop_type",
        "row_count",
        "boardings",
    ) == [
        (RUN_DATE, "(unknown)", 1, None),
        (RUN_DATE, "old", 2, 5.0),
        (run_date_plus(9), "(unlisted)", 1, 1.0),
        (run_date_plus(9), "new", 1, 1.0),
    ]


def test_pairing_joins_across_batches_and_evicts_state_after_one_week(spark, lake):
    def ingest_rows(passengers: list[dict], trips: list[dict]) -> None:
        write_landing_files(lake, PASSENGERS, *passengers)
        write_landing_files(lake, TRIPS, *trips)
        await_all(pairing.start_pairing(spark, lake))

    ingest_rows(
        [
            passenger(on=12),
            *(passenger(stop=unmatched_stop_id) for unmatched_stop_id in range(2, 30)),
        ],
        [trip(bus_opr=4)],
    )
    delete_last_commits(lake)
    ingest_rows([passenger(on=12), passenger(run_date_plus(60), stop=98)], [])
    corrections = [
        trip(run_date_plus(days), bus_opr=0, crtr_dd=service_ymd(RUN_DATE))
        for days in (7, 8)
    ]
    ingest_rows([], [*corrections, trip(run_date_plus(60), stop=99)])
    ingest_rows([passenger(run_date_plus(60), stop=98)], [])

    pairs = collect_values(
        pairing.report_pairs_table(lake).read(spark),
        "passenger_dt",
        "trip_dt",
        "boardings_per_call",
    )
    assert pairs == [(RUN_DATE, RUN_DATE, 3.0), (RUN_DATE, run_date_plus(7), None)]
    assert collect_values(
        OpenPeriodState.table(lake, "pairing", "service_day").read(spark), "stop_id"
    ) == [98, 99]

    ingest_rows([passenger(on=13)], [])
    assert collect_values(pairing.late_reports(lake).read(spark), "dt", "amount") == [
        (RUN_DATE, 13)
    ]


def test_notice_is_emitted_once_when_extract_first_completes(spark, lake):
    def ingest_responses(*responses: dict) -> None:
        lake.inbox.append(response_frame(spark, list(responses)))
        await_all(completion.start_completion_watch(spark, lake))

    def make_page(record_count: int, second: int) -> dict:
        return response(
            ROUTES, api_envelope(ROUTES, 2, [{}] * record_count), second=second
        )

    ingest_responses(
        response(ROUTES, api_envelope(ROUTES, 2, [{}]), 1, 1), make_page(1, second=1)
    )
    complete_page = make_page(2, second=2)
    ingest_responses(complete_page, response(ROUTES, None, second=3))
    delete_last_commits(lake)
    ingest_responses(make_page(2, second=70), make_page(1, second=140))

    notices_df = completion.completion_notices(lake).read(
        spark, completion.NOTICE_SCHEMA
    )
    assert collect_values(notices_df, "completed_at") == [complete_page["fetched_at"]]
    progress_df = completion.extract_progress(lake).read(
        spark, completion.PROGRESS_SCHEMA
    )
    assert collect_rows(progress_df) == [
        (1, ROUTES.name, RUN_DATE, complete_page["fetched_at"], 2, 1, False)
    ]


def test_batch_evaluates_only_extracts_with_new_responses(spark, lake, monkeypatch):
    lake.inbox.append(
        response_frame(spark, make_extract_responses(ROUTES, [{}], portal=1))
    )
    await_all(completion.start_completion_watch(spark, lake))
    evaluated_portals = set()
    original_first_completions = completion.first_completions

    def spy_first_completions(headers_df):
        evaluated_portals.update(collect_values(headers_df, "portal_id"))
        return original_first_completions(headers_df)

    monkeypatch.setattr(completion, "first_completions", spy_first_completions)
    lake.inbox.append(
        response_frame(spark, make_extract_responses(ROUTES, [{}], portal=2))
    )
    await_all(completion.start_completion_watch(spark, lake))
    assert evaluated_portals == {2}
    assert collect_values(
        completion.extract_progress(lake).read(spark), "portal_id", "complete"
    ) == [(1, True), (2, True)]


@pytest.mark.parametrize("max_files", [1, 2, 16, None])
def test_results_are_independent_of_batch_size_with_out_of_order_files(
    spark, lake, max_files
):
    for feed, make_row in ((PASSENGERS, passenger), (TRIPS, trip)):
        correction = make_row(
            run_date_plus(3),
            **{feed.source_of("base_ymd"): service_ymd(RUN_DATE), feed.measure: 48},
        )
        rows = [
            make_row(run_date_plus(70)),
            correction,
            make_row(run_date_plus(35)),
            make_row(RUN_DATE),
        ]
        write_landing_files(lake, feed, *rows)
        for age_seconds, row in enumerate(reversed(rows), 1):
            (path,) = list_data_files(f"{lake.landing_folder(feed)}/dt={row['dt']}")
            os.utime(path, (time.time() - age_seconds,) * 2)
    trigger_config = Pace(max_files=max_files)
    await_all(
        totals.start_weekly_totals(spark, lake, trigger_config)
        + pairing.start_pairing(spark, lake, trigger_config)
    )

    weekly_df = totals.weekly_totals(lake).read(spark, totals.WEEKLY_SCHEMA)
    assert collect_rows(weekly_df) == [
        (MONDAY, 1, 1, 48.0),
        (run_date_plus(28), 1, 1, 1.0),
        (run_date_plus(63), 1, 1, 1.0),
    ]
    day_offsets = [(0, 0), (0, 3), (3, 0), (3, 3), (35, 35), (70, 70)]
    pairs = collect_values(
        pairing.report_pairs_table(lake).read(spark), "passenger_dt", "trip_dt"
    )
    assert pairs == [
        (run_date_plus(passenger_offset), run_date_plus(trip_offset))
        for passenger_offset, trip_offset in day_offsets
    ]


def test_single_row_batch_does_not_read_unaffected_state_partitions(spark, lake):
    def run_streams() -> None:
        await_all(
            totals.start_weekly_totals(spark, lake) + pairing.start_pairing(spark, lake)
        )

    write_landing_files(lake, PASSENGERS, passenger(), passenger(run_date_plus(7)))
    write_landing_files(lake, TRIPS, trip(run_date_plus(7), stop=2))
    run_streams()
    unaffected_partitions = [
        OpenPeriodState.table(lake, "weekly_totals", "week_start").folder_of(MONDAY),
        OpenPeriodState.table(lake, "pairing", "service_day").folder_of(
            run_date_plus(-5)
        ),
        totals.weekly_totals(lake).folder_of(MONDAY),
    ]
    unaffected_files = [
        path
        for partition in unaffected_partitions
        for path in list_data_files(partition)
    ]
    # Corrupt these files so that any attempt to read them fails.
    for path in unaffected_files:
        path.write_text("not parquet")
    write_landing_files(lake, PASSENGERS, passenger(run_date_plus(7), stop=2))
    run_streams()
    assert [path.read_text() for path in unaffected_files] == ["not parquet"] * 3
    assert collect_values(pairing.report_pairs_table(lake).read(spark), "stop_id") == [
        2
    ]
    assert collect_values(
        totals.weekly_totals(lake).read(spark, dates=[RUN_DATE]), "stop_days"
    ) == [2]
