"""Tests for fact table upserts and the SCD Type 2 stop history."""

from __future__ import annotations

import shutil

import pytest

from ridelake.feeds import PASSENGERS, STOPS
from ridelake.plans import merges
from tests.compare import list_data_files, collect_rows, collect_values
from tests.faults import stopped_at
from tests.samples import (
    RUN_DATE,
    passenger,
    run_date_plus,
    stop,
    typed_frame,
    service_ymd,
)

SERVICE_DAY = run_date_plus(-5)


def merge_passenger_rows(spark, lake, *rows: dict) -> None:
    merges.merge_passengers(typed_frame(spark, PASSENGERS, list(rows)), lake)


def read_passenger_facts(spark, lake) -> list[tuple]:
    fact_df = merges.keyed_passenger_fact(lake).read(
        spark, merges.PASSENGER_FACT_SCHEMA
    )
    return collect_values(
        fact_df, "service_day", "stop_id", "gton_tnope", "first_dt", "last_dt"
    )


def test_merge_keeps_latest_record_regardless_of_batch_order(spark, lake):
    initial_batch = [
        passenger(stop=1, on=9),
        passenger(stop=2, on=2),
        passenger(stop=2, on=3),
        passenger(stop="x"),
    ]
    correction_batch = [
        passenger(run_date_plus(9), stop=1, on=None, use_ymd=service_ymd(RUN_DATE))
    ]
    for batch in (correction_batch, initial_batch, initial_batch):
        merge_passenger_rows(spark, lake, *batch)
    assert read_passenger_facts(spark, lake) == [
        (SERVICE_DAY, 1, None, RUN_DATE, run_date_plus(9)),
        (SERVICE_DAY, 2, 3, RUN_DATE, RUN_DATE),
    ]
    assert collect_values(
        lake.log("rejected_passengers").read(spark), "dt", "stop_id"
    ) == [(RUN_DATE, None)]


def test_merge_does_not_rewrite_unaffected_partitions(spark, lake):
    merge_passenger_rows(spark, lake, passenger())
    partition_dir = merges.keyed_passenger_fact(lake).folder_of(SERVICE_DAY)
    files_before = list_data_files(partition_dir)
    merge_passenger_rows(spark, lake, passenger(run_date_plus(1)))
    assert files_before and list_data_files(partition_dir) == files_before


def test_merge_recovers_from_interrupted_partition_swap_without_data_loss(spark, lake):
    merge_passenger_rows(spark, lake, passenger(stop=1))
    late_row = passenger(run_date_plus(3), stop=2, use_ymd=service_ymd(RUN_DATE))
    with stopped_at("keyed_stop_passenger"):
        merge_passenger_rows(spark, lake, late_row)
    # Simulate the worst case: a crash after the old partition is deleted but before the new one is in place.
    shutil.rmtree(merges.keyed_passenger_fact(lake).folder_of(SERVICE_DAY))
    merge_passenger_rows(spark, lake, late_row)
    assert read_passenger_facts(spark, lake) == [
        (SERVICE_DAY, 1, 1, RUN_DATE, RUN_DATE),
        (SERVICE_DAY, 2, 1, run_date_plus(3), run_date_plus(3)),
    ]


def test_stop_history_merges_snapshots_incrementally(spark, lake):
    def merge_snapshot(dt, stop_names: dict) -> list[tuple]:
        stops = [
            stop(stop_id, dt=dt, crtr_nm=name) for stop_id, name in stop_names.items()
        ]
        merges.merge_snapshots(
            typed_frame(spark, STOPS, stops), merges.STOP_HISTORY, lake
        )
        history_df = merges.STOP_HISTORY.read(spark, lake)
        return collect_rows(
            history_df.select(
                "stop_id", "valid_from", "valid_to", "is_current", "stop_nm"
            )
        )

    merge_snapshot(RUN_DATE, {1: None, 2: "old", 3: "returns"})
    merge_snapshot(run_date_plus(30), {1: None, 2: "new"})
    latest_snapshot = {1: None, 3: "returns"}
    assert (
        merge_snapshot(run_date_plus(61), latest_snapshot)
        == merge_snapshot(run_date_plus(61), latest_snapshot)
        == [
            (1, RUN_DATE, None, True, None),
            (2, RUN_DATE, run_date_plus(30), False, "old"),
            (2, run_date_plus(30), run_date_plus(61), False, "new"),
            (3, RUN_DATE, run_date_plus(30), False, "returns"),
            (3, run_date_plus(61), None, True, "returns"),
        ]
    )
    with pytest.raises(ValueError, match="merge the later snapshots"):
        merge_snapshot(run_date_plus(30), latest_snapshot)
