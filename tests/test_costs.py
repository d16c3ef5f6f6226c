"""Tests that jobs avoid unnecessary shuffles, sorts and storage. All test data is synthetic."""

from __future__ import annotations

from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ridelake.analytics import service
from ridelake.crosscheck import get_equivalent_sql
from ridelake.feeds import PASSENGERS, TRIPS
from ridelake.lake import fact_name
from ridelake.ml.route_types import build_route_features
from ridelake.operators import joins, settle
from ridelake.operators.repeats import possibly_repeated
from ridelake.plans.typed import daily_typed_load
from ridelake.plans.warehouse import fact_load
from ridelake.quality import keys
from ridelake.sinks.table import Table
from ridelake.sources.tables import Tables
from ridelake.streaming import ingest, pairing, totals
from tests.compare import (
    assert_matches_sql,
    list_data_files,
    collect_rows,
    collect_values,
)
from tests.costs import (
    plan_text,
    get_dedup_task_counts,
    write_split_archive,
    stored_bytes,
)
from tests.samples import (
    RUN_DATE,
    area_day,
    boundary,
    json_lines,
    passenger,
    route,
    run_date_plus,
    stop,
    trip,
    service_ymd,
)

STOP_IDS = range(1500)
TRIP_ROWS = [
    trip(day, stop=stop_id)
    for day in (RUN_DATE, run_date_plus(1))
    for stop_id in STOP_IDS
]
PASSENGER_ROWS = [
    passenger(day, stop=stop_id, on=48)
    for day in (RUN_DATE, run_date_plus(1))
    for stop_id in STOP_IDS
]


@pytest.fixture(scope="module")
def network(spark, tmp_path_factory) -> str:
    """Write an archive with two days of data for one route whose stops are all in one area."""
    return write_split_archive(
        spark,
        tmp_path_factory.mktemp("network"),
        bus_stop_trip_count=TRIP_ROWS,
        bus_stop_passenger=PASSENGER_ROWS,
        bus_dong_passenger=[area_day(RUN_DATE), area_day(run_date_plus(1))],
        bus_route=[route()],
        bus_stop=[stop(stop_id, 1.25, 1.75) for stop_id in STOP_IDS],
        dong_boundary=[boundary()],
    )


@pytest.fixture
def writes(monkeypatch) -> dict[str, list]:
    """Capture each DataFrame passed to the writer, keyed by table directory name."""
    dfs_by_table = defaultdict(list)
    original_laid_out = Table._laid_out

    def capture_write(table: Table, df):
        dfs_by_table[Path(table.path).name].append(original_laid_out(table, df))
        return original_laid_out(table, df)

    monkeypatch.setattr(Table, "_laid_out", capture_write)
    return dfs_by_table


def uses_concurrent_writers(df) -> bool:
    max_writers = int(
        df.sparkSession.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    )
    return max_writers > 0 and "Exchange" not in plan_text(df)


def test_typed_load_compresses_landing_files_and_avoids_shuffle_and_sort(
    spark, network, lake, writes
):
    summary = daily_typed_load(spark, network, lake).filter(
        F.col("table_name") == TRIPS.name
    )
    assert collect_values(summary, "dt", "row_count", "measure_sum") == [
        (RUN_DATE, 1500, 36000),
        (run_date_plus(1), 1500, 36000),
    ]
    assert stored_bytes(lake.landing_folder(TRIPS)) < len(json_lines(TRIP_ROWS)) / 10
    assert [
        uses_concurrent_writers(df)
        for df in writes[f"feed={TRIPS.name}"] + writes[TRIPS.name]
    ] == [True, True]


def test_typed_load_respects_session_config_without_modifying_it(spark, network, lake):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.compression.codec", "zstd")
    original_conf = session.conf.getAll
    daily_typed_load(session, network, lake)
    assert {path.suffixes[-2] for path in list_data_files(lake.typed(TRIPS).path)} == {
        ".zstd"
    }
    assert session.conf.getAll == original_conf


def list_scratch_files(spark) -> set[Path]:
    return set(list_data_files(f"{spark.conf.get('spark.checkpoint.dir')}/ridelake"))


def test_stream_join_leaves_no_scratch_files_and_writes_large_batches_without_rebalance(
    spark, network, lake, writes, monkeypatch
):
    monkeypatch.setattr(pairing, "SMALL_BATCH_ROWS", 100)
    files_before = list_scratch_files(spark)
    joined_df = pairing.stream_passenger_trip_join(spark, network, lake)
    assert collect_values(joined_df, "stop_id", "boardings_per_call") == sorted(
        [(stop_id, 2) for stop_id in STOP_IDS] * 2
    )
    assert list_scratch_files(spark) == files_before
    assert ["REBALANCE" in plan_text(df) for df in writes["boardings_per_call"]] == [
        False,
        False,
    ]
    assert [uses_concurrent_writers(df) for df in writes["open"]] == [True, True]


def test_typed_ingest_stream_replays_from_compressed_files(spark, network, lake):
    assert collect_rows(ingest.stream_typed_ingest(spark, network, lake)) == [
        (day, 1500, 0, 36000) for day in (RUN_DATE, run_date_plus(1))
    ]
    assert stored_bytes(lake.landing_folder(TRIPS)) < len(json_lines(TRIP_ROWS)) / 10


@pytest.fixture
def small_shares(spark, monkeypatch):
    """Return a session with the rows-per-task target lowered so the 3,000 trip rows need six tasks."""
    monkeypatch.setattr(settle, "TASK_ROWS", 500)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


def test_route_features_sort_trips_in_fixed_size_partitions(small_shares, network):
    features = build_route_features(Tables(small_shares, network))
    assert get_dedup_task_counts(features) == [6]
    assert collect_values(features, "rte_id", "daily_calls") == [(1, 24)]


@pytest.mark.parametrize("by_ids", [False, True])
def test_hot_key_is_deduplicated_before_repartitioning(
    small_shares, tmp_path, monkeypatch, by_ids
):
    duplicates = [trip(hours=(i % 3, i % 7, None)) for i in range(900)]
    edge_cases = [
        trip(run_date_plus(2), stop=2, hours=(None,), crtr_dd=service_ymd(RUN_DATE)),
        trip(stop=None),
        trip(crtr_dd="20260231"),
    ]
    archive_dir = write_split_archive(
        small_shares,
        tmp_path,
        bus_stop_trip_count=[*duplicates, *TRIP_ROWS[2:102], *edge_cases],
    )
    typed_df = Tables(small_shares, archive_dir).typed(TRIPS)
    expected = collect_rows(settle.deduplicate_daily(typed_df, TRIPS))
    input_dfs = []
    original_greatest = settle.greatest_per_key
    monkeypatch.setattr(
        settle,
        "greatest_per_key",
        lambda df, *args: input_dfs.append(df) or original_greatest(df, *args),
    )
    assert (
        collect_rows(settle.deduplicate_wide(typed_df, TRIPS, by_ids=by_ids))
        == expected
    )
    assert (len(expected), input_dfs[-1].count()) == (101, 102)


def test_weekly_totals_leave_no_scratch_files_and_write_state_without_shuffle(
    spark, network, lake, writes, monkeypatch
):
    monkeypatch.setattr(totals, "SMALL_BATCH_ROWS", 100)
    files_before = list_scratch_files(spark)
    assert collect_rows(totals.stream_route_weekly_totals(spark, network, lake)) == [
        (run_date_plus(-7), 1, 3000, 144000)
    ]
    assert list_scratch_files(spark) == files_before
    assert [uses_concurrent_writers(df) for df in writes["open"]] == [True, True]


def test_duplicate_key_report_compares_only_rows_with_duplicate_keys(
    spark, archive, monkeypatch
):
    candidate_dfs = []

    def capture_candidates(df, key):
        candidate_dfs.append(possibly_repeated(df, key))
        return possibly_repeated(df, key)

    monkeypatch.setattr(keys, "possibly_repeated", capture_candidates)
    swapped_null_rows = [trip(stop=-1, hours=(1, None)), trip(stop=-1, hours=(None, 1))]
    archive_dir = archive(
        bus_stop_trip_count=[
            *TRIP_ROWS,
            trip(stop="07"),
            *swapped_null_rows,
            trip(stop=None),
            trip(stop=None),
        ]
    )
    report = keys.duplicate_key_report(spark, archive_dir).drop("table_name")
    assert collect_rows(report) == [
        (RUN_DATE, 2, 1501, 2, 1, 2),
        (run_date_plus(1), 0, 1500, 0, 0, 0),
    ]
    assert sum(df.count() for df in candidate_dfs) == 6


def test_saturated_bitmap_has_no_false_negatives(spark):
    df = spark.range(3000).select((F.col("id") % 2000).alias("key"))
    assert collect_values(
        possibly_repeated(df, ["key"], words=1).filter("key < 1000"), "key"
    ) == sorted([*range(1000)] * 2)


def test_area_supply_sorts_trips_in_fixed_size_partitions(
    small_shares, network, monkeypatch
):
    task_counts = []
    original_checkpoint = service.checkpoint
    monkeypatch.setattr(
        service,
        "checkpoint",
        lambda df: task_counts.extend(get_dedup_task_counts(df))
        or original_checkpoint(df),
    )
    report = service.dong_supply_and_demand(small_shares, network)
    assert task_counts == [6]
    assert collect_values(report, "hour_of_day", "boardings", "bus_calls") == [
        (hour, 2, 3000) for hour in range(24)
    ]


def test_stop_type_totals_replay_from_compressed_files(spark, network, lake):
    totals_df = totals.stream_stop_type_totals(spark, network, lake)
    assert collect_rows(totals_df) == [
        (day, "일반", 1500, 72000, 1500) for day in (RUN_DATE, run_date_plus(1))
    ]
    assert (
        stored_bytes(lake.landing_folder(PASSENGERS))
        < len(json_lines(PASSENGER_ROWS)) / 10
    )


def test_hourly_boardings_sort_trips_in_fixed_size_partitions(small_shares, network):
    report = service.stop_hourly_boardings(small_shares, network)
    assert get_dedup_task_counts(report) == [6]
    assert collect_values(report, "boardings") == [4] * 24 * 1500


def test_fact_load_casts_hourly_columns_without_whole_stage_codegen_and_skips_sort(
    spark, network, lake, writes
):
    summary = fact_load(spark, network, lake).filter(
        F.col("table_name") == fact_name(TRIPS)
    )
    assert collect_values(summary, "dt", "row_count", "measure_sum") == [
        (RUN_DATE, 1500, 36000),
        (run_date_plus(1), 1500, 36000),
    ]
    (typed_df,), (fact_df,) = writes[TRIPS.name], writes[fact_name(TRIPS)]
    assert typed_df.sparkSession.conf.get("spark.sql.codegen.wholeStage") == "false"
    assert uses_concurrent_writers(fact_df)


def test_headways_shuffle_hourly_route_data_once_into_fixed_size_partitions(
    small_shares, network
):
    report = service.stop_hourly_headways(small_shares, network)
    assert get_dedup_task_counts(report) == [6]
    assert (
        sum(
            "Exchange" in line and "rte_id" in line
            for line in plan_text(report).splitlines()
        )
        == 1
    )
    assert (
        collect_values(report, "day_count", "route_count", "headway_min")
        == [(2, 1, 60)] * 24 * 1500
    )


def test_area_supply_sorts_trips_once_when_stops_exceed_broadcast_threshold(
    small_shares, network, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 100)
    small_shares.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plans = []
    original_checkpoint = service.checkpoint
    monkeypatch.setattr(
        service,
        "checkpoint",
        lambda df: plans.append(plan_text(df)) or original_checkpoint(df),
    )
    assert (
        collect_values(
            service.dong_supply_and_demand(small_shares, network), "bus_calls"
        )
        == [3000] * 24
    )
    assert [plan.count("- Sort [") for plan in plans] == [1]


@pytest.fixture(scope="module")
def hub(spark, tmp_path_factory) -> str:
    """Write a skewed archive: a 900-route stop, three-route stops (half outside any area) and two heavily duplicated keys."""
    route_stop_keys = [(route_id, 0) for route_id in range(900)] + [
        (route_id, stop_id) for route_id in range(3) for stop_id in range(1, 41)
    ]
    trips = [
        trip(route=route_id, stop=stop_id, hours=(route_id % 3, stop_id, None, -1))
        for route_id, stop_id in route_stop_keys[5:]
    ]
    trips += [
        trip(stop=stop_id, hours=(i % 3, i % 7))
        for stop_id in (1, 40)
        for i in range(100)
    ]
    passengers = [
        passenger(route=route_id, stop=stop_id, on=route_id % 7)
        for route_id, stop_id in route_stop_keys[:-5]
    ]
    passengers += [passenger(on=i) for i in range(100)]
    return write_split_archive(
        spark,
        tmp_path_factory.mktemp("hub"),
        bus_stop_trip_count=[
            *trips,
            trip(
                run_date_plus(1), stop=2, hours=(None,), crtr_dd=service_ymd(RUN_DATE)
            ),
            trip(run_date_plus(1), stop=39),
        ],
        bus_stop_passenger=[
            *passengers,
            passenger(run_date_plus(1), stop=3, on=None, use_ymd=service_ymd(RUN_DATE)),
            passenger(stop=None),
        ],
        bus_dong_passenger=[area_day(run_date_plus(days)) for days in range(3)],
        bus_stop=[stop(stop_id, 1.25, 1.75) for stop_id in range(21)],
        dong_boundary=[boundary()],
    )


def test_deduplication_keeps_each_group_in_one_partition_unless_skewed(
    small_shares, hub
):
    tables = Tables(small_shares, hub)
    key_cols = [*TRIPS.key, "service_day"]
    deduplicated_df = settle.deduplicate_and_join_feeds(
        key_cols, ["stop_id"], trips=tables.unsettled(TRIPS)
    )
    assert collect_rows(deduplicated_df.select(*key_cols, "trips.*")) == collect_rows(
        settle.deduplicate_daily(tables.typed(TRIPS), TRIPS)
    )
    stop_partitions = set(
        collect_rows(deduplicated_df.select("stop_id", F.spark_partition_id()))
    )
    assert sorted(stop_id for stop_id, _ in stop_partitions) == [0, 0, 0, *range(1, 41)]


def test_area_supply_matches_sql_with_skewed_areas_and_keys(small_shares, hub):
    job = service.dong_supply_and_demand
    assert_matches_sql(job(small_shares, hub), get_equivalent_sql(job), hub)


def test_hourly_boardings_shuffle_and_sort_both_feeds_once(small_shares, network):
    plan_lines = plan_text(
        service.stop_hourly_boardings(small_shares, network)
    ).splitlines()
    assert sum("Exchange" in line for line in plan_lines) == 2
    assert [
        "6), REPARTITION_BY_NUM" in next_line
        for line, next_line in zip(plan_lines, plan_lines[1:])
        if "- Sort [" in line
    ] == [True]


def test_hourly_boardings_match_sql_with_skewed_stops_and_keys(small_shares, hub):
    job = service.stop_hourly_boardings
    assert_matches_sql(job(small_shares, hub), get_equivalent_sql(job), hub)
