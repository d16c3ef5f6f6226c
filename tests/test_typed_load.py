"""Tests for loading landed JSON into typed tables. The malformed files are synthetic."""

from __future__ import annotations

import json

import pytest

from ridelake import RunDates
from ridelake.errors import EmptyDeliveryError
from ridelake.feeds import AREA_BOARDINGS, PASSENGERS, ROUTE_STOPS, ROUTES, STOPS, TRIPS
from ridelake.plans.typed import load_typed, write_typed
from ridelake.quality.gates import check_typed
from tests.compare import list_data_files, collect_rows, collect_values
from tests.samples import (
    RUN_DATE,
    json_lines,
    write_landing_files,
    passenger,
    raw_frame,
    api_record,
    route,
    run_date_plus,
    stop,
    typed_frame,
    write_text,
)

JSON_LAYOUTS = {
    "lines": json_lines,
    "array": lambda rows: json.dumps(
        [api_record(row) for row in rows], ensure_ascii=False
    ),
    "array per line": lambda rows: "".join(
        json.dumps([api_record(row)]) + "\n" for row in rows
    ),
    "indented array": lambda rows: "\n"
    + json.dumps([api_record(row) for row in rows], indent=2)
    + "\n",
}


def build_hourly_schema(prefix: str) -> str:
    return ",".join(f"{prefix}_{hour:02d}:float" for hour in range(24))


def write_landing_file(lake, feed, text: str, dt=RUN_DATE) -> None:
    write_text(f"{lake.landing.path}/{feed.cadence}/dt={dt}/{feed.name}.json", text)


@pytest.mark.parametrize(
    ("feed", "columns"),
    [
        (
            PASSENGERS,
            "base_ymd:string,rte_id:int,rte_nm_detail:string,stop_id:int,stop_no:int,stops_nm_detail:string,"
            "gton_tnope:float,gtoff_tnope:float,rte_nm:string",
        ),
        (
            TRIPS,
            f"base_ymd:string,rte_id:int,stop_id:int,bus_opr:float,{build_hourly_schema('bus_opr')},stop_seq:float",
        ),
        (
            AREA_BOARDINGS,
            f"base_ymd:string,bus_psng:float,{build_hourly_schema('bus_psng')},dong_id:int",
        ),
        (ROUTE_STOPS, "lnkg_len:int,rte_id:int,stop_id:int,stop_seq:int"),
        (
            STOPS,
            "lat:float,lot:float,stop_id:int,stop_nm:string,stop_type:string,stop_no:int,arr_info:string",
        ),
        (ROUTES, "dist:float,rte_id:int,rte_nm:string,rte_type:string"),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_typed_schema_has_expected_columns_in_order(spark, feed, columns):
    assert feed.typed_schema.simpleString() == f"struct<{columns}>"
    assert (
        typed_frame(spark, feed, []).schema.simpleString()
        == f"struct<{columns},dt:date>"
    )


def test_trims_only_spaces_and_only_from_display_flag(spark):
    stops = [
        stop(i, bus_arvl_info_guidem_instl=flag, crtr_nm=" a ")
        for i, flag in enumerate([" x ", "\tx", "  "])
    ]
    actual = collect_values(
        typed_frame(spark, STOPS, stops), "stop_id", "arr_info", "stop_nm"
    )
    assert actual == [(0, "x", " a "), (1, "\tx", " a "), (2, "", " a ")]


def test_all_json_layouts_load_identical_rows(spark, lake):
    rows = [
        passenger(route=300001932.0, on="~", note="dropped"),
        passenger(stop="07", off=None),
    ]
    for i, serialize in enumerate(JSON_LAYOUTS.values()):
        write_landing_file(lake, PASSENGERS, serialize(rows), run_date_plus(i))
    load_typed(spark, lake, [PASSENGERS]).raise_if_refused()
    expected = collect_rows(
        typed_frame(
            spark,
            PASSENGERS,
            [row | {"dt": run_date_plus(i)} for i in range(4) for row in rows],
        )
    )
    assert collect_rows(lake.typed(PASSENGERS).read(spark)) == expected


def test_unknown_master_fields_are_added_only_to_their_snapshot(spark, lake):
    for i, serialize in enumerate(JSON_LAYOUTS.values()):
        write_landing_file(
            lake,
            ROUTES,
            serialize([route(1, **{"op.name": 1.50}), route(2)]),
            run_date_plus(i),
        )
    write_landing_files(lake, ROUTES, route(dt=run_date_plus(9)))
    load_typed(spark, lake, [ROUTES])
    table = lake.typed(ROUTES)
    assert collect_values(
        table.read(spark, dates=RunDates(RUN_DATE, run_date_plus(3))),
        "rte_id",
        "`op.name`",
    ) == ([(1, "1.5")] * 4 + [(2, None)] * 4)
    assert (
        table.read(spark, dates=[run_date_plus(9)]).columns == ROUTES.table_schema.names
    )


def test_unknown_field_does_not_overwrite_declared_column(spark, lake):
    write_landing_file(
        lake,
        STOPS,
        json.dumps(api_record(stop(7)) | {"STOP_ID": "x", "DT": "y", "lat": "z"}),
    )
    load_typed(spark, lake, [STOPS])
    stored_df = lake.typed(STOPS).read(spark)
    assert collect_values(stored_df, "stop_id", "dt", "lat") == [(7, RUN_DATE, 37.5)]
    assert collect_values(stored_df, "extra_stop_id", "extra_dt", "extra_lat") == [
        ("x", "y", "z")
    ]


def test_rerun_overwrites_only_its_run_date_partition(spark, lake):
    for run_date in (RUN_DATE, run_date_plus(1)):
        write_landing_file(
            lake, PASSENGERS, json_lines([passenger(on=1)] * 2), run_date
        )
    load_typed(spark, lake, [PASSENGERS])
    table = lake.typed(PASSENGERS)
    files_before = list_data_files(table.folder_of(RUN_DATE))
    write_landing_file(
        lake, PASSENGERS, json_lines([passenger(on=5)]), run_date_plus(1)
    )
    load_typed(spark, lake, [PASSENGERS], RunDates.on(run_date_plus(1)))
    assert collect_values(table.read(spark), "dt", "gton_tnope") == [
        (RUN_DATE, 1),
        (RUN_DATE, 1),
        (run_date_plus(1), 5),
    ]
    assert list_data_files(table.folder_of(RUN_DATE)) == files_before


@pytest.mark.parametrize("text", ["[]", ""])
def test_empty_delivery_is_rejected_and_leaves_table_unchanged(spark, lake, text):
    write_typed(raw_frame(spark, PASSENGERS, [passenger()]), PASSENGERS, lake)
    files_before = list_data_files(lake.typed(PASSENGERS).path)
    write_landing_file(lake, PASSENGERS, text)
    report = load_typed(spark, lake, [PASSENGERS])
    assert report.refused == {PASSENGERS.name: [RUN_DATE]}
    assert list_data_files(lake.typed(PASSENGERS).path) == files_before
    with pytest.raises(EmptyDeliveryError, match=str(RUN_DATE)):
        report.raise_if_refused()


def test_requested_date_without_landed_data_is_rejected(spark, lake):
    assert load_typed(spark, lake, [ROUTES], RunDates.on(RUN_DATE)).refused == {
        ROUTES.name: [RUN_DATE]
    }


@pytest.mark.parametrize("records", [10, 6000])
def test_json_array_with_closing_bracket_on_own_line_loads_at_any_size(
    spark, lake, records
):
    write_landing_file(
        lake, PASSENGERS, JSON_LAYOUTS["array"]([passenger()] * records)[:-1] + "\n]"
    )
    write_landing_file(
        lake,
        PASSENGERS,
        JSON_LAYOUTS["array per line"]([passenger()] * 2),
        run_date_plus(1),
    )
    load_typed(spark, lake, [PASSENGERS])
    assert lake.typed(PASSENGERS).read(spark).count() == records + 2


def test_many_unknown_fields_load_and_fail_only_their_snapshot_schema_check(
    spark, lake
):
    write_landing_file(
        lake, ROUTES, json_lines([route(**{f"new_{i}": i for i in range(600)})])
    )
    write_landing_file(lake, ROUTES, json_lines([route()]), run_date_plus(30))
    load_typed(spark, lake, [ROUTES]).raise_if_refused()
    checks_df = check_typed(spark, lake, [ROUTES]).filter("check_name = 'schema'")
    assert collect_values(checks_df, "dt", "violations") == [
        (RUN_DATE, 600),
        (run_date_plus(30), 0),
    ]


def test_truncated_file_fails_load(spark, lake):
    write_landing_file(
        lake, PASSENGERS, JSON_LAYOUTS["array"]([passenger(), passenger()])[:-20]
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        load_typed(spark, lake, [PASSENGERS])
    assert not lake.typed(PASSENGERS).dates(spark)


def test_max_files_limits_file_count_per_run_date(spark, lake):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    raw_df = raw_frame(
        session,
        PASSENGERS,
        [passenger(run_date_plus(i % 2), stop=i) for i in range(200)],
    )
    write_typed(raw_df.repartition(8), PASSENGERS, lake, max_files=3)
    file_counts = [
        len(list_data_files(lake.typed(PASSENGERS).folder_of(run_date)))
        for run_date in (RUN_DATE, run_date_plus(1))
    ]
    assert 1 < max(file_counts) <= 3
