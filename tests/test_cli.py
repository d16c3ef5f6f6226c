"""Tests for the CLI commands, invoked in sequence as a scheduler would run them."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest

from ridelake.catalog import REPORTS
from ridelake.cli import main
from ridelake.feeds import AREA_BOARDINGS, PASSENGERS, ROUTE_STOPS, ROUTES, STOPS, TRIPS
from tests.compare import collect_rows, collect_values
from tests.samples import (
    RUN_DATE,
    area_day,
    route_stop_rows,
    make_extract_responses,
    passenger,
    route,
    run_date_plus,
    stop,
    trip,
)


def test_stage_commands_populate_lake_for_reports(spark, archive, lake, tmp_path):
    rows_by_feed = {
        PASSENGERS: [passenger(on=3)],
        TRIPS: [trip()],
        AREA_BOARDINGS: [area_day()],
    }
    rows_by_feed |= {
        ROUTES: [route()],
        STOPS: [stop()],
        ROUTE_STOPS: route_stop_rows(1, [1]),
    }
    source = archive(
        api_responses=[
            response
            for feed, rows in rows_by_feed.items()
            for response in make_extract_responses(feed, rows)
        ]
    )
    commands = [
        *(f"land {cadence} --source {source}" for cadence in ("daily", "monthly")),
        *(
            f"{stage} {cadence}"
            for stage in ("type", "check")
            for cadence in ("daily", "monthly")
        ),
        *(
            f"{table_group} --load-date {run_date_plus(4)}"
            for table_group in ("dimensions", "facts")
        ),
    ]
    for command in commands:
        assert (
            main(
                [*command.split(), "--lake", lake.root, "--date", str(RUN_DATE)], spark
            )
            == 0
        ), command
    routes_df = lake.warehouse.table("dim_bus_route").read(spark)
    assert collect_values(routes_df, "rte_start", "rte_end", "updated_at") == [
        ("가", "나", run_date_plus(4))
    ]

    assert main(["settle", "--lake", lake.root], spark) == 0
    assert lake.settled(PASSENGERS).dates(spark) == [run_date_plus(-5)]
    assert (
        main(
            [
                "report",
                "top_stops_per_day",
                "--lake",
                lake.root,
                "--output",
                f"{tmp_path}/top",
            ],
            spark,
        )
        == 0
    )
    assert collect_values(
        spark.read.parquet(f"{tmp_path}/top"), "stop_nm", "riders"
    ) == [("정류장", 4.0)]

    query = "SELECT STOP_NM, GTON_TNOPE FROM fact_bus_stop_passenger JOIN bus_stop USING (STOP_ID)"
    assert (
        main(
            [
                "sql",
                query,
                "--lake",
                lake.root,
                "--date",
                str(RUN_DATE),
                "--output",
                f"{tmp_path}/sql",
            ],
            spark,
        )
        == 0
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/sql")) == [("정류장", 3.0)]


def test_cli_rebuild_sets_updated_at_to_current_date(spark, archive, lake):
    start_date = datetime.now(UTC).date()
    assert (
        main(
            [
                "report",
                "dim_bus_stop",
                "--source",
                archive(bus_stop=[stop()]),
                "--lake",
                lake.root,
            ],
            spark,
        )
        == 0
    )
    (updated_at,) = collect_values(
        lake.warehouse.table("dim_bus_stop").read(spark), "updated_at"
    )
    assert start_date <= updated_at <= datetime.now(UTC).date()


@pytest.mark.parametrize(
    "command",
    [
        "run daily",
        "land daily",
        "type daily",
        "check monthly",
        "dimensions",
        "facts",
        "areas",
        "backfill",
    ],
)
def test_missing_delivery_returns_exit_code_1(spark, lake, command):
    assert (
        main([*command.split(), "--lake", lake.root, "--date", str(RUN_DATE)], spark)
        == 1
    )


@pytest.mark.parametrize(
    "command",
    [
        "facts --lake x --date 2026-02-31",
        "facts --lake x --date 2026-06-01 --to 2026-06-02",
        "facts --lake x --format jdbc",
        "facts --lake x --table-option compression=gzip",
        "type daily --lake x --max-files 0",
        "report dim_date",
        "report stop_pagerank --source x --cutoff 2026-06-01",
    ],
)
def test_invalid_options_are_rejected_before_spark_starts(command):
    with pytest.raises(SystemExit, match="2"):
        main(command.split())


def test_list_command_prints_all_reports(capsys):
    assert main(["list"]) == 0
    stdout = capsys.readouterr().out
    assert all(f"  {name}: " in stdout for name in REPORTS)
