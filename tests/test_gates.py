"""Tests for data quality gates and quarantine. The invalid rows and corrupt files are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ridelake import RunDates
from ridelake.errors import QualityCheckError, ReconciliationError
from ridelake.feeds import MONTHLY_FEEDS, PASSENGERS, ROUTE_STOPS, ROUTES, STOPS
from ridelake.plans.typed import write_typed
from ridelake.quality.gates import check_typed, daily_quality_gate, require_passed
from ridelake.quality.quarantine import quarantine
from ridelake.sinks.table import Table
from tests.compare import collect_values
from tests.samples import (
    RUN_DATE,
    route_stop_rows,
    passenger,
    raw_frame,
    route,
    run_date_plus,
    stop,
    typed_frame,
    write_text,
)


def get_failed_checks(report) -> list[tuple]:
    return collect_values(
        report.filter("NOT passed"), "table_name", "dt", "check_name", "violations"
    )


def test_valid_partitions_pass_all_checks(spark, lake):
    write_typed(
        raw_frame(spark, ROUTE_STOPS, route_stop_rows(1, [1, 2])), ROUTE_STOPS, lake
    )
    report = check_typed(spark, lake, [ROUTE_STOPS])
    assert collect_values(report, "check_name") == [
        "non_empty",
        "not_null:rte_id",
        "not_null:stop_id",
        "schema",
    ]
    require_passed(report)


def test_gate_reports_all_failed_checks_and_raises(spark, lake):
    write_typed(
        raw_frame(spark, ROUTE_STOPS, route_stop_rows("x", [1, None])),
        ROUTE_STOPS,
        lake,
    )
    write_typed(raw_frame(spark, STOPS, [stop(note="new")]), STOPS, lake)
    report = check_typed(spark, lake, MONTHLY_FEEDS)
    assert get_failed_checks(report) == [
        ("bus_route", RUN_DATE, "non_empty", 1),
        ("bus_route_stop", RUN_DATE, "not_null:rte_id", 2),
        ("bus_route_stop", RUN_DATE, "not_null:stop_id", 1),
        ("bus_stop", RUN_DATE, "schema", 1),
    ]
    with pytest.raises(QualityCheckError, match="4 failed"):
        require_passed(report)


def test_stored_schema_is_validated_per_partition(spark, lake):
    valid_df = typed_frame(spark, ROUTES, [route()]).drop("dt")
    partition_dfs = [
        valid_df,
        valid_df.withColumn("rte_id", F.col("rte_id").cast("bigint")),
        valid_df.select("rte_id", "dist", "rte_nm", "rte_type"),
        valid_df.drop("rte_type"),
    ]
    table = lake.typed(ROUTES)
    for offset, df in enumerate(partition_dfs):
        df.write.parquet(table.folder_of(run_date_plus(offset)))
    write_text(f"{table.folder_of(run_date_plus(4))}/part-0.parquet", "not parquet")
    assert [
        row[1:] for row in get_failed_checks(check_typed(spark, lake, [ROUTES]))
    ] == [
        (run_date_plus(1), "schema", 1),
        (run_date_plus(2), "schema", 2),
        (run_date_plus(3), "schema", 1),
        (run_date_plus(4), "non_empty", 1),
        (run_date_plus(4), "schema", 4),
    ]


def test_gate_fails_when_there_is_no_data(spark, lake):
    assert get_failed_checks(
        check_typed(spark, lake, [ROUTES], RunDates.on(RUN_DATE))
    ) == [("bus_route", RUN_DATE, "non_empty", 1)]
    with pytest.raises(QualityCheckError, match="nothing was delivered"):
        require_passed(check_typed(spark, lake, [ROUTES]))


def test_enforced_gate_raises_on_failure(spark, archive):
    with pytest.raises(QualityCheckError, match="non_empty"):
        daily_quality_gate(
            spark, archive(bus_stop_passenger=[passenger()]), enforce=True
        )


def test_quarantine_preserves_raw_values_and_all_rejection_reasons(spark, lake):
    rows = [
        passenger(on="~"),
        passenger(stop="x", use_ymd=None, on="1,2"),
        passenger(use_ymd="20260231", on=3),
    ]
    quarantined_df = quarantine(raw_frame(spark, PASSENGERS, rows), PASSENGERS, lake)
    assert collect_values(quarantined_df, "gton_tnope", "reasons") == [
        ("1,2", "base_ymd:null,stop_id:unreadable"),
        ("3", "base_ymd:unreadable"),
    ]
    assert collect_values(
        lake.typed(PASSENGERS).read(spark), "stop_id", "gton_tnope"
    ) == [(1, None)]


def test_quarantine_reconciliation_fails_when_write_drops_rows(
    spark, lake, monkeypatch
):
    original_write = Table.replace_partitions
    monkeypatch.setattr(
        Table,
        "replace_partitions",
        lambda table, df: original_write(table, df.distinct()),
    )
    with pytest.raises(ReconciliationError, match="2 rows delivered, 1 accepted"):
        quarantine(raw_frame(spark, PASSENGERS, [passenger()] * 2), PASSENGERS, lake)
