"""Builders for small raw test tables. All names, IDs, coordinates and malformed strings are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ridelake.feeds import (
    API_FEEDS,
    HOURLY_BOARDING_COLUMNS,
    BOUNDARIES,
    BOUNDARY_REVISIONS,
    HOURLY_CALL_COLUMNS,
    FEED_LAG_DAYS,
    Feed,
)
from ridelake.lake import Lake
from ridelake.operators.projection import to_typed
from ridelake.sources.responses import RESPONSE_SCHEMA

RUN_DATE = date(2026, 6, 1)

_RESPONSE_ARROW_SCHEMA = pa.schema(
    [
        ("response_id", pa.int64()),
        ("portal_id", pa.int64()),
        ("api_id", pa.string()),
        ("start_index", pa.int64()),
        ("end_index", pa.int64()),
        ("fetched_at", pa.timestamp("us")),
        ("body", pa.string()),
        ("dt", pa.date32()),
    ]
)
_response_ids = count(1)


def run_date_plus(offset_days: int) -> date:
    return RUN_DATE + timedelta(days=offset_days)


def service_ymd(run_date: date) -> str:
    """Return the service day delivered on the given run date, formatted as YYYYMMDD."""
    return f"{run_date - timedelta(days=FEED_LAG_DAYS):%Y%m%d}"


def passenger(dt=RUN_DATE, route=1, stop=1, on=1, off=1, **columns) -> dict:
    row = dict(
        dt=dt,
        use_ymd=service_ymd(dt),
        rte_id=route,
        stops_id=stop,
        gton_tnope=on,
        gtoff_tnope=off,
    )
    return (
        row
        | dict(
            rte_no="10",
            rte_nm="10(가~나)",
            stops_ars_no=1,
            sbwy_stns_nm="정류장",
            reg_ymd=service_ymd(dt),
        )
        | columns
    )


def trip(dt=RUN_DATE, route=1, stop=1, hours=(1,) * 24, **columns) -> dict:
    row = dict(
        dt=dt,
        crtr_dd=service_ymd(dt),
        rte_id=route,
        stops_id=stop,
        bus_opr=sum(filter(None, hours)),
        stops_seq=1,
    )
    return row | dict(zip(HOURLY_CALL_COLUMNS, hours)) | columns


def area_day(dt=RUN_DATE, area=1, hours=(1,) * 24, **columns) -> dict:
    row = dict(
        dt=dt, crtr_dd=service_ymd(dt), dong_id=area, bus_psng=sum(filter(None, hours))
    )
    return row | dict(zip(HOURLY_BOARDING_COLUMNS, hours)) | columns


def route_stop_rows(
    route, stop_ids, dt=RUN_DATE, lengths=None, spacing=1
) -> list[dict]:
    lengths = lengths or [100] * len(stop_ids)
    return [
        dict(
            dt=dt,
            rte_id=route,
            crtr_id=stop_id,
            crtr_seq=1 + i * spacing,
            lnkg_len=length,
        )
        for i, (stop_id, length) in enumerate(zip(stop_ids, lengths))
    ]


def stop(stop_id=1, lat=37.5, lon=127.0, dt=RUN_DATE, **columns) -> dict:
    row = dict(
        dt=dt,
        crtr_id=stop_id,
        lat=lat,
        lot=lon,
        crtr_nm="정류장",
        crtr_no=1,
        crtr_type="일반",
    )
    return row | dict(bus_arvl_info_guidem_instl="설치") | columns


def route(route_id=1, name="10", dt=RUN_DATE, **columns) -> dict:
    return dict(dt=dt, rte_id=route_id, rte_nm=name, rte_type="간선", dist=5) | columns


def square(west: float, south: float, side: float) -> list[list[float]]:
    """Return a square as a closed counter-clockwise ring."""
    return [
        [west, south],
        [west + side, south],
        [west + side, south + side],
        [west, south + side],
        [west, south],
    ]


def boundary(area=1, *polygons, dt=RUN_DATE, **columns) -> dict:
    polygons = polygons or ([square(1, 1, 1)],)
    geom_type, coordinates = (
        ("Polygon", polygons[0]) if len(polygons) == 1 else ("MultiPolygon", polygons)
    )
    row = dict(
        dt=dt,
        dong_id=area,
        dong_id10=1000000000,
        dong_nm_detail="도 구 동",
        sido_nm="도",
        sgg_nm="구",
    )
    return (
        row | dict(geom_type=geom_type, coordinates=json.dumps(coordinates)) | columns
    )


def api_record(row: dict) -> dict:
    """Convert a raw row to an API record by uppercasing the field names and dropping ``dt``."""
    return {name.upper(): value for name, value in row.items() if name != "dt"}


def api_envelope(feed: Feed, total: int, records: list[dict]) -> str:
    return json.dumps(
        {feed.api_id: {"list_total_count": total, "RESULT": {}, "row": records}},
        ensure_ascii=False,
    )


def response(
    feed: Feed, body: str | None, start=1, end=1000, portal=1, dt=RUN_DATE, second=0
) -> dict:
    fetched_at = datetime(dt.year, dt.month, dt.day, 5) + timedelta(seconds=second)
    request = dict(
        portal_id=portal, api_id=feed.api_id, dt=dt, start_index=start, end_index=end
    )
    return (
        dict(response_id=next(_response_ids), fetched_at=fetched_at, body=body)
        | request
    )


def make_extract_responses(
    feed: Feed, rows: list[dict], portal=1, dt=RUN_DATE, total: int | None = None
) -> list[dict]:
    """Build the probe response and the paginated responses for the given raw rows."""
    records = [api_record(row) for row in rows]
    total = len(records) if total is None else total
    probe = response(feed, api_envelope(feed, total, records[:1]), 1, 1, portal, dt)
    return [probe] + [
        response(
            feed,
            api_envelope(feed, total, records[offset : offset + 1000]),
            offset + 1,
            offset + 1000,
            portal,
            dt,
            1 + offset // 1000,
        )
        for offset in range(0, len(records), 1000)
    ]


def raw_table(feed: Feed, rows: list[dict]) -> pa.Table:
    column_names = dict.fromkeys(
        [*feed.raw_columns, *(name for row in rows for name in row if name != "dt")]
    )
    string_values = {
        name: [None if row.get(name) is None else str(row[name]) for row in rows]
        for name in column_names
    }
    columns = {
        name: pa.array(values, pa.string()) for name, values in string_values.items()
    }
    return pa.table(
        {"dt": pa.array([row["dt"] for row in rows], pa.date32()), **columns}
    )


def raw_frame(spark: SparkSession, feed: Feed, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(raw_table(feed, rows))


def response_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, _RESPONSE_ARROW_SCHEMA), RESPONSE_SCHEMA
    )


def write_archive(folder: Path, **tables: list[dict]) -> str:
    """Write every archive table as Parquet. Tables that are not provided are written empty."""
    for feed in (*API_FEEDS, BOUNDARIES, BOUNDARY_REVISIONS):
        pq.write_table(
            raw_table(feed, tables.get(feed.name, [])), folder / f"{feed.name}.parquet"
        )
    pq.write_table(
        pa.Table.from_pylist(tables.get("api_responses", []), _RESPONSE_ARROW_SCHEMA),
        folder / "api_responses.parquet",
    )
    return str(folder)


def typed_frame(spark: SparkSession, feed: Feed, rows: list[dict]) -> DataFrame:
    return to_typed(raw_frame(spark, feed, rows), feed)


def json_lines(rows: list[dict]) -> str:
    return "".join(
        json.dumps(api_record(row), ensure_ascii=False) + "\n" for row in rows
    )


def write_text(path: str, text: str) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_text(text, encoding="utf-8")


def write_landing_files(lake: Lake, feed: Feed, *rows: dict) -> None:
    """Add one JSON Lines file per run date to a feed's landing folder."""
    for dt in sorted({row["dt"] for row in rows}):
        lines = json_lines([row for row in rows if row["dt"] == dt])
        write_text(
            f"{lake.landing_folder(feed)}/dt={dt}/part-{uuid4().hex}.json", lines
        )
