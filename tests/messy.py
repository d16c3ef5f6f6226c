"""A small synthetic transit network with a high rate of every kind of data quality issue."""

from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path
from random import Random

from ridelake.feeds import (
    API_FEEDS,
    AREA_BOARDINGS,
    PASSENGERS,
    ROUTE_STOPS,
    ROUTES,
    STOPS,
    TRIPS,
)
from tests import samples
from tests.samples import run_date_plus, square, service_ymd

SNAPSHOTS = [date(2026, 6, 1), date(2026, 6, 15), date(2026, 7, 1)]
AREAS = [1, 2, 3, 4, 5, 6, 11060810, 11060920]

_BAD_DAYS = [
    None,
    "",
    "20260231",
    "2026061",
    " 20260601",
    "2026-06-01",
    "00000000",
    "00010101",
    "20991231",
]
_BAD_NUMBERS = [None, "", "~", "1,200", "-3", "2.5", "1e1", " 4 ", "99999999999", "."]
_NAMES = ["10", "10", "20", "a", "A", " 10", "가", "\U0001f68c", "～", "", None]
_LONG_NAMES = ["N(a~b)", "N(a~b~c)", "x(a b~c)", "(a~b)(c~d)", "plain", "", None]


def write_messy_archive(folder: Path, seed: int = 1) -> str:
    rng = Random(seed)

    def maybe_replace(
        value: object, alternatives: list, probability: float = 0.06
    ) -> object:
        return rng.choice(alternatives) if rng.random() < probability else value

    def noisy_number(number: int) -> object:
        return maybe_replace(
            maybe_replace(
                number, [f" {number}", f"0{number}", f"+{number}", f"{number}.0"], 0.2
            ),
            _BAD_NUMBERS,
            0.01,
        )

    def noisy_measure(max_value: int = 30) -> object:
        return maybe_replace(
            maybe_replace(rng.randint(0, max_value), [0, 900], 0.1), _BAD_NUMBERS
        )

    def noisy_service_ymd(dt: date) -> str | None:
        earlier_ymds = [
            service_ymd(dt - timedelta(days=lag_days)) for lag_days in (1, 7, 14, 15)
        ]
        return maybe_replace(
            maybe_replace(service_ymd(dt), earlier_ymds, 0.2), _BAD_DAYS, 0.01
        )

    def add_count_noise(row: dict, prefix: str) -> dict:
        return row | {
            name: maybe_replace(value, _BAD_NUMBERS, 0.01)
            for name, value in row.items()
            if name.startswith(prefix)
        }

    def make_passenger(dt: date) -> dict:
        overrides = dict(
            use_ymd=noisy_service_ymd(dt),
            rte_no=rng.choice(_NAMES),
            rte_nm=rng.choice(_LONG_NAMES),
        )
        ids = noisy_number(rng.randint(1, 5)), noisy_number(rng.randint(1, 8))
        return samples.passenger(
            dt, *ids, noisy_measure(), noisy_measure(), **overrides
        )

    def make_trip(dt: date) -> dict:
        hourly_counts = maybe_replace(
            [rng.randint(0, 2) for _ in range(24)], [[0] * 24], 0.5
        )
        ids = noisy_number(rng.randint(1, 6)), noisy_number(rng.randint(1, 8))
        return add_count_noise(
            samples.trip(dt, *ids, hourly_counts, crtr_dd=noisy_service_ymd(dt)),
            "bus_opr",
        )

    def make_area_day(dt: date) -> dict:
        hourly_counts = rng.sample([0, 1, 2] * 8, 24)
        return add_count_noise(
            samples.area_day(
                dt,
                noisy_number(rng.choice(AREAS)),
                hourly_counts,
                crtr_dd=noisy_service_ymd(dt),
            ),
            "bus_psng",
        )

    def make_route_stop(dt: date) -> dict:
        stop_fields = dict(
            crtr_id=noisy_number(rng.randint(1, 14)),
            crtr_seq=noisy_number(rng.randint(-1, 8) * 3000),
        )
        return dict(
            dt=dt,
            rte_id=noisy_number(rng.randint(1, 9)),
            lnkg_len=noisy_measure(5),
            **stop_fields,
        )

    def make_stop(dt: date) -> dict:
        stop_id = rng.randint(1, 40)
        lat = maybe_replace(37.0001 + stop_id % 7 * 0.0006, [0, None, 127, "x"])
        overrides = dict(
            crtr_nm=maybe_replace("정류장", _NAMES, 0.3),
            crtr_type=maybe_replace("일반", [None, "", "중앙"], 0.3),
        )
        return samples.stop(
            noisy_number(stop_id),
            lat,
            127.0001 + stop_id % 11 * 0.0007,
            dt,
            **overrides,
        )

    def make_route(dt: date) -> dict:
        overrides = dict(
            dist=noisy_measure(), rte_type=rng.choice(["간선", "지선", "", None])
        )
        return samples.route(
            noisy_number(rng.randint(3, 9)), rng.choice(_NAMES), dt, **overrides
        )

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 8)

    row_factories = {
        PASSENGERS: make_passenger,
        TRIPS: make_trip,
        AREA_BOARDINGS: make_area_day,
        ROUTE_STOPS: make_route_stop,
    }
    row_factories |= {STOPS: make_stop, ROUTES: make_route}
    rows_per_date = {
        PASSENGERS: 30,
        TRIPS: 20,
        AREA_BOARDINGS: 10,
        ROUTE_STOPS: 45,
        STOPS: 50,
        ROUTES: 9,
    }
    run_dates = [
        run_date_plus(days) for days in (-1, 0, 1, 7, 8, 14, 21, 28, 35, 36, 42, 49)
    ]
    tables = {}
    for feed, make_row in row_factories.items():
        dates = (
            rng.sample(run_dates, len(run_dates) - 1)
            if feed.cadence == "daily"
            else SNAPSHOTS
        )
        tables[feed.name] = add_duplicates(
            [make_row(dt) for dt in dates for _ in range(rows_per_date[feed])]
        )

    responses = []
    for portal, dt, feed in (
        (portal, run_date_plus(offset), feed)
        for portal in range(8)
        for offset in (0, 1)
        for feed in API_FEEDS
    ):
        rows = [
            row_factories[feed](dt)
            for _ in range(maybe_replace(rng.randint(2, 6), [0, 1001], 0.04))
        ]
        rows = [
            maybe_replace(
                row, [row | {"note": None}, dict(list(row.items())[:-1])], 0.02
            )
            for row in rows
        ]
        for valid_response in samples.make_extract_responses(feed, rows, portal, dt):
            request = dict(
                start=valid_response["start_index"],
                end=valid_response["end_index"],
                portal=portal,
                dt=dt,
            )
            bodies = [
                None,
                "<html></html>",
                valid_response["body"][:-2],
                valid_response["body"],
                samples.api_envelope(feed, 1, [{}]),
            ]
            responses += maybe_replace([valid_response], [[]], 0.03)
            if rng.random() < 0.2:
                body = rng.choice(bodies)
                offset_seconds = rng.randint(-90, 90)
                responses.append(
                    samples.response(feed, body, **request, second=offset_seconds)
                )
    return samples.write_archive(
        folder, **tables, api_responses=responses, dong_boundary=_make_boundaries()
    )


def _make_boundaries() -> list[dict]:
    side = 2.0**-9
    cells = {
        area_id: square(127 + i % 3 * side, 37 + i // 3 * side, side)
        for i, area_id in enumerate(AREAS[:6])
    }
    a, b, c, d, _ = cells[5]
    loadable_rows = [
        samples.boundary(1, [cells[1][::-1], square(127.0005, 37.0005, 0.001)]),
        samples.boundary(2, [cells[2][:-1]], dong_nm_detail=" 도　구\t동 "),
        samples.boundary(
            3, [cells[3][:2] + cells[3][1:]], [square(127.006, 37, 0.002)], sgg_nm=None
        ),
        samples.boundary(4, [cells[4]], [[[1, 1], [2, 2], [3, 3]]], sido_nm="시"),
        samples.boundary(5, [[a, c, b, d, a]]),
        samples.boundary(" +6", [cells[6]], [[[5, 5]]]),
        samples.boundary(11060920, [square(126, 36, 1.003)]),
    ]
    malformed_rows = [
        samples.boundary(7, coordinates="[[[1,1],[2,"),
        samples.boundary(8, geom_type="Point", coordinates="[1,1]"),
        samples.boundary(9, coordinates=None, dong_nm_detail="도 구"),
        samples.boundary(None, geom_type=None, dong_nm_detail=None),
        samples.boundary("2.0", [cells[2]], dong_id10="x"),
    ]
    retired_rows = [
        loadable_rows[-1] | {"dong_id": 11060810},
        loadable_rows[-2] | {"dong_id": 60},
        samples.boundary(61),
    ]
    releases = {
        SNAPSHOTS[0]: loadable_rows[:-2] + loadable_rows[:1] + retired_rows,
        SNAPSHOTS[2]: loadable_rows + malformed_rows,
    }
    return [row | {"dt": dt} for dt, rows in releases.items() for row in rows]
