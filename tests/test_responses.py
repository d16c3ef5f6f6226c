"""Tests for parsing and landing paginated API responses. The malformed bodies are synthetic."""

from __future__ import annotations

import json

from ridelake import RunDates
from ridelake.feeds import DAILY_FEEDS, PASSENGERS, ROUTES, TRIPS
from ridelake.plans.landing import land_extracts
from ridelake.sources import responses as api
from ridelake.sources.landing import LandedFeed
from tests.compare import list_data_files, collect_values
from tests.samples import (
    RUN_DATE,
    api_envelope,
    make_extract_responses,
    passenger,
    api_record,
    response,
    response_frame,
    route,
    run_date_plus,
    trip,
    service_ymd,
)


def build_requests_df(spark, responses):
    return api.deduplicate_requests(
        api.parse_response_headers(response_frame(spark, responses))
    )


def test_headers_are_parsed_only_from_well_formed_envelopes(spark):
    valid_body = api_envelope(ROUTES, 2, [{}, {"A": [1]}])
    invalid_bodies = [
        None,
        "",
        "<html></html>",
        '{"RESULT": {"CODE": "ERROR"}}',
        valid_body[:-1],
        valid_body + " trailing",
        valid_body.replace('"', "'"),
        api_envelope(TRIPS, 1, [{}]),
        api_envelope(ROUTES, "2", [{}]),
        api_envelope(ROUTES, 2.5, [{}]),
        api_envelope(ROUTES, None, [{}]),
        api_envelope(ROUTES, 2, None),
        api_envelope(ROUTES, 2, {}),
        api_envelope(ROUTES, 2, [{}, None]),
        api_envelope(ROUTES, 2, [{}, 7]),
    ]
    bodies = [valid_body, api_envelope(ROUTES, 0, []), *invalid_bodies]
    responses_df = response_frame(
        spark, [response(ROUTES, body, portal=i) for i, body in enumerate(bodies)]
    )
    headers = collect_values(
        api.parse_response_headers(responses_df),
        "portal_id",
        "announced",
        "record_count",
    )
    assert headers == [
        (0, 2, 2),
        (1, 0, 0),
        *((i, None, None) for i in range(2, len(bodies))),
    ]


def test_planned_pages_cover_every_record_once(spark):
    totals = [-1, 0, 1, 999, 1000, 1001, 2001, 10_000_001]
    probes = [
        response(ROUTES, api_envelope(ROUTES, total, []), 1, 1, portal=total)
        for total in totals
    ]
    pages = collect_values(
        api.plan_pages(build_requests_df(spark, probes)),
        "portal_id",
        "start_index",
        "end_index",
    )
    assert pages == [
        (total, start, start + 999)
        for total in totals
        for start in range(1, total + 1, 1000)
    ]


def test_latest_valid_response_is_selected_per_request(spark):
    def make_page(name: str, second: int) -> dict:
        return response(
            ROUTES,
            api_envelope(ROUTES, 1, [api_record(route(name=name))]),
            second=second,
        )

    failed_retry = response(ROUTES, "<html></html>", second=9)
    responses_df = response_frame(
        spark,
        [
            make_page("tied", 5),
            make_page("last", 5),
            make_page("early", 1),
            failed_retry,
        ],
    )
    assert collect_values(
        api.flatten_records(api.select_accepted_pages(responses_df, [ROUTES]), ROUTES),
        "rte_nm",
    ) == ["last"]


def test_extract_is_complete_only_when_record_count_matches_reported_total(spark):
    rows = [route(route_id) for route_id in range(1001)]
    responses = [
        *make_extract_responses(ROUTES, rows, portal=1),
        *make_extract_responses(ROUTES, rows, portal=2)[:-1],
        *make_extract_responses(ROUTES, rows, portal=3)[1:],
        *make_extract_responses(ROUTES, rows, portal=4, total=1000),
        *make_extract_responses(ROUTES, [], portal=5),
    ]
    statuses = collect_values(
        api.summarize_extracts(build_requests_df(spark, responses)),
        "portal_id",
        "records",
        "complete",
    )
    assert statuses == [
        (1, 1001, True),
        (2, 1000, False),
        (3, 1001, False),
        (4, 1001, False),
        (5, 0, False),
    ]


def test_records_land_exactly_as_sent(spark, lake):
    record_json = '{"RTE_ID":300001932.0,"RTE_NM":"간선 \\"1\\"","DIST":null,"New.Field":{"a":[1e3]}}'
    body = f'{{"{ROUTES.api_id}":{{"list_total_count":2,"row":[{record_json},{record_json}]}}}}'
    land_extracts(
        response_frame(spark, [response(ROUTES, body, 1, 1), response(ROUTES, body)]),
        lake,
        [ROUTES],
    )
    lines = [
        line
        for path in list_data_files(lake.landing.path)
        for line in path.read_text("utf-8").splitlines()
    ]
    assert lines == [f'{{"portal_id":1,"record":{record_json}}}'] * 2
    assert json.loads(lines[0])["record"] == json.loads(record_json)


def test_indented_ascii_escaped_body_lands_as_utf8_json_lines(spark, lake):
    body = json.dumps(
        json.loads(api_envelope(ROUTES, 1, [{"RTE_NM": "간선\n1"}])), indent=2
    )
    land_extracts(
        response_frame(spark, [response(ROUTES, body, 1, 1), response(ROUTES, body)]),
        lake,
        [ROUTES],
    )
    (path,) = list_data_files(lake.landing.path)
    assert path.read_text("utf-8") == '{"portal_id":1,"record":{"RTE_NM":"간선\\n1"}}\n'


def test_landing_filters_mixed_page_to_target_day(spark, lake):
    days = [
        service_ymd(run_date_plus(1)),
        service_ymd(RUN_DATE),
        service_ymd(run_date_plus(-1)),
        int(service_ymd(RUN_DATE)),
        None,
        f" {service_ymd(RUN_DATE)}",
    ]
    rows = [trip(stop=i, crtr_dd=day) for i, day in enumerate(days)]
    land_extracts(
        response_frame(spark, make_extract_responses(TRIPS, rows)), lake, DAILY_FEEDS
    )
    assert collect_values(LandedFeed(spark, lake, TRIPS).read(), "stops_id") == [
        "1",
        "3",
    ]


def test_prefilter_skips_only_pages_that_cannot_contain_target_day(spark):
    target_body, older_body = (
        api_envelope(TRIPS, 1, [api_record(trip(day))])
        for day in (RUN_DATE, run_date_plus(-1))
    )
    bodies = [target_body, older_body, target_body.replace('"2026', '"\\u0032026')]
    pages = [response(TRIPS, body, portal=i) for i, body in enumerate(bodies)] + [
        response(ROUTES, "{}", portal=3)
    ]
    assert collect_values(
        api.prefilter_by_target_day(response_frame(spark, pages)), "portal_id"
    ) == [0, 2, 3]


def test_failed_extract_is_logged_without_blocking_other_extracts(spark, lake, caplog):
    responses = make_extract_responses(
        PASSENGERS, [passenger()], portal=1
    ) + make_extract_responses(PASSENGERS, [passenger()], portal=2, total=5)
    land_extracts(response_frame(spark, responses), lake, DAILY_FEEDS)
    assert collect_values(LandedFeed(spark, lake, PASSENGERS).read(), "portal_id") == [
        1
    ]
    assert collect_values(
        lake.log("extracts").read(spark), "portal_id", "complete"
    ) == [(1, True), (2, False)]
    assert "1 extracts are incomplete" in caplog.text


def test_landing_rerun_overwrites_only_its_run_date_partition(spark, lake):
    def build_responses_df(boardings: int):
        run_dates = (RUN_DATE, run_date_plus(1))
        return response_frame(
            spark,
            [
                r
                for dt in run_dates
                for r in make_extract_responses(
                    PASSENGERS, [passenger(on=boardings)], dt=dt
                )
            ],
        )

    land_extracts(build_responses_df(1), lake, DAILY_FEEDS)
    unaffected_partition = f"{lake.landing_folder(PASSENGERS)}/dt={RUN_DATE}"
    files_before = list_data_files(unaffected_partition)
    land_extracts(
        build_responses_df(2), lake, DAILY_FEEDS, RunDates.on(run_date_plus(1))
    )
    assert collect_values(
        LandedFeed(spark, lake, PASSENGERS).read(), "dt", "gton_tnope"
    ) == [(RUN_DATE, "1"), (run_date_plus(1), "2")]
    assert list_data_files(unaffected_partition) == files_before
