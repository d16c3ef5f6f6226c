"""Tests that compare each report with its equivalent SQL in DuckDB, where one exists."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from ridelake.catalog import REPORTS
from ridelake.crosscheck import FIXED_LOAD_DATE, get_equivalent_sql
from tests.compare import assert_matches_sql
from tests.messy import write_messy_archive
from tests.samples import write_archive

REPORTS_WITH_SQL = [
    name for name, report in REPORTS.items() if get_equivalent_sql(report)
]


@pytest.fixture(scope="module")
def archives(sample, tmp_path_factory):
    return {
        "sample": sample,
        "messy": write_messy_archive(tmp_path_factory.mktemp("messy")),
        "empty": write_archive(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def comparisons(request, spark, archives):
    """Yield futures for the selected comparisons, run concurrently because each leaves most cores idle."""

    def compare(name: str, kind: str) -> None:
        report = REPORTS[name]
        archive_dir = archives[kind]
        report_kwargs = (
            {"load_date": FIXED_LOAD_DATE}
            if "load_date" in inspect.signature(report).parameters
            else {}
        )
        assert_matches_sql(
            report(spark, archive_dir, **report_kwargs),
            get_equivalent_sql(report),
            archive_dir,
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {(case["name"], case["kind"]): pool.submit(compare, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
@pytest.mark.parametrize("kind", ["sample", "messy", "empty"])
def test_report_matches_equivalent_sql(comparisons, name, kind):
    comparisons[name, kind].result()


@pytest.mark.parametrize("name", sorted(REPORTS.keys() - REPORTS_WITH_SQL))
def test_report_without_sql_is_empty_for_empty_input(spark, archives, name):
    assert REPORTS[name](spark, archives["empty"]).isEmpty()
