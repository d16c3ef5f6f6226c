"""Tests that compare approximate aggregates with exact values."""

from __future__ import annotations

import math

import pytest

from ridelake.analytics import summaries
from tests.compare import collect_rows, fetch_sql_rows
from tests.messy import write_messy_archive


@pytest.fixture(scope="module", params=["sample", "messy"])
def folder(request, data_root, tmp_path_factory):
    is_sample = request.param == "sample"
    return (
        str(data_root / "sf0.1")
        if is_sample
        else write_messy_archive(tmp_path_factory.mktemp("messy"))
    )


def test_approx_active_stop_and_pair_counts_are_within_five_percent(
    spark, folder, lake
):
    expected = fetch_sql_rows(
        """SELECT kind, period, count(DISTINCT stop_id), count(DISTINCT (rte_id, stop_id))
           FROM (SELECT unnest(['day', 'month', 'all']) AS kind, unnest([base_ymd, base_ymd[:6], 'all']) AS period,
                        rte_id, stop_id
                 FROM keyed_passengers WHERE gton_tnope > 0)
           GROUP BY ALL""",
        folder,
    )
    actual = collect_rows(summaries.approx_active_network(spark, folder, lake))
    for estimate, exact in zip(actual, expected, strict=True):
        assert estimate[:2] == exact[:2] and estimate[2:] == pytest.approx(
            exact[2:], rel=0.05
        )
    assert lake.mart("daily_activity_sketches").read(spark).count() == sum(
        row[0] == "day" for row in expected
    )


def test_approx_quantile_rank_error_is_within_one_percent(spark, folder):
    expected = fetch_sql_rows(
        """SELECT rte_id, isodow(service_day) > 5, list(gton_tnope ORDER BY gton_tnope)
           FROM settled_passengers WHERE gton_tnope NOTNULL GROUP BY ALL""",
        folder,
    )
    actual = collect_rows(summaries.approx_boarding_quantiles(spark, folder))
    for (route_id, is_weekend, count, *quantiles, max_value), (*key, values) in zip(
        actual, expected, strict=True
    ):
        assert [route_id, is_weekend, count, max_value] == [
            *key,
            len(values),
            values[-1],
        ]
        for estimate, probability in zip(quantiles, summaries.QUANTILES.values()):
            min_rank = math.floor((probability - 0.01) * count)
            max_rank = math.ceil((probability + 0.01) * count)
            assert estimate in values[max(min_rank - 1, 0) : max_rank]
