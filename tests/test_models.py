"""Tests that evaluate models against held-out data and simple baselines."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from ridelake.ml import route_types
from ridelake.ml.clusters import _reseed_empty_clusters, dong_profile_clusters
from ridelake.ml.forecast import (
    dong_hourly_forecast,
    stop_boardings_forecast,
    build_weekly_history,
)
from ridelake.ml.store import load_latest_model
from ridelake.runtime import create_local_df
from ridelake.sources.tables import Tables
from tests.compare import collect_rows, fetch_sql_rows, collect_values
from tests.samples import area_day, passenger, route, run_date_plus

BEFORE_CUTOFF = "service_day < DATE '2026-05-20'"


def mean_absolute_error(pairs) -> float:
    return float(
        np.mean(
            [
                abs(predicted - actual)
                for predicted, actual in pairs
                if actual is not None
            ]
        )
    )


def test_stop_forecast_beats_seasonal_naive_baseline(spark, sample, lake):
    history_sql = f"FROM stop_day_boardings WHERE {BEFORE_CUTOFF} GROUP BY ALL"
    stop_means = dict(
        fetch_sql_rows(f"SELECT stop_id, avg(boardings) {history_sql}", sample)
    )
    last_observed = dict(
        fetch_sql_rows(
            f"SELECT (stop_id, isodow(service_day)), max_by(boardings, service_day) {history_sql}",
            sample,
        )
    )
    forecast = collect_rows(stop_boardings_forecast(spark, sample, lake))

    assert len({row[:2] for row in forecast}) == len(forecast) == 7 * len(stop_means)
    model_mae = mean_absolute_error(row[2:] for row in forecast)
    baseline_mae = mean_absolute_error(
        (last_observed.get((stop, day.isoweekday()), stop_means[stop]), actual)
        for stop, day, _, actual in forecast
    )
    assert model_mae < baseline_mae
    (logged_errors,) = collect_values(
        lake.log("stop_boardings_error", ()).read(spark),
        "model_error",
        "baseline_error",
    )
    assert logged_errors == pytest.approx((model_mae, baseline_mae))


def test_hourly_forecast_beats_seasonal_naive_baseline_by_five_percent(spark, sample):
    query = f"""SELECT (dong_id, isodow(service_day), hour_of_day), max_by(boarded, service_day)
                    FROM hourly_area_boardings WHERE {BEFORE_CUTOFF} AND boarded NOTNULL GROUP BY ALL"""
    last_observed = dict(fetch_sql_rows(query, sample))
    forecast = collect_rows(dong_hourly_forecast(spark, sample))

    assert (
        len({row[:3] for row in forecast})
        == len(forecast)
        == 7 * 24 * len({area for area, _, _ in last_observed})
    )
    baseline_mae = mean_absolute_error(
        (last_observed.get((area, day.isoweekday(), hour), 0), actual)
        for area, day, hour, _, actual in forecast
    )
    assert mean_absolute_error(row[3:] for row in forecast) <= 0.95 * baseline_mae


def test_data_on_or_after_cutoff_does_not_leak_into_forecast(spark, archive, lake):
    rng, cutoff = Random(1), run_date_plus(35)
    history_rows = [
        passenger(run_date_plus(offset), stop=stop, on=rng.randint(5, 40))
        for offset in range(40)
        for stop in (1, 2)
    ]
    history_rows += [
        passenger(stop=3, on=-8),
        passenger(stop=4, on=None),
        passenger(run_date_plus(-900), stop=5, on=6),
    ]

    def run_forecast(holdout_boardings: int, **options) -> list[tuple]:
        holdout_rows = [
            passenger(run_date_plus(offset), stop=stop, on=holdout_boardings)
            for offset in range(40, 50)
            for stop in (1, 9)
        ]
        forecast_df = stop_boardings_forecast(
            spark,
            archive(bus_stop_passenger=history_rows + holdout_rows),
            lake,
            cutoff,
            **options,
        )
        return collect_values(forecast_df, "stop_id", "service_day", "predicted")

    predictions = run_forecast(1)
    assert {stop for stop, _, _ in predictions} == {1, 2, 3, 5} and all(
        0 <= value < 100 for _, _, value in predictions
    )
    assert run_forecast(5000) == predictions
    assert run_forecast(5000, retrain=False) == predictions


def test_clustering_recovers_four_synthetic_area_profiles(spark, archive, lake):
    rng, peak_hours = Random(2), (3, 8, 13, 18)
    hourly_counts = {
        area: [
            rng.randint(0, 9) + 90 * (hour == peak_hours[area % 4])
            for hour in range(24)
        ]
        for area in range(120)
    }
    excluded_rows = [
        area_day(area=900, hours=[0, -5, None] * 8),
        area_day(run_date_plus(3), area=901),
        area_day(area=None),
    ]
    archive_dir = archive(
        bus_dong_passenger=[
            area_day(area=area, hours=counts) for area, counts in hourly_counts.items()
        ]
        + excluded_rows
    )
    assignments = collect_rows(dong_profile_clusters(spark, archive_dir, lake))

    assert [row[:3] for row in assignments] == [
        (area, peak_hours[area % 4], area % 4) for area in hourly_counts
    ]
    profiles = np.array(
        [np.divide(counts, sum(counts)) for counts in hourly_counts.values()]
    )
    centroids = np.array(
        [profiles[cluster_id::4].mean(axis=0) for cluster_id in range(4)]
    )
    assert [row[3] for row in assignments] == pytest.approx(
        np.linalg.norm(profiles - np.tile(centroids, (30, 1)), axis=1)
    )
    cluster_sizes = collect_values(
        lake.mart("dong_profile_clusters").read(spark), "cluster_id", "size"
    )
    assert cluster_sizes == [(cluster_id, 30) for cluster_id in range(4)]


def test_sample_clustering_converges_with_cost_near_best_random_restart(spark, sample):
    query = """
        SELECT dong_id, list(amount ORDER BY hour_of_day)
        FROM (SELECT dong_id, hour_of_day, sum(greatest(boarded, 0)) AS amount
              FROM hourly_area_boardings WHERE isodow(service_day) <= 5 GROUP BY ALL)
        GROUP BY dong_id HAVING sum(amount) > 0"""
    profiles = np.array(
        [np.divide(counts, sum(counts)) for _, counts in fetch_sql_rows(query, sample)]
    )

    def compute_squared_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [profiles[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((profiles[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_cost(seed: int) -> float:
        labels = np.random.default_rng(seed).integers(4, size=len(profiles))
        for _ in range(20):
            labels = compute_squared_distances(labels).argmin(axis=1)
        return compute_squared_distances(labels).min(axis=1).sum()

    _, _, cluster_ids, distances = map(
        np.array, zip(*collect_rows(dong_profile_clusters(spark, sample)))
    )
    unique_ids = np.unique(cluster_ids)
    assert (
        len(unique_ids) == 4
        and np.mean(
            unique_ids[compute_squared_distances(cluster_ids).argmin(axis=1)]
            == cluster_ids
        )
        >= 0.99
    )
    assert (distances**2).sum() <= 1.2 * min(map(compute_kmeans_cost, range(50)))


def test_cluster_count_does_not_exceed_distinct_profile_count(spark, archive):
    rows = [
        area_day(area=1),
        area_day(area=2, hours=[2] * 24),
        area_day(area=3, hours=[0] * 23 + [5]),
    ]
    clusters_df = dong_profile_clusters(spark, archive(bus_dong_passenger=rows))
    assert collect_values(clusters_df, "dong_id", "cluster_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]


def test_route_classifier_beats_majority_baseline_and_saved_model_scores_new_routes(
    spark, data_root, lake
):
    predictions = collect_rows(
        route_types.route_type_classifier(spark, str(data_root / "sf0.1"), lake)
    )
    labels = [label for _, label, _, _ in predictions if label is not None]
    correct_count = sum(label == predicted for _, label, predicted, _ in predictions)
    assert all(
        predicted in labels and 0 <= confidence <= 1
        for _, _, predicted, confidence in predictions
    )
    assert correct_count >= max(map(labels.count, set(labels))) + 0.15 * len(labels)
    logged_metrics = collect_values(
        lake.log("route_type_accuracy", ()).read(spark), "routes", "accuracy"
    )
    assert sum(
        route_count * accuracy for route_count, accuracy in logged_metrics
    ) == pytest.approx(correct_count)

    new_routes_df = route_types.build_route_features(
        Tables(spark, str(data_root / "sf0.001"))
    )
    model = load_latest_model(spark, lake, route_types.MODEL_NAME)
    assert set(
        collect_values(route_types.classify(model, new_routes_df), "predicted_type")
    ) <= set(labels)


def test_route_label_does_not_leak_into_its_prediction(spark, archive):
    routes = [
        route(1, rte_type="a", dist=1),
        route(2, rte_type="", dist=None),
        route(3, rte_type=None, dist="x"),
    ]
    first, second, unlabelled = collect_rows(
        route_types.route_type_classifier(spark, archive(bus_route=routes))
    )
    assert (first[2], second[2]) == ("", "a") and unlabelled[2] in ("a", "")


def test_every_week_with_prior_history_is_a_training_example(spark):
    rows = [
        (1, run_date_plus(-7 * weeks_ago), float(weeks_ago)) for weeks_ago in range(41)
    ]
    series_df = create_local_df(
        spark, rows, "stop_id int, service_day date, value double"
    )
    training_df = build_weekly_history(series_df, ["stop_id"], run_date_plus(0)).filter(
        "has_past AND value IS NOT NULL"
    )
    assert collect_values(training_df, "week") == list(range(-39, 0))
    assert collect_values(
        training_df.filter("week = -20"), "value", "last_value", "start", "to_long"
    ) == [(20, 21, 22.5, 4)]


def test_empty_cluster_is_reseeded_with_farthest_profile(spark):
    rows = [
        (area, [share, 1 - share, *[0.0] * 22])
        for area, share in enumerate([0.0, 0.1, 0.9])
    ]
    profiles_df = create_local_df(spark, rows, "dong_id int, profile array<double>")
    _, clusters = _reseed_empty_clusters(
        profiles_df, np.array([rows[0][1], [9.0] * 24]), [(0, 0, 3, rows[0][1])]
    )
    assert sorted(cluster[:3] for cluster in clusters) == [(0, 0, 2), (1, 2, 1)]
