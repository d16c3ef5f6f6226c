"""K-means clustering of areas by their hourly weekday boarding profiles."""

from __future__ import annotations

import json

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.feeds import AREA_BOARDINGS, HOURLY_BOARDING_COLUMNS, HOURS
from ridelake.functions.arithmetic import (
    array_sum,
    is_finite,
    non_negative_sums,
    row_sum,
)
from ridelake.functions.calendar import is_weekend
from ridelake.lake import Lake
from ridelake.runtime import checkpoint, create_local_df
from ridelake.sources.tables import Tables

NUM_AREA_CLUSTERS = 4

_NUM_FINE_CLUSTERS = 64
_NUM_RESTARTS = 200
_REASSIGNMENT_TOLERANCE = 0.001
_DISTANCE_EPSILON = 1e-20
_SEED = 7


def build_weekday_profiles(tables: Tables) -> DataFrame:
    """Return each area's ``profile`` (hourly shares of its Monday to Friday boardings) and ``peak_hour``."""
    hourly_boardings = F.col("hours")
    total = F.col("total")
    return (
        tables.settled(AREA_BOARDINGS)
        .filter(~is_weekend("service_day"))
        .groupBy("dong_id")
        .agg(*non_negative_sums(HOURLY_BOARDING_COLUMNS))
        .select(
            "dong_id",
            F.array(*HOURLY_BOARDING_COLUMNS).alias("hours"),
            row_sum(HOURLY_BOARDING_COLUMNS).alias("total"),
        )
        .filter((total > 0) & is_finite(total))
        .select(
            "dong_id",
            (F.array_position(hourly_boardings, F.array_max(hourly_boardings)) - 1)
            .cast("int")
            .alias("peak_hour"),
            F.transform(hourly_boardings, lambda boardings: boardings / total).alias(
                "profile"
            ),
        )
    )


def dong_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    kinds: int = NUM_AREA_CLUSTERS,
) -> DataFrame:
    """Return each area's cluster, identified by its lowest ``dong_id``, and distance from the cluster's mean profile.

    A single k-means run often ends in a poor local optimum, and many runs over all areas are expensive. Spark ML
    therefore first reduces the areas to a few dozen weighted centres, the restarts run on those, and the best result
    is refined on all areas until assignments converge. The cluster means and sizes are published as a mart.
    """
    profiles = checkpoint(build_weekday_profiles(Tables(spark, data_dir)))
    centres, clusters = (
        (np.empty((0, len(HOURS))), [])
        if profiles.isEmpty()
        else _fit_clusters(profiles, kinds)
    )
    summary = create_local_df(
        spark,
        clusters,
        "cluster_no bigint, cluster_id int, size bigint, mean_profile array<double>",
    )
    (lake or Lake.scratch(spark)).mart("dong_profile_clusters").overwrite(
        summary.drop("cluster_no").coalesce(1)
    )
    distance = F.sqrt(_squared_distance(F.col("mean_profile")))
    return (
        profiles.withColumn("cluster_no", _nearest_centre_index(centres))
        .join(F.broadcast(summary), "cluster_no")
        .select("dong_id", "peak_hour", "cluster_id", distance.alias("distance"))
    )


def _fit_clusters(profiles: DataFrame, kinds: int) -> tuple[np.ndarray, list[tuple]]:
    """Return the centres used to assign areas, and the index, id, size and mean of each resulting cluster."""
    vectors = profiles.select(array_to_vector(F.col("profile")).alias("features"))
    # Only the row solver handles fewer distinct profiles than clusters.
    kmeans = KMeans(
        k=max(kinds, _NUM_FINE_CLUSTERS),
        initSteps=max(2, kinds - 1),
        maxIter=3,
        solver="row",
        seed=_SEED,
    )
    model = kmeans.fit(vectors)
    points = np.array(model.clusterCenters())
    centres = _choose_initial_centres(
        points, np.array(model.summary.clusterSizes[: len(points)], dtype=float), kinds
    )
    clusters, _ = _assign_clusters(profiles, centres, centres)
    while True:
        means = centres.copy()
        for index, _, _, mean in clusters:
            means[index] = mean
        new_clusters, reassigned_fraction = _assign_clusters(profiles, means, centres)
        if reassigned_fraction <= _REASSIGNMENT_TOLERANCE:
            return centres, clusters
        centres, clusters = _reseed_empty_clusters(profiles, means, new_clusters)


def _reseed_empty_clusters(
    profiles: DataFrame, centres: np.ndarray, clusters: list[tuple]
) -> tuple[np.ndarray, list[tuple]]:
    """Reseed each empty cluster with the profile farthest from its nearest centre."""
    while empty_indices := sorted(
        set(range(len(centres))) - {cluster[0] for cluster in clusters}
    ):
        distance, profile = profiles.agg(
            F.max(F.struct(_nearest_centre(centres)["squared"], "profile"))
        ).first()[0]
        if distance < _DISTANCE_EPSILON:
            break
        centres = centres.copy()
        centres[empty_indices[0]] = profile
        clusters, _ = _assign_clusters(profiles, centres, centres)
    return centres, clusters


def _assign_clusters(
    profiles: DataFrame, centres: np.ndarray, prev_centres: np.ndarray
) -> tuple[list[tuple], float]:
    """Assign areas to their nearest centres, returning one row per cluster and the fraction of areas reassigned."""
    rows = (
        profiles.select(
            "*",
            _nearest_centre_index(centres).alias("cluster_no"),
            _nearest_centre_index(prev_centres).alias("before"),
        )
        .groupBy("cluster_no")
        .agg(
            F.min("dong_id"),
            F.count("*").alias("size"),
            F.array(*(F.expr(f"avg(profile[{hour}])") for hour in HOURS)),
            F.count_if(F.col("cluster_no") != F.col("before")).alias("moved"),
        )
        .collect()
    )
    return [row[:4] for row in rows], sum(row["moved"] for row in rows) / sum(
        row["size"] for row in rows
    )


def _choose_initial_centres(
    points: np.ndarray, weights: np.ndarray, kinds: int
) -> np.ndarray:
    """Run k-means++ repeatedly on a small set of weighted points and return the centres with the lowest inertia."""
    rng = np.random.default_rng(_SEED)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centres) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centres, sampling_weights = points[:0], weights
        while len(centres) < kinds and sampling_weights.sum() > 0:
            centres = np.vstack(
                [
                    centres,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centres).min(axis=1)
        for _ in points:
            member_weights = (
                squared_distances(centres).argmin(axis=1)
                == np.arange(len(centres))[:, None]
            ) * weights
            if not member_weights.any(axis=1).all():
                break
            centres, prev_centres = (
                member_weights @ points / member_weights.sum(axis=1, keepdims=True),
                centres,
            )
            if np.array_equal(centres, prev_centres):
                break
        return centres

    return min(
        (run_kmeans() for _ in range(_NUM_RESTARTS)),
        key=lambda centres: weights @ squared_distances(centres).min(axis=1),
    )


def _squared_distance(centre: Column) -> Column:
    return array_sum(F.zip_with("profile", centre, lambda x, y: (x - y) ** 2))


def _nearest_centre_index(centres: np.ndarray) -> Column:
    return _nearest_centre(centres)["no"]


def _nearest_centre(centres: np.ndarray) -> Column:
    centres_col = F.from_json(
        F.lit(json.dumps(centres.tolist())), "array<array<double>>"
    )
    return F.array_min(
        F.transform(
            centres_col,
            lambda centre, i: F.struct(
                _squared_distance(centre).alias("squared"), i.alias("no")
            ),
        )
    )
