"""Origin-destination (OD) flows between the stops of a route, estimated by iterative proportional fitting.

Each fitting step scales whole rows or columns of the OD matrix, so a flow is always the product of its origin and
destination factors. Only these two factors per stop are fitted. The flows, whose number is up to quadratic in a
route's stop count, are generated across the cluster by a tiled join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.joins import tiled_join
from ridelake.runtime import checkpoint, force_repartition, pickle_module_by_value

_VISIT_COLUMNS = ["rte_id", "stop_id", "first_seq", "last_seq"]


def fit_od_flows(stops: DataFrame, iterations: int) -> DataFrame:
    """Estimate the ``riders`` from each stop with ``boardings`` to each later stop on its route with ``alightings``.

    ``stops`` has one row per route and stop, with the ``first_seq`` and ``last_seq`` of its visits. Every iteration
    scales the flows to match each destination's alightings and then each origin's boardings.
    A route's factors are fitted in a single task, which needs only one row per stop rather than one per OD pair.
    """
    return _build_od_flows(checkpoint(_fit_routes(stops, iterations)))


def _build_od_flows(factors: DataFrame) -> DataFrame:
    origins = factors.select(
        "rte_id", F.col("stop_id").alias("from_stop_id"), "first_seq", "origin"
    )
    destinations = factors.select(
        "rte_id", F.col("stop_id").alias("to_stop_id"), "last_seq", "destination"
    )
    return (
        tiled_join(
            origins.filter("origin IS NOT NULL"),
            destinations.filter("destination IS NOT NULL"),
            ["rte_id"],
        )
        .filter(
            (F.col("first_seq") < F.col("last_seq"))
            & (F.col("from_stop_id") != F.col("to_stop_id"))
        )
        .select(
            "rte_id",
            "from_stop_id",
            "to_stop_id",
            (F.col("origin") * F.col("destination")).alias("riders"),
        )
    )


def _fit_routes(stops: DataFrame, iterations: int) -> DataFrame:
    def fit_route(route: pa.Table) -> pa.Table:
        first_seq, last_seq, boardings, alightings = (
            route[name].to_numpy()
            for name in ("first_seq", "last_seq", "boardings", "alightings")
        )
        origin_factors, destination_factors = _fit_factors(
            first_seq, last_seq, boardings, alightings, iterations
        )
        return (
            route.select(_VISIT_COLUMNS)
            .append_column("origin", pa.array(origin_factors, mask=boardings <= 0))
            .append_column(
                "destination", pa.array(destination_factors, mask=alightings <= 0)
            )
        )

    pickle_module_by_value(__name__)
    schema = "rte_id int, stop_id int, first_seq int, last_seq int, origin double, destination double"
    return (
        force_repartition(stops, "rte_id")
        .groupBy("rte_id")
        .applyInArrow(fit_route, schema)
    )


def _fit_factors(
    first_seq: np.ndarray,
    last_seq: np.ndarray,
    boardings: np.ndarray,
    alightings: np.ndarray,
    iterations: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the origin and destination factors for each stop of one route."""
    first_seq = first_seq.astype(np.int64)
    last_seq = last_seq.astype(np.int64)
    upstream = _ExclusivePrefixSum(first_seq, last_seq)
    downstream = _ExclusivePrefixSum(-last_seq, -first_seq)

    def divide_or_zero(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return np.divide(
            numerator, denominator, out=np.zeros(len(numerator)), where=denominator > 0
        )

    origin_factors = (boardings > 0).astype(float)
    destination_factors = (alightings > 0).astype(float)
    for _ in range(iterations):
        destination_factors = divide_or_zero(alightings, upstream.sum(origin_factors))
        origin_factors = divide_or_zero(boardings, downstream.sum(destination_factors))
    return origin_factors, destination_factors


class _ExclusivePrefixSum:
    """For each stop, sum the values of the other stops whose sequence interval starts before its own ends.

    Stops before and after its own start are summed separately. Subtracting its own value from a running sum
    would cause catastrophic cancellation, since factors diverge by many orders of magnitude.
    """

    def __init__(self, starts: np.ndarray, ends: np.ndarray) -> None:
        self._order = np.argsort(starts)
        self._rank = np.argsort(self._order)
        end_indexes = np.searchsorted(starts[self._order], ends)
        self._revisited = np.flatnonzero(end_indexes > self._rank + 1)
        self._between = np.column_stack([self._rank + 1, end_indexes])[
            self._revisited
        ].ravel()

    def sum(self, values: np.ndarray) -> np.ndarray:
        ordered = np.concatenate([[0.0], values[self._order], [0.0]])
        sums = np.cumsum(ordered)[self._rank]
        sums[self._revisited] += np.add.reduceat(ordered[1:], self._between)[::2]
        return sums
