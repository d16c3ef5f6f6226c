"""Confidence bounds on a proportion."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def wilson_lower(successes: Column, trials: Column, z: float) -> Column:
    """Return the lower bound of the Wilson score interval. Successes may be fractional; trials must be positive."""
    margin = z * F.sqrt(
        F.greatest(successes * (trials - successes) / trials, F.lit(0.0)) + z * z / 4
    )
    return (successes + z * z / 2 - margin) / (trials + z * z)


def clopper_pearson_upper(successes: int, trials: int, alpha: float) -> float:
    """Return the exact binomial upper bound: the rate at which ``P(X <= successes)`` equals ``alpha``."""
    if successes >= trials:
        return 1.0
    # Terms more than 40 standard deviations below the largest one are negligible in double precision.
    counts = np.arange(
        max(0, successes - 40 * math.isqrt(successes) - 40), successes + 1
    )
    log_coeffs = np.array(
        [
            math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
            for k in counts
        ]
    )
    low, high = successes / trials, 1.0
    for _ in range(45):
        rate = (low + high) / 2
        tail = np.exp(
            log_coeffs
            + counts * math.log(rate)
            + (trials - counts) * math.log(max(1 - rate, 1e-300))
        ).sum()
        low, high = (rate, high) if tail > alpha else (low, rate)
    return high


def clopper_pearson_upper_col(
    successes: Column, trials: Column, alpha: float
) -> Column:
    """Apply ``clopper_pearson_upper`` to columns."""

    def compute_upper_bounds(
        success_counts: pa.Array, trial_counts: pa.Array
    ) -> pa.Array:
        pairs = zip(success_counts.to_pylist(), trial_counts.to_pylist())
        return pa.array(
            [clopper_pearson_upper(*pair, alpha) for pair in pairs], pa.float64()
        )

    return F.arrow_udf(compute_upper_bounds, "double").asNondeterministic()(
        successes, trials
    )
