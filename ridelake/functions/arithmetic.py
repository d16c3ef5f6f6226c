"""Numeric expressions shared by the reports. Counts are stored as floats and computed as doubles."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def clamp_non_negative(value: Column | str) -> Column:
    """Return the value as a double, replacing nulls and negative values with 0."""
    return F.greatest(value, F.lit(0.0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null unless the denominator is positive."""
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def column_sums(columns: Iterable[str]) -> list[Column]:
    """Build a sum aggregate for each column, aliased to the column's name."""
    return [F.expr(f"sum(`{column}`) AS `{column}`") for column in columns]


def non_negative_sums(columns: Iterable[str]) -> list[Column]:
    """Like :func:`column_sums`, but treat nulls and negative values as 0."""
    return [
        F.expr(f"sum(greatest(double(`{column}`), 0D)) AS `{column}`")
        for column in columns
    ]


def row_sum(columns: Iterable[str]) -> Column:
    """Return the row-wise sum of the columns as a double, treating nulls as 0."""
    return F.expr(" + ".join(f"coalesce(double(`{column}`), 0D)" for column in columns))


def row_null_count(columns: Iterable[str]) -> Column:
    """Count the nulls in each row across the given columns."""
    return F.expr(" + ".join(f"int(`{column}` IS NULL)" for column in columns))
