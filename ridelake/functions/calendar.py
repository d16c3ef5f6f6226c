"""Date expressions for service days, run dates and snapshots."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelake.feeds import FEED_LAG_DAYS

SUNDAY, SATURDAY = 1, 7


def parse_day(text: Column) -> Column:
    """Parse exactly eight digits as a yyyyMMdd date, returning null for invalid input."""
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(r"\A(?!0000)\d{8}\z"), iso_date).try_cast("date")


def is_weekend(day: Column | str) -> Column:
    """Return true for Saturdays and Sundays, and false for weekdays and nulls."""
    return F.coalesce(F.dayofweek(day).isin(SUNDAY, SATURDAY), F.lit(False))


def target_ymd(run_date: Column | str) -> Column:
    """Return the service day that a daily run requests from the source APIs, as yyyyMMdd."""
    return F.date_format(F.date_sub(run_date, FEED_LAG_DAYS), "yyyyMMdd")


def is_in_dates(column: str, days: Iterable[date]) -> Column:
    """Build an IN filter on a date column that supports predicate pushdown and partition pruning."""
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return F.expr(f"{column} IN ({date_literals})") if date_literals else F.lit(False)


def snapshot_as_of(day: Column, snapshots: Sequence[date]) -> Column:
    """Return the latest snapshot date on or before ``day``, or null if there is none.

    ``snapshots`` must be sorted ascending. Binary search turns an as-of join into an equi-join on the snapshot date.
    """
    if not snapshots:
        return F.lit(None).cast("date")
    if len(snapshots) == 1:
        return F.when(day >= snapshots[0], snapshots[0])
    middle = len(snapshots) // 2
    earlier = snapshot_as_of(day, snapshots[:middle])
    later = snapshot_as_of(day, snapshots[middle:])
    return F.when(day < snapshots[middle], earlier).otherwise(later)


def adjacent_snapshot(
    snapshot: Column, snapshots: Sequence[date], offset: int
) -> Column:
    """Return the date ``offset`` positions after ``snapshot`` in ascending ``snapshots``, or null if out of range."""
    dates = F.lit(list(snapshots)).cast("array<date>")
    return F.get(dates, (F.array_position(dates, snapshot) - 1 + offset).cast("int"))
