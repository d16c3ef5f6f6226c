"""Selection of the run dates that a job processes."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RunDates:
    """An inclusive range of run dates. Omit either bound for an open-ended range."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"run dates start on {self.first}, after their end on {self.last}"
            )

    @classmethod
    def on(cls, day: date) -> RunDates:
        return cls(day, day)

    def __contains__(self, day: date) -> bool:
        return (self.first or date.min) <= day <= (self.last or date.max)

    def select(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``dt`` is in the range."""
        if self.first:
            df = df.filter(F.col("dt") >= self.first)
        if self.last:
            df = df.filter(F.col("dt") <= self.last)
        return df

    def named(self) -> list[date]:
        """Return every date in the range, or an empty list if it is open-ended."""
        num_days = (self.last - self.first).days + 1 if self.first and self.last else 0
        return [self.first + timedelta(days=offset) for offset in range(num_days)]

    def expected(self, available_dates: Iterable[date]) -> list[date]:
        """Return the available dates in the range. A single-day range returns its date even if it has no data."""
        if self.first and self.first == self.last:
            return [self.first]
        return sorted({day for day in available_dates if day in self})


ALL_DATES = RunDates()


def collect_distinct_dates(df: DataFrame, column: str = "dt") -> list[date]:
    """Collect a column's distinct dates in ascending order. The result stays small regardless of row count."""
    return sorted(day for (day,) in df.select(column).distinct().collect() if day)
