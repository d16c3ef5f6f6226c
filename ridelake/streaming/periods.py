"""Streaming state partitioned by day or week, so a batch's cost scales with the batch rather than the total state."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ridelake import files
from ridelake.feeds import Feed
from ridelake.lake import Lake
from ridelake.runtime import with_concurrent_writers
from ridelake.sinks.table import Table
from ridelake.sources.landing import LandedFeed


class OpenPeriodState:
    """A micro-batch's view of the stream state for periods that can still change.

    Each batch writes to its own partitions and never rewrites those of other batches. A period is evicted once the
    watermark passes its expiry date, the last run date that may need it. The watermark (``_horizon``) is the oldest run
    date that may still have unread files, so it doesn't matter how files from several run dates are split into batches.

    Each batch reads the previous batch's progress file and writes its own to a separate path. A batch retried after
    a restart therefore sees the same state as on its first attempt.
    """

    def __init__(
        self,
        spark: SparkSession,
        lake: Lake,
        name: str,
        period_col: str,
        feeds: Sequence[Feed],
        batch_id: int,
    ) -> None:
        self._spark = spark
        self._lake = lake
        self._folder = lake.stream_folder(name)
        self._batch_id = batch_id
        self._rows = self.table(lake, name, period_col)
        progress = json.loads(
            files.read_text(spark, self._note_of(batch_id - 1)) or "[{}, {}]"
        )
        self._reached, expiry_dates = (
            {key: date.fromisoformat(day) for key, day in part.items()}
            for part in progress
        )
        self._horizon = min(self._reached.get(feed.name, date.min) for feed in feeds)
        self._needed_until = {
            period: expiry
            for period, expiry in expiry_dates.items()
            if expiry >= self._horizon
        }
        self._rows.empty(
            spark,
            set(
                map(date.fromisoformat, expiry_dates.keys() - self._needed_until.keys())
            ),
        )

    @staticmethod
    def table(lake: Lake, name: str, period_col: str) -> Table:
        return Table(
            f"{lake.stream_folder(name)}/open", partition_by=(period_col, "batch_id")
        )

    def is_open(self, expiry_date: Column) -> Column:
        """Return a condition that is true if the watermark has not passed ``expiry_date``."""
        return expiry_date >= F.lit(str(self._horizon)).cast("date")

    def earlier(self, template_df: DataFrame, periods: Collection[date]) -> DataFrame:
        """Read the state that earlier batches wrote for ``periods``, using the schema of ``template_df``."""
        schema = template_df.withColumn("batch_id", F.lit(0).cast("bigint")).schema
        return (
            self._rows.read(self._spark, schema, periods)
            .filter(F.col("batch_id") < self._batch_id)
            .drop("batch_id")
        )

    def add(
        self,
        df: DataFrame,
        expiry_dates: Mapping[date, date],
        files_by_feed: Mapping[Feed, list[Row]],
        regroup: bool = True,
    ) -> None:
        """Save this batch's rows and each period's expiry date. ``files_by_feed`` lists the batch's source files.

        If ``regroup`` is false, the rows are written with their current partitioning, without a shuffle or sort.
        """
        df = df.withColumn("batch_id", F.lit(self._batch_id))
        replace(self._rows, regroup=regroup).replace_partitions(
            df if regroup else with_concurrent_writers(df)
        )
        for period, expiry in expiry_dates.items():
            self._needed_until[str(period)] = max(
                expiry, self._needed_until.get(str(period), expiry)
            )
        for feed, batch_files in files_by_feed.items():
            if batch_files and (
                day := LandedFeed(self._spark, self._lake, feed).oldest_date_after(
                    batch_files
                )
            ):
                self._reached[feed.name] = max(day, self._reached.get(feed.name, day))
        progress = json.dumps([self._reached, self._needed_until], default=str)
        files.write_text(self._spark, self._note_of(self._batch_id), progress)

    def _note_of(self, batch_id: int) -> str:
        return f"{self._folder}/progress-{batch_id % 2}.json"


def add_days_clamped(start_date: date, days: int) -> date:
    """Add ``days`` to a date, clamping the result to ``date.max``."""
    return date.fromordinal(min(start_date.toordinal() + days, date.max.toordinal()))
