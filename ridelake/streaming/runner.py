"""Helpers to start streaming queries, persist state between micro-batches and replay archived feeds."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ridelake.feeds import Feed
from ridelake.functions.calendar import is_in_dates
from ridelake.lake import Lake
from ridelake.run_dates import RunDates
from ridelake.runtime import map_concurrently, temporarily
from ridelake.sinks.landing import land_raw_rows
from ridelake.sinks.table import Table
from ridelake.sources.landing import LandedFeed
from ridelake.sources.tables import Tables

REPLAY_PARTS = 3

# Batches up to this size are repartitioned to avoid small files. Larger batches fill files without that shuffle.
SMALL_BATCH_ROWS = 250_000

Materializer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        every: a processing-time interval such as "5 minutes", which keeps the query running. If unset, the query
            processes the available data and stops, to be restarted by a scheduler.
        max_files: the maximum number of files per micro-batch.
    """

    every: str | None = None
    max_files: int | None = None

    def start(self, writer: DataStreamWriter, stream_dir: str) -> StreamingQuery:
        """Start a streaming query, or resume it from the checkpoint under ``stream_dir``."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{stream_dir}/checkpoint")
            .trigger(**trigger)
            .start()
        )


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class StateTable:
    """A state table that each micro-batch derives from the previous batch's version.

    Writes alternate between two directories, so a batch retried after a restart finds its input unchanged
    and at most two versions are stored. Every batch must write its state.
    """

    folder: str
    schema: StructType | str

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return self._slot(batch_id - 1).read(spark, self.schema)

    def after(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write the state for the next batch and return the stored rows."""
        return self._slot(batch_id).overwrite(df)

    def _slot(self, batch_id: int) -> Table:
        return Table(f"{self.folder}/carried-{batch_id % 2}", partition_by=())


def with_scratch_storage(
    process_batch: Callable[[DataFrame, int, Materializer], None],
) -> Callable[[DataFrame, int], None]:
    """Wrap a batch function for ``foreachBatch``, passing it a materializer whose storage is freed after each batch."""

    def wrapper(batch_df: DataFrame, batch_id: int) -> None:
        with temporarily(batch_df.sparkSession) as materialize:
            process_batch(batch_df, batch_id, materialize)

    return wrapper


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate, stopping the others if one fails."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay(
    spark: SparkSession,
    tables: Tables,
    feeds: Sequence[Feed],
    lake: Lake,
    start_queries: Callable[[], Sequence[StreamingQuery]],
    num_chunks: int = REPLAY_PARTS,
) -> None:
    """Land archived feeds in chunks of consecutive run dates, resuming the streams after each chunk.

    Run dates that have already landed are skipped, since a stream would double-count them.
    """
    run_dates = sorted(set().union(*map_concurrently(spark, tables.delivered, feeds)))
    chunk_size = max(1, ceil(len(run_dates) / num_chunks))

    def land_feed(feed: Feed, dates: RunDates) -> None:
        is_landed = is_in_dates("dt", LandedFeed(spark, lake, feed).dates(dates))
        land_raw_rows(dates.select(tables.raw(feed)).filter(~is_landed), feed, lake)

    for offset in range(0, len(run_dates), chunk_size):
        chunk = RunDates(run_dates[offset], run_dates[offset : offset + chunk_size][-1])
        map_concurrently(spark, partial(land_feed, dates=chunk), feeds)
        await_all(start_queries())
