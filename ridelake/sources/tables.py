"""Read access to the feeds in a data directory at each stage: raw, typed, published and deduplicated."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ridelake import files
from ridelake.feeds import BOUNDARIES, FEED_LAG_DAYS, ROUTE_STOPS, ROUTES, STOPS, Feed
from ridelake.functions.calendar import is_in_dates, snapshot_as_of
from ridelake.lake import BRIDGE, DIM_AREA, DIM_ROUTE, DIM_STOP, Lake, fact_name
from ridelake.operators.joins import materialize_lookup, join_lookup
from ridelake.operators.projection import DELIVERY_COLUMNS, to_typed, union_all
from ridelake.operators.settle import (
    DedupInput,
    is_wide,
    build_dedup_input,
    deduplicate_daily,
    deduplicate_snapshots,
    deduplicate_wide,
    prepare_daily_dedup,
    with_service_day,
)
from ridelake.operators.star import DESCRIPTIVE_COLUMNS
from ridelake.run_dates import ALL_DATES, RunDates, collect_distinct_dates
from ridelake.runtime import repartition_small_scan
from ridelake.sinks.table import Table
from ridelake.sources.freshness import compute_file_versions, read_saved_versions
from ridelake.sources.geojson import read_releases
from ridelake.sources.landing import LandedFeed
from ridelake.sources.responses import RESPONSE_SCHEMA

_ROWS_PER_PARTITION = 512

_DIMENSIONS = {
    ROUTES: DIM_ROUTE,
    STOPS: DIM_STOP,
    ROUTE_STOPS: BRIDGE,
    BOUNDARIES: DIM_AREA,
}


class Tables:
    """Reads feeds from a raw archive, which holds one ``<feed>.parquet`` per feed, or from the root of a lake.

    An archived feed is cast on read, and all its rows are treated as published. In a lake, the typed tables keep
    every delivery for auditing, while published, deduplicated and current rows come from the warehouse.
    """

    def __init__(self, spark: SparkSession, source: str | Lake) -> None:
        self._spark = spark
        self._lake = source if isinstance(source, Lake) else Lake(str(source))
        self._archives: dict[str, DataFrame | None] = {}
        self._run_dates: dict[Feed, list[date]] = {}

    def responses(self) -> DataFrame:
        """Return the stored API responses."""
        archive_df = self._archive("api_responses")
        return (
            self._stored(self._lake.inbox.path, RESPONSE_SCHEMA)
            if archive_df is None
            else archive_df
        )

    def raw(self, feed: Feed) -> DataFrame:
        """Return all delivered rows with their values as strings."""
        archive_df = self._archive(feed.name)
        if archive_df is not None:
            return archive_df
        landed_feed = LandedFeed(self._spark, self._lake, feed)
        if not landed_feed.dates():
            raise FileNotFoundError(
                f"{self._lake.root} holds neither an archive nor landed files of {feed.name}"
            )
        if feed.cadence == "release":
            return read_releases(self._spark, self._lake.landing_folder(feed))
        return landed_feed.read().drop("portal_id")

    def typed(self, feed: Feed) -> DataFrame:
        """Return all delivered rows cast to the feed's schema."""
        return (
            self._typed_table(feed)
            if self._has_typed_table(feed)
            else to_typed(self.raw(feed), feed)
        )

    def typed_on_all_cores(self, feed: Feed) -> DataFrame:
        """Like :meth:`typed`, but repartitioned so that expensive work on a single-file daily feed runs in parallel."""
        if feed.cadence != "daily":
            return self.typed(feed)
        partition_key = F.expr(f"_metadata.row_index div {_ROWS_PER_PARTITION}")
        if self._has_typed_table(feed):
            return repartition_small_scan(self._typed_table(feed), partition_key)
        return to_typed(repartition_small_scan(self.raw(feed), partition_key), feed)

    def published(self, feed: Feed) -> DataFrame:
        """Return the typed rows that passed the quality gate. In a lake, daily feeds have only their fact columns."""
        if not self._is_in_warehouse(feed):
            return self.typed(feed)
        if feed is BOUNDARIES:
            return self.typed(feed).filter(is_in_dates("dt", self.run_dates(feed)))
        fields = [
            field
            for field in feed.table_schema
            if field.name not in DESCRIPTIVE_COLUMNS.get(feed, ())
        ]
        renames = {"rte_id": "rte_id_1"} if feed is ROUTES else {}
        schema = StructType(
            [
                StructField(renames.get(field.name, field.name), field.dataType)
                for field in fields
            ]
        )
        return (
            self._warehouse_table(feed)
            .read(self._spark, schema)
            .toDF(*(field.name for field in fields))
        )

    def published_on_all_cores(self, feed: Feed) -> DataFrame:
        return (
            self.published(feed)
            if self._is_in_warehouse(feed)
            else self.typed_on_all_cores(feed)
        )

    def published_with_names(self, feed: Feed) -> DataFrame:
        """Return a daily feed's published deliveries with all typed columns."""
        if not self._is_in_warehouse(feed):
            return self.typed(feed)
        join_key = F.struct(*DELIVERY_COLUMNS).alias("delivery")
        published_df = (
            self._warehouse_table(feed)
            .read(self._spark, "portal_id bigint, dt date")
            .select(join_key)
            .distinct()
        )
        typed_df = self._stored(
            self._lake.typed(feed).path, feed.table_schema.add("portal_id", LongType())
        )
        return (
            typed_df.select("*", join_key)
            .join(materialize_lookup(published_df), "delivery", "semi")
            .drop("delivery")
        )

    def settled(
        self,
        feed: Feed,
        through: str | None = None,
        days: Collection[date] | None = None,
        by_ids: bool = False,
    ) -> DataFrame:
        """Return one row per key and service day or snapshot, with the feed's precedence columns up to ``through``.

        ``days`` filters a daily feed by service day. Days are compared as strings to allow predicate pushdown.
        If the lake's materialized deduplicated table is up to date, it is read instead, without a shuffle.
        ``by_ids`` saves a shuffle for reports that go on to sum hourly columns by the feed's IDs.
        """
        if (stored_df := self._stored_settled(feed, through)) is not None:
            return (
                stored_df
                if days is None
                else stored_df.filter(is_in_dates("service_day", days))
            )
        df = self.published_on_all_cores(feed)
        if days is not None:
            df = df.filter(
                F.col("base_ymd").isin(
                    [day.isoformat().replace("-", "") for day in days]
                )
            )
        return _deduplicate(df, feed, through, by_ids)

    def unsettled(self, feed: Feed, through: str | None = None) -> DedupInput:
        """Prepare a daily feed for a report that deduplicates it as part of its own shuffle.

        The materialized deduplicated table is used instead if it is up to date.
        """
        if (stored_df := self._stored_settled(feed, through)) is not None:
            return build_dedup_input(stored_df)
        return prepare_daily_dedup(self.published_on_all_cores(feed), feed, through)

    def settled_since(
        self, feed: Feed, master: Feed, through: str | None = None
    ) -> DataFrame:
        """Return a daily feed's deduplicated rows on or after the date of the latest ``master`` snapshot.

        The date filter is pushed down to the scan.
        """
        if (stored_df := self._stored_settled(feed, through)) is not None:
            return stored_df.filter(F.col("service_day") >= self.newest(master))
        is_recent = F.col("base_ymd") >= F.date_format(self.newest(master), "yyyyMMdd")
        return _deduplicate(
            self.published_on_all_cores(feed).filter(is_recent), feed, through
        )

    def days_changed(self, dates: RunDates, *feeds: Feed) -> list[date] | None:
        """Return the service days of the daily ``feeds`` affected by the given run dates, or None for all days."""
        if dates == ALL_DATES:
            return None
        ymd_df = union_all(
            dates.select(self.published(feed)).select("base_ymd") for feed in feeds
        )
        delivered_days = collect_distinct_dates(
            with_service_day(ymd_df.distinct()), "service_day"
        )
        # A withdrawn run has no rows left, so derive its service day from the usual feed lag.
        expected_days = (day - timedelta(days=FEED_LAG_DAYS) for day in dates.named())
        return sorted({*delivered_days, *expected_days})

    def current(self, feed: Feed, through: str | None = None) -> DataFrame:
        """Return a master feed's latest snapshot, deduplicated. Older snapshots are pruned from the scan."""
        latest_df = self.published(feed).filter(F.col("dt") == self.newest(feed))
        return deduplicate_snapshots(latest_df, feed, through).drop("dt")

    def run_dates(self, feed: Feed) -> list[date]:
        """Return the run dates that have published rows, in ascending order."""
        return (
            self._warehouse_table(feed).dates(self._spark)
            if self._is_in_warehouse(feed)
            else self.delivered(feed)
        )

    def delivered(self, feed: Feed) -> list[date]:
        """Return the run dates that have typed rows, in ascending order. In a lake, this only lists partitions."""
        if self._has_typed_table(feed):
            return self._lake.typed(feed).dates(self._spark)
        if feed not in self._run_dates:
            self._run_dates[feed] = collect_distinct_dates(self.raw(feed))
        return self._run_dates[feed]

    def newest(self, feed: Feed) -> Column:
        """Return the feed's latest run date as a literal, or null if it has no rows."""
        return F.lit(max(self.run_dates(feed), default=None)).cast("date")

    def in_force(self, master: Feed, day: Column) -> Column:
        """Return the date of the ``master`` snapshot in effect on ``day``."""
        return snapshot_as_of(day, self.run_dates(master))

    def with_master(
        self, df: DataFrame, master: Feed, date_column: str, columns: list[str]
    ) -> DataFrame:
        """Add ``columns`` from ``master`` with a point-in-time join on ``date_column``, preserving the row count."""
        master_df = self.settled(
            master, through=max(columns, key=master.precedence.index)
        )
        lookup_df = master_df.select(
            *master.key, F.col("dt").alias("_snapshot"), *columns
        )
        keyed_df = df.withColumn("_snapshot", self.in_force(master, F.col(date_column)))
        return join_lookup(keyed_df, lookup_df, [*master.key, "_snapshot"]).drop(
            "_snapshot"
        )

    def _is_in_warehouse(self, feed: Feed) -> bool:
        return (feed.cadence == "daily" or feed in _DIMENSIONS) and self._archive(
            feed.name
        ) is None

    def _warehouse_table(self, feed: Feed) -> Table:
        table = self._lake.warehouse.table(_DIMENSIONS.get(feed) or fact_name(feed))
        if self._lake.warehouse.has_folders and not files.exists(
            self._spark, table.path
        ):
            raise FileNotFoundError(
                f"{feed.name} is not published at {table.path}, nor archived in {self._lake.root}"
            )
        return table

    def _stored_settled(self, feed: Feed, through: str | None) -> DataFrame | None:
        table = self._lake.settled(feed)
        saved_versions = self._is_in_warehouse(feed) and read_saved_versions(
            self._spark, table
        )
        if not saved_versions or saved_versions != compute_file_versions(
            facts_df := self.published(feed)
        ):
            return None
        return table.read(
            self._spark, deduplicate_daily(facts_df, feed, through).schema
        )

    def _has_typed_table(self, feed: Feed) -> bool:
        return feed.cadence != "release" and self._archive(feed.name) is None

    def _typed_table(self, feed: Feed) -> DataFrame:
        return self._stored(self._lake.typed(feed).path, feed.table_schema)

    def _stored(self, path: str, schema: StructType | str) -> DataFrame:
        if not files.exists(self._spark, path):
            raise FileNotFoundError(
                f"{path} does not exist, and {self._lake.root} holds no archive in its place"
            )
        return self._spark.read.schema(schema).parquet(path)

    def _archive(self, name: str) -> DataFrame | None:
        if name not in self._archives:
            path = f"{self._lake.root}/{name}.parquet"
            self._archives[name] = (
                self._spark.read.parquet(path)
                if files.exists(self._spark, path)
                else None
            )
        return self._archives[name]


def _deduplicate(
    df: DataFrame, feed: Feed, through: str | None, by_ids: bool = False
) -> DataFrame:
    if feed.cadence != "daily":
        return deduplicate_snapshots(df, feed, through)
    return (
        deduplicate_wide(df, feed, through, by_ids)
        if is_wide(feed, through)
        else deduplicate_daily(df, feed, through)
    )
