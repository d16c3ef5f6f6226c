"""Directory layout of the data lake and access to its downstream warehouse."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from ridelake.feeds import Feed
from ridelake.runtime import new_scratch_path
from ridelake.sinks.table import ConnectorTable, Table

_FILE_FORMATS = ("parquet", "orc", "json", "csv", "avro", "delta")

DIM_ROUTE = "dim_bus_route"
DIM_STOP = "dim_bus_stop"
BRIDGE = "bridge_bus_route_seq"
DIM_AREA = "dim_dong"
AREA_MAP = "area_ridership_map"

# DIM_DATE repeats a service day for every batch that contained it; use UNIQUE_DATES for joins.
DIM_DATE = "dim_date"
UNIQUE_DATES = "dim_date_unique"

COLUMN_TYPES = {
    DIM_AREA: {"geometry": "GEOGRAPHY"},
    AREA_MAP: {"geometry": "GEOGRAPHY"},
}


def fact_name(feed: Feed) -> str:
    return f"fact_{feed.name}"


@dataclass(frozen=True)
class Warehouse:
    """Storage target for the star schema.

    Attributes:
        target: A directory or, for connectors, a dataset whose tables are addressed as ``<target>.<name>``.
        format: Spark data source name.
        mode: ``replace`` overwrites the loaded run date partitions, so retries are idempotent.
            ``append`` duplicates rows on retry and is the only mode supported for connectors.
        options: Data source options for all tables; ``table_options`` adds per-table overrides.
        column_types: Warehouse types with no Spark equivalent, by table and column. They are attached as
            ``sqlType`` column metadata.
    """

    target: str
    format: str = "parquet"
    mode: Literal["replace", "append"] = "replace"
    options: Mapping[str, str] = field(default_factory=dict)
    table_options: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    column_types: Mapping[str, Mapping[str, str]] = field(
        default_factory=COLUMN_TYPES.copy
    )

    def __post_init__(self) -> None:
        if self.mode not in ("replace", "append"):
            raise ValueError(f"unknown load mode {self.mode!r}")
        if self.mode == "replace" and not self.has_folders:
            raise ValueError(
                f"{self.format} would replace whole tables instead of run dates; use mode 'append'"
            )

    @property
    def has_folders(self) -> bool:
        return self.format in _FILE_FORMATS

    def table(self, name: str, partition_by: Sequence[str] = ("dt",)) -> Table:
        options = {**self.options, **self.table_options.get(name, {})}
        if self.has_folders:
            return Table(
                f"{self.target}/{name}",
                partition_by,
                format=self.format,
                options=options,
            )
        return ConnectorTable(
            f"{self.target}.{name}", (), format=self.format, options=options
        )

    def load(
        self,
        name: str,
        rows: DataFrame,
        sort_by: Sequence[str] = (),
        regroup: bool = True,
        dates: Collection[date] = (),
    ) -> None:
        """Write a batch of run dates to a table using the configured mode. See :class:`Table` for layout options.

        In ``replace`` mode, partitions in ``dates`` that have no incoming rows are truncated.
        """
        table = replace(self.table(name), sort_by=sort_by, regroup=regroup)
        if self.mode == "append":
            table.append(self._declared(name, rows))
        else:
            table.replace_dates(self._declared(name, rows), dates)

    def rebuild(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Fully overwrite a table that has no run dates, regardless of mode, and return the stored rows."""
        return self.table(name, partition_by).overwrite(self._declared(name, rows))

    def _declared(self, name: str, rows: DataFrame) -> DataFrame:
        for column, sql_type in self.column_types.get(name, {}).items():
            rows = rows.withMetadata(column, {"sqlType": sql_type})
        return rows


class Lake:
    """Tables and job artifacts stored under a single root directory."""

    def __init__(self, root: str, warehouse: Warehouse | None = None) -> None:
        self.root = root.rstrip("/")
        self.warehouse = warehouse or Warehouse(f"{self.root}/warehouse")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the cluster's shared scratch directory."""
        return cls(new_scratch_path(spark, "lake"))

    @property
    def inbox(self) -> Table:
        """API responses written by the fetcher, partitioned by run date."""
        return Table(f"{self.root}/inbox")

    @property
    def landing(self) -> Table:
        """Raw JSON records, one per line."""
        return Table(f"{self.root}/landing", partition_by=("feed", "dt"), format="text")

    def landing_folder(self, feed: Feed) -> str:
        return f"{self.landing.path}/feed={feed.name}"

    def typed(
        self, feed: Feed, max_files: int | None = None, regroup: bool = True
    ) -> Table:
        """Return a feed's typed Parquet table."""
        return Table(
            f"{self.root}/typed/{feed.cadence}/{feed.name}",
            max_files=max_files,
            regroup=regroup,
        )

    def settled(self, feed: Feed) -> Table:
        """Return a daily feed's published table, deduplicated by service day and key."""
        return Table(f"{self.root}/settled/{feed.name}", partition_by=("service_day",))

    @property
    def marts_folder(self) -> str:
        return f"{self.root}/warehouse/marts"

    def mart(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        """Return a data mart table for analysts."""
        return Table(f"{self.marts_folder}/{name}", partition_by)

    def log(self, name: str, partition_by: Sequence[str] = ("dt",)) -> Table:
        """Return an audit table where jobs record accepted, withheld or quarantined data."""
        return Table(f"{self.root}/logs/{name}", partition_by)

    def model_folder(self, name: str) -> str:
        return f"{self.root}/models/{name}"

    def stream_folder(self, name: str) -> str:
        """Return the checkpoint and state directory of a streaming job."""
        return f"{self.root}/streams/{name}"
