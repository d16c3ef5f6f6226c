"""Feed definitions: the source fields, schema and record key of each feed."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql.types import (
    DateType,
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

HOURS = range(24)

# Number of days between a service day and the daily run that delivers it.
FEED_LAG_DAYS = 5

# Retired area codes that the boardings feed still sends, mapped to their replacements.
RETIRED_AREA_CODES = {
    11060810: 11060920,
    11160640: 11160751,
    11160720: 11160761,
}

FieldKind = Literal["text", "trimmed", "int", "float"]
_SPARK_TYPES = {
    "text": StringType(),
    "trimmed": StringType(),
    "int": IntegerType(),
    "float": FloatType(),
}


def hourly_column_names(total_column: str) -> tuple[str, ...]:
    """Return the names of the 24 columns that break a daily total down by hour."""
    return tuple(f"{total_column}_{hour:02d}" for hour in HOURS)


HOURLY_CALL_COLUMNS = hourly_column_names("bus_opr")
HOURLY_BOARDING_COLUMNS = hourly_column_names("bus_psng")


@dataclass(frozen=True)
class Field:
    """Mapping from a raw source column to a typed column."""

    name: str
    kind: FieldKind = "text"
    renames: str | None = None
    recode: Mapping[int, int] | None = None

    @property
    def source(self) -> str:
        return self.renames or self.name


@dataclass(frozen=True, eq=False)
class Feed:
    """Definition of a source table.

    Attributes:
        fields: Typed columns, in storage order.
        required: Typed columns that must be non-null to pass validation.
        key: Record key within a service day (daily feeds) or a snapshot (other feeds).
        precedence: Columns compared in order to deduplicate keys within a batch; the highest values are kept.
        entity, measure: The ID column counted and the column summed in load summaries.
        ignored: Raw columns that are expected but dropped from the typed table.
        lists_several_days: Whether the API returns extra days, so the landing step must filter to the requested one.
    """

    name: str
    cadence: Literal["daily", "monthly", "release"]
    fields: tuple[Field, ...]
    required: tuple[str, ...]
    key: tuple[str, ...]
    precedence: tuple[str, ...]
    entity: str
    measure: str | None = None
    api_id: str | None = None
    ignored: tuple[str, ...] = ()
    lists_several_days: bool = False

    @property
    def keeps_unknown_fields(self) -> bool:
        """True for master data feeds, which keep new fields in the typed table for the schema check to report."""
        return self.cadence == "monthly"

    @property
    def raw_columns(self) -> list[str]:
        return [field.source for field in self.fields] + list(self.ignored)

    @property
    def json_fields(self) -> list[str]:
        """Raw column names in upper case, as returned by the API."""
        return [column.upper() for column in self.raw_columns]

    @property
    def typed_schema(self) -> StructType:
        """Schema of a single run date partition."""
        return StructType(
            [StructField(field.name, _SPARK_TYPES[field.kind]) for field in self.fields]
        )

    @property
    def table_schema(self) -> StructType:
        """Typed schema with the ``dt`` partition column appended."""
        return self.typed_schema.add("dt", DateType())

    def source_of(self, name: str) -> str:
        """Return the raw column name for a typed column."""
        return {field.name: field.source for field in self.fields}[name]


PASSENGERS = Feed(
    name="bus_stop_passenger",
    cadence="daily",
    api_id="CardBusStatisticsServiceNew",
    fields=(
        Field("base_ymd", renames="use_ymd"),
        Field("rte_id", "int"),
        Field("rte_nm_detail", renames="rte_nm"),
        Field("stop_id", "int", renames="stops_id"),
        Field("stop_no", "int", renames="stops_ars_no"),
        Field("stops_nm_detail", renames="sbwy_stns_nm"),
        Field("gton_tnope", "float"),
        Field("gtoff_tnope", "float"),
        Field("rte_nm", renames="rte_no"),
    ),
    ignored=("reg_ymd",),
    required=("base_ymd", "rte_id", "stop_id"),
    key=("rte_id", "stop_id"),
    precedence=("gton_tnope", "gtoff_tnope"),
    entity="stop_id",
    measure="gton_tnope",
)

TRIPS = Feed(
    name="bus_stop_trip_count",
    cadence="daily",
    api_id="tpssStationRouteTurn",
    fields=(
        Field("base_ymd", renames="crtr_dd"),
        Field("rte_id", "int"),
        Field("stop_id", "int", renames="stops_id"),
        Field("bus_opr", "float"),
        *(Field(hour, "float") for hour in HOURLY_CALL_COLUMNS),
        Field("stop_seq", "float", renames="stops_seq"),
    ),
    required=("base_ymd", "rte_id", "stop_id"),
    key=("rte_id", "stop_id"),
    precedence=("bus_opr", *HOURLY_CALL_COLUMNS),
    entity="stop_id",
    measure="bus_opr",
    lists_several_days=True,
)

AREA_BOARDINGS = Feed(
    name="bus_dong_passenger",
    cadence="daily",
    api_id="tpssEmdBus",
    fields=(
        Field("base_ymd", renames="crtr_dd"),
        Field("bus_psng", "float"),
        *(Field(hour, "float") for hour in HOURLY_BOARDING_COLUMNS),
        Field("dong_id", "int", recode=RETIRED_AREA_CODES),
    ),
    required=("base_ymd", "dong_id"),
    key=("dong_id",),
    precedence=("bus_psng", *HOURLY_BOARDING_COLUMNS),
    entity="dong_id",
    measure="bus_psng",
)

ROUTE_STOPS = Feed(
    name="bus_route_stop",
    cadence="monthly",
    api_id="masterRouteNode",
    fields=(
        Field("lnkg_len", "int"),
        Field("rte_id", "int"),
        Field("stop_id", "int", renames="crtr_id"),
        Field("stop_seq", "int", renames="crtr_seq"),
    ),
    required=("rte_id", "stop_id"),
    key=("rte_id", "stop_seq"),
    precedence=("stop_id", "lnkg_len"),
    entity="stop_id",
    measure="lnkg_len",
)

STOPS = Feed(
    name="bus_stop",
    cadence="monthly",
    api_id="tbisMasterStation",
    fields=(
        Field("lat", "float"),
        Field("lot", "float"),
        Field("stop_id", "int", renames="crtr_id"),
        Field("stop_nm", renames="crtr_nm"),
        Field("stop_type", renames="crtr_type"),
        Field("stop_no", "int", renames="crtr_no"),
        Field("arr_info", "trimmed", renames="bus_arvl_info_guidem_instl"),
    ),
    required=("stop_id",),
    key=("stop_id",),
    precedence=("arr_info", "stop_nm", "stop_no", "stop_type", "lat", "lot"),
    entity="stop_id",
    measure="lat",
)

ROUTES = Feed(
    name="bus_route",
    cadence="monthly",
    api_id="tbisMasterRoute",
    fields=(
        Field("dist", "float"),
        Field("rte_id", "int"),
        Field("rte_nm"),
        Field("rte_type"),
    ),
    required=("rte_id",),
    key=("rte_id",),
    precedence=("dist", "rte_nm", "rte_type"),
    entity="rte_id",
    measure="dist",
)

BOUNDARIES = Feed(
    name="dong_boundary",
    cadence="release",
    fields=(
        Field("dong_nm_detail"),
        Field("dong_id10"),
        Field("sgg"),
        Field("sido"),
        Field("sido_nm"),
        Field("sgg_nm"),
        Field("dong_id", "int"),
        Field("geom_type"),
        Field("coordinates"),
    ),
    required=("dong_id",),
    key=("dong_id",),
    precedence=(
        "dong_nm_detail",
        "dong_id10",
        "sgg",
        "sido",
        "sido_nm",
        "sgg_nm",
        "geom_type",
        "coordinates",
    ),
    entity="dong_id",
)

# Newer boundary releases, whose area codes no feed uses yet.
BOUNDARY_REVISIONS = replace(BOUNDARIES, name="dong_boundary_revision")

DAILY_FEEDS = (PASSENGERS, TRIPS, AREA_BOARDINGS)
MONTHLY_FEEDS = (ROUTE_STOPS, STOPS, ROUTES)
API_FEEDS = DAILY_FEEDS + MONTHLY_FEEDS
