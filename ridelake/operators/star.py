"""Build the star schema's dimension, bridge and fact tables from typed rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.feeds import AREA_BOARDINGS, PASSENGERS, TRIPS, Feed
from ridelake.functions.calendar import is_weekend, parse_day
from ridelake.functions.text import route_end, route_start
from ridelake.operators.joins import tiled_join
from ridelake.operators.projection import (
    DELIVERY_COLUMNS,
    get_delivery_columns,
    updated_at_column,
)
from ridelake.runtime import checkpoint, map_concurrently

BRIDGE_ORDER = ("rte_id", "stop_id", "stop_seq")

# Keep tiles small because every match in the route name join produces a wide row.
_NAME_JOIN_TILE_ROWS = 250

# Route and stop attributes, which belong in the dimensions rather than the fact tables.
DESCRIPTIVE_COLUMNS = {
    PASSENGERS: ("rte_nm", "rte_nm_detail", "stop_no", "stops_nm_detail"),
    TRIPS: ("stop_seq",),
    AREA_BOARDINGS: (),
}


def with_updated_at(typed_df: DataFrame, load_date: date | None = None) -> DataFrame:
    """Add an ``updated_at`` column before the delivery columns."""
    delivery_columns = get_delivery_columns(typed_df)
    data_columns = typed_df.colRegex(f"`(?s)(?!({'|'.join(delivery_columns)})$).+`")
    return typed_df.select(
        data_columns, updated_at_column(load_date), *delivery_columns
    )


def build_fact_rows(
    typed_df: DataFrame, feed: Feed, load_date: date | None = None
) -> DataFrame:
    """Build one fact row (day, ids and counts) per typed row of a daily feed."""
    return with_updated_at(typed_df.drop(*DESCRIPTIVE_COLUMNS[feed]), load_date)


def build_route_dimension(
    routes: DataFrame, passengers: DataFrame, load_date: date | None = None
) -> DataFrame:
    """Join each master route to all of its ids and long names in the same delivery's passenger feed.

    The two feeds use different route ids, so the short name is the join key. An unmatched route keeps one row,
    with nulls for the passenger columns. Passenger rows are reduced to distinct names before the shuffle, and
    the terminals are extracted from those. A tiled join handles names that are skewed on both sides.
    """
    delivery_columns = get_delivery_columns(routes)
    long_name = F.col("rte_nm_detail")
    variants = (
        passengers.select(
            *delivery_columns, "rte_nm", F.col("rte_id").alias("rte_id_2"), long_name
        )
        .distinct()
        .withColumns(
            {"rte_start": route_start(long_name), "rte_end": route_end(long_name)}
        )
    )
    master = routes.select(
        *delivery_columns,
        "rte_nm",
        F.col("rte_id").alias("rte_id_1"),
        "rte_type",
        "dist",
    )
    # A unique row id lets duplicate master rows be assigned to different tiles.
    join_inputs = [
        master.withColumn("listing", F.monotonically_increasing_id()),
        variants,
    ]
    master, variants = map_concurrently(routes.sparkSession, checkpoint, join_inputs)
    return tiled_join(
        master, variants, [*delivery_columns, "rte_nm"], _NAME_JOIN_TILE_ROWS, "left"
    ).select(
        "rte_nm",
        "rte_id_1",
        "rte_id_2",
        "rte_type",
        "dist",
        updated_at_column(load_date),
        "rte_start",
        "rte_end",
        *delivery_columns,
    )


def build_date_dimension(
    typed_df: DataFrame, load_date: date | None = None
) -> DataFrame:
    """Derive calendar columns for each distinct ``base_ymd``, per delivery if delivery columns are present."""
    delivery_columns = get_delivery_columns(typed_df)
    date_str = F.col("base_ymd")
    day = parse_day(date_str)
    return (
        typed_df.select(date_str, *delivery_columns)
        .distinct()
        .select(
            date_str,
            date_str.substr(1, 4).alias("year"),
            date_str.substr(5, 2).alias("month"),
            date_str.substr(7, 2).alias("day"),
            F.dayofweek(day).alias("day_of_week"),
            is_weekend(day).alias("is_weekend"),
            updated_at_column(load_date),
            *delivery_columns,
        )
    )


def deduplicate_dates(dates: DataFrame) -> DataFrame:
    """Deduplicate the date dimension across deliveries, keeping the latest ``updated_at`` per ``base_ymd``."""
    calendar_columns = dates.drop("updated_at", *DELIVERY_COLUMNS).columns
    return dates.groupBy(*calendar_columns).agg(F.max("updated_at").alias("updated_at"))
