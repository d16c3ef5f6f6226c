"""Operators on route stop sequences: a route's deduplicated master rows, ordered by ``stop_seq``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.operators.joins import join_lookup
from ridelake.operators.ordered import with_previous

SECTION_KEY = ["from_stop_id", "to_stop_id"]

_STOPS_PER_BLOCK = 4096


def stop_sequence_block() -> Column:
    """Return a block index that splits a stop sequence into consecutive blocks small enough for one task."""
    return F.floor(F.col("stop_seq") / _STOPS_PER_BLOCK)


def build_route_links(route_stops: DataFrame) -> DataFrame:
    """Return each route's links between consecutive distinct stops, with the destination row's sequence and length."""
    stop_pairs = with_previous(
        route_stops, ["rte_id"], ["stop_seq"], stop_sequence_block(), ["stop_id"]
    )
    return stop_pairs.filter(F.col("previous.stop_id") != F.col("stop_id")).select(
        "rte_id",
        "stop_seq",
        F.col("previous.stop_id").alias("from_stop_id"),
        F.col("stop_id").alias("to_stop_id"),
        "lnkg_len",
    )


def count_routes_per_stop(route_stops: DataFrame) -> DataFrame:
    """Count the distinct routes that serve each stop, as ``route_count``."""
    return route_stops.groupBy("stop_id").agg(
        F.count_distinct("rte_id").alias("route_count")
    )


def compute_group_sizes(
    stop_groups: DataFrame, group_col: str, route_stops: DataFrame
) -> DataFrame:
    """Return each stop group's ``stop_count`` and the ``route_count`` of distinct routes serving any of its stops."""
    stops = stop_groups.select(group_col, F.lit(None).cast("int").alias("rte_id"))
    routes = (
        route_stops.join(stop_groups, "stop_id").select(group_col, "rte_id").distinct()
    )
    return (
        stops.unionByName(routes)
        .groupBy(group_col)
        .agg(
            F.count_if(F.col("rte_id").isNull()).alias("stop_count"),
            F.count("rte_id").alias("route_count"),
        )
    )


def with_group_sizes(
    stop_groups: DataFrame, group_col: str, route_stops: DataFrame
) -> DataFrame:
    """Return each stop with its group and that group's counts from :func:`compute_group_sizes`."""
    sizes = compute_group_sizes(stop_groups, group_col, route_stops)
    return join_lookup(stop_groups, sizes, group_col).select(
        "stop_id", group_col, "stop_count", "route_count"
    )
