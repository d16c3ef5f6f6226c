"""Passenger load profiles and origin-destination (OD) flows per route."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.feeds import PASSENGERS, ROUTE_STOPS
from ridelake.functions.arithmetic import null_to_zero, clamp_non_negative
from ridelake.operators.courses import stop_sequence_block
from ridelake.operators.fitting import fit_od_flows
from ridelake.operators.joins import join_lookup
from ridelake.operators.ordered import with_next, with_running_sums
from ridelake.runtime import checkpoint
from ridelake.sources.tables import Tables

FITTING_ITERATIONS = 20

_ROUTE_STOP_KEY = ["rte_id", "stop_id"]


def route_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the onboard load after each stop of each current route, and the passenger-km to the next stop.

    If a route visits a stop more than once, boardings are assigned to the first visit and alightings to the last.
    """
    tables = Tables(spark, data_dir)
    route_stops = checkpoint(tables.current(ROUTE_STOPS))
    seq = F.col("stop_seq")
    window_args = (["rte_id"], ["stop_seq"], stop_sequence_block())
    visits = checkpoint(
        with_next(route_stops, *window_args, ["lnkg_len"])
        .join(
            _riders_per_stop(
                tables, route_stops, F.col("gton_tnope"), F.col("gtoff_tnope")
            ),
            _ROUTE_STOP_KEY,
            "left",
        )
        .select(
            "rte_id",
            seq,
            "stop_id",
            null_to_zero(F.when(seq == F.col("first_seq"), F.col("boardings"))).alias(
                "boardings"
            ),
            null_to_zero(F.when(seq == F.col("last_seq"), F.col("alightings"))).alias(
                "alightings"
            ),
            F.col("next.lnkg_len").alias("metres"),
        )
    )
    loads = checkpoint(
        with_running_sums(
            visits, *window_args, load_after=F.col("boardings") - F.col("alightings")
        )
        .withColumn("passenger_km", F.col("load_after") * F.col("metres") / 1000)
        .drop("metres")
    )
    peak_stops = loads.groupBy("rte_id").agg(
        F.min(F.struct(-F.col("load_after"), seq))["stop_seq"].alias("fullest_seq")
    )
    return join_lookup(loads, peak_stops, "rte_id").select(
        *loads.columns, (seq == F.col("fullest_seq")).alias("is_fullest")
    )


def route_origin_destination(
    spark: SparkSession, data_dir: str, iterations: int = FITTING_ITERATIONS
) -> DataFrame:
    """Estimate the riders between each pair of stops on a current route from boardings and alightings alone."""
    tables = Tables(spark, data_dir)
    route_stops = tables.current(ROUTE_STOPS, through="stop_id")
    stop_totals = _riders_per_stop(
        tables,
        route_stops,
        clamp_non_negative("gton_tnope"),
        clamp_non_negative("gtoff_tnope"),
    )
    return fit_od_flows(stop_totals, iterations)


def _riders_per_stop(
    tables: Tables, route_stops: DataFrame, boardings: Column, alightings: Column
) -> DataFrame:
    """Sum boardings and alightings per route and stop since the current snapshot.

    Each row also has the stop's first and last ``stop_seq``. Stops without passenger records are omitted.
    """
    seq = F.col("stop_seq")
    seq_bounds = route_stops.groupBy(*_ROUTE_STOP_KEY).agg(
        F.min(seq).alias("first_seq"), F.max(seq).alias("last_seq")
    )
    return (
        tables.settled_since(PASSENGERS, ROUTE_STOPS)
        .groupBy(*_ROUTE_STOP_KEY)
        .agg(F.sum(boardings).alias("boardings"), F.sum(alightings).alias("alightings"))
        .join(seq_bounds, _ROUTE_STOP_KEY)
    )
