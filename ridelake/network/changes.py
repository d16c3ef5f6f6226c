"""Route changes between consecutive monthly snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.feeds import ROUTE_STOPS
from ridelake.functions.calendar import adjacent_snapshot, is_in_dates
from ridelake.operators.courses import stop_sequence_block
from ridelake.operators.ordered import with_running_sums
from ridelake.sources.tables import Tables


def route_stop_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that opened, closed or changed their stops, with the stops added and removed.

    Stop sequences are compared row by row instead of as arrays: two are equal if they have the same stop at
    every position. Renumbered sequences and updated link lengths therefore don't count as changes.
    """
    tables = Tables(spark, data_dir)
    snapshot_dates = tables.run_dates(ROUTE_STOPS)
    dt = F.col("dt")
    in_previous = F.col("was")
    in_current = F.col("now")
    route_stops = tables.settled(ROUTE_STOPS, through="stop_id")
    visits = with_running_sums(
        route_stops,
        ["dt", "rte_id"],
        ["stop_seq"],
        stop_sequence_block(),
        position=F.lit(1),
    )
    # Emit each row twice: as the current side of its own snapshot's diff and as the previous side of the next.
    diff_sides = F.stack(
        F.lit(2),
        dt,
        F.lit(True),
        adjacent_snapshot(dt, snapshot_dates, 1),
        F.lit(False),
    ).alias("dt", "now")
    presence_aggs = [
        F.bool_or(in_previous).alias("was"),
        F.bool_or(in_current).alias("now"),
    ]

    def collect_stops(condition: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.col("stop_id"))))

    return (
        visits.select("rte_id", "stop_id", "position", diff_sides)
        .filter(is_in_dates("dt", snapshot_dates[1:]))
        .withColumn("was", ~in_current)
        .groupBy("dt", "rte_id", "stop_id", "position")
        .agg(*presence_aggs)
        .groupBy("dt", "rte_id", "stop_id")
        .agg(*presence_aggs, F.bool_or(in_previous != in_current).alias("differs"))
        .groupBy("dt", "rte_id")
        .agg(
            *presence_aggs,
            F.bool_or("differs").alias("differs"),
            collect_stops(~in_previous).alias("stops_added"),
            collect_stops(~in_current).alias("stops_removed"),
        )
        .filter("differs")
        .select(
            "dt",
            "rte_id",
            adjacent_snapshot(dt, snapshot_dates, -1).alias("previous_dt"),
            F.when(~in_previous, "opened")
            .when(~in_current, "closed")
            .otherwise("rerouted")
            .alias("change_kind"),
            "stops_added",
            "stops_removed",
        )
    )
