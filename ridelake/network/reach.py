"""Connectivity of the current network: connected components, PageRank and shortest paths from the hub."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.feeds import ROUTE_STOPS
from ridelake.operators.courses import (
    stop_sequence_block,
    build_route_links,
    count_routes_per_stop,
    with_group_sizes,
)
from ridelake.operators.graph import find_connected_components, least_costs, pagerank
from ridelake.operators.joins import materialize_lookup, join_lookup
from ridelake.runtime import checkpoint
from ridelake.sources.tables import Tables

PAGERANK_ITERATIONS = 20
PAGERANK_DAMPING = 0.85


def stop_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stop on a current route with its connected component and that component's size."""
    route_stops = checkpoint(
        Tables(spark, data_dir).current(ROUTE_STOPS, through="stop_id")
    )
    # Linking each stop to one anchor stop per route gives the same components as the route links, in a single hop.
    anchors = route_stops.groupBy("rte_id").agg(F.min("stop_id").alias("dst"))
    roots = find_connected_components(
        join_lookup(route_stops, anchors, "rte_id").select(
            F.col("stop_id").alias("src"), "dst"
        )
    )
    stop_components = (
        route_stops.select("stop_id", F.col("stop_id").alias("root"))
        .union(roots)
        .groupBy("stop_id")
        .agg(F.min("root").alias("component_id"))
    )
    return with_group_sizes(checkpoint(stop_components), "component_id", route_stops)


def stop_pagerank(
    spark: SparkSession, data_dir: str, iterations: int = PAGERANK_ITERATIONS
) -> DataFrame:
    """Compute each stop's PageRank over the current links, weighted by the number of routes per link."""
    route_stops = checkpoint(Tables(spark, data_dir).current(ROUTE_STOPS))
    stops = count_routes_per_stop(route_stops)
    edges = (
        build_route_links(route_stops)
        .groupBy(F.col("from_stop_id").alias("src"), F.col("to_stop_id").alias("dst"))
        .agg(F.count_distinct("rte_id").alias("weight"))
    )
    scores = pagerank(
        stops.select(F.col("stop_id").alias("node")),
        edges,
        iterations,
        PAGERANK_DAMPING,
    )
    return scores.withColumnRenamed("node", "stop_id").join(stops, "stop_id")


def fewest_rides_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fewest rides from the hub (the stop with the most routes) to each stop, or null if unreachable."""
    route_stops = checkpoint(
        Tables(spark, data_dir).current(ROUTE_STOPS, through="stop_id")
    )
    visits = route_stops.withColumnRenamed("stop_id", "node")

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        boarding_points = (
            visits.join(frontier, "node")
            .groupBy("rte_id", (F.col("cost") + 1).alias("cost"))
            .agg(F.min("stop_seq").alias("boarding_seq"))
        )
        return (
            visits.join(boarding_points, "rte_id")
            .filter(F.col("stop_seq") > F.col("boarding_seq"))
            .select("node", "cost")
        )

    return _shortest_paths_from_hub(
        route_stops, F.lit(0), expand_frontier
    ).withColumnRenamed("cost", "rides")


def shortest_distance_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest distance in metres from the hub (the stop with the most routes) to each stop.

    Ties are broken by link count. Each iteration propagates costs to the end of every contiguous route segment
    that contains a frontier stop, so the iteration count scales with a path's transfers rather than its links.
    Other segments are not shuffled or sorted.
    """
    route_stops = checkpoint(Tables(spark, data_dir).current(ROUTE_STOPS))
    segment_key = ["rte_id", "block", "gaps_before"]
    has_valid_length = F.coalesce(F.col("lnkg_len") >= 0, F.lit(False))
    block_window = Window.partitionBy("rte_id", "block").orderBy("stop_seq")
    links = checkpoint(
        build_route_links(route_stops)
        .withColumn("block", stop_sequence_block())
        .withColumns(
            {
                "gaps_before": F.count_if(~has_valid_length).over(block_window),
                "metres_along": F.sum("lnkg_len").over(block_window),
                "links_along": F.row_number().over(block_window),
            }
        )
        .filter(has_valid_length)
        .withColumnRenamed("from_stop_id", "node")
    )

    def build_cost(metres: Column, link_count: Column) -> Column:
        return F.struct(
            metres.cast("bigint").alias("distance_m"), link_count.alias("link_count")
        )

    # Normalize costs to the start of the block so that different boarding stops are comparable.
    metres = F.col("metres_along")
    link_count = F.col("links_along")
    normalized_cost = build_cost(
        F.col("cost.distance_m") - metres + F.col("lnkg_len"),
        F.col("cost.link_count") - link_count + 1,
    )
    best_cost = F.min(F.when(F.col("cost").isNotNull(), normalized_cost)).over(
        Window.partitionBy(*segment_key).orderBy("stop_seq")
    )
    arrival_cost = build_cost(
        F.col("best.distance_m") + metres, F.col("best.link_count") + link_count
    )

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        active_segments = materialize_lookup(
            links.join(frontier, "node", "left_semi").select(*segment_key).distinct()
        )
        active_links = links.join(active_segments, segment_key, "left_semi")
        reachable_links = (
            active_links.join(frontier, "node", "left")
            .withColumn("best", best_cost)
            .filter("best IS NOT NULL")
        )
        return reachable_links.select("to_stop_id", arrival_cost).toDF("node", "cost")

    return _shortest_paths_from_hub(
        route_stops, build_cost(F.lit(0), F.lit(0)), expand_frontier
    ).select("stop_id", "hub_stop_id", "cost.*")


def _shortest_paths_from_hub(
    route_stops: DataFrame,
    initial_cost: Column,
    expand_frontier: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return every stop with the ``hub_stop_id`` and its minimum ``cost`` from that hub."""
    stops = checkpoint(count_routes_per_stop(route_stops))
    hub = stops.orderBy(F.desc("route_count"), "stop_id").limit(1).select("stop_id")
    costs = least_costs(
        hub.select(F.col("stop_id").alias("node"), initial_cost.alias("cost")),
        expand_frontier,
    )
    return stops.join(
        costs.withColumnRenamed("node", "stop_id"), "stop_id", "left"
    ).select("stop_id", hub.scalar().alias("hub_stop_id"), "cost")
