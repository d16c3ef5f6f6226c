"""Iterative graph algorithms implemented with joins and aggregations.

Every iteration is checkpointed to shared storage, so query plans stay short and losing an executor costs one step.
Convergence metrics are collected during the same write. A node's neighbours are only aggregated or joined, never
collected, so a high-degree node is split like any other skewed key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.arithmetic import null_to_zero
from ridelake.operators.joins import join_lookup, with_join_hint
from ridelake.runtime import make_loop_materializer, checkpoint, run_with_metrics


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of undirected edges (``src``, ``dst``) to its ``root``, the smallest node in its component.

    Root nodes themselves are omitted. This alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): the edge count never grows, and each iteration
    halves the length of a chain.
    """
    high = F.col("high")
    low = F.col("low")
    materialize = make_loop_materializer(edges.sparkSession)
    links = edges.select(
        F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
    )
    links, metrics = run_with_metrics(
        materialize, links.filter(high != low).distinct(), moved=F.count("*")
    )
    while metrics["moved"]:
        parents = links.groupBy(high.alias("low")).agg(F.min("low").alias("lower"))
        large_star = join_lookup(links, parents, "low").select(
            "high",
            F.coalesce("lower", "low").alias("low"),
            F.col("lower").isNotNull().alias("moved"),
        )
        min_neighbours = large_star.groupBy("high").agg(F.min("low").alias("lowest"))
        is_min_neighbour = low == F.col("lowest")
        small_star = (
            join_lookup(large_star, min_neighbours, "high")
            .groupBy(
                F.when(is_min_neighbour, high).otherwise(low).alias("high"),
                F.col("lowest").alias("low"),
            )
            .agg(F.bool_or(F.col("moved") | ~is_min_neighbour).alias("moved"))
        )
        links, metrics = run_with_metrics(
            materialize, small_star, moved=F.count_if("moved")
        )
    return links.select(high.alias("node"), low.alias("root"))


def least_costs(
    sources: DataFrame, expand_frontier: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the minimum ``cost`` of every ``node`` reachable from the sources.

    ``expand_frontier`` takes the nodes whose cost has just improved and returns candidate costs for the nodes they
    reach. It may advance several hops at once, such as a whole route. The search runs until no cost improves.
    """
    costs, metrics = run_with_metrics(
        checkpoint, sources.withColumn("improved", F.lit(True)), improved=F.count("*")
    )
    while metrics["improved"]:
        frontier = with_join_hint(
            costs.filter("improved").drop("improved"), metrics["improved"]
        )
        current_costs = costs.withColumn("improved", F.lit(False))
        candidate_costs = expand_frontier(frontier).withColumn("improved", F.lit(True))
        best_costs = (
            current_costs.unionByName(candidate_costs)
            .groupBy("node")
            .agg(F.min(F.struct("cost", "improved")).alias("best"))
        )
        costs, metrics = run_with_metrics(
            checkpoint,
            best_costs.select("node", "best.*"),
            improved=F.count_if("improved"),
        )
    return costs.drop("improved")


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` over edges (``src``, ``dst``, ``weight``).

    In each iteration, a node distributes its score in proportion to its outgoing edge weights. Dangling nodes
    distribute theirs evenly across all nodes.
    """
    edges = checkpoint(edges)
    out_weights = edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("outgoing")
    )
    nodes, graph_metrics = run_with_metrics(
        checkpoint, nodes.join(out_weights, "node", "left"), size=F.count("*")
    )
    node_count = graph_metrics["size"] or 1
    # Zero-weight self-loops retain nodes with no incoming edges, avoiding an extra join per iteration.
    transitions = checkpoint(
        edges.join(nodes, F.col("src") == F.col("node"))
        .select(
            "node",
            "dst",
            (F.col("weight") / F.col("outgoing")).alias("share"),
            F.lit(False).alias("dead_end"),
        )
        .union(nodes.select("node", "node", F.lit(0.0), F.col("outgoing").isNull()))
    )
    scores = nodes.select(
        "node",
        F.lit(1 / node_count).alias("score"),
        F.col("outgoing").isNull().alias("dead_end"),
    )
    for _ in range(iterations):
        scores, score_metrics = run_with_metrics(
            checkpoint,
            scores,
            stuck=null_to_zero(F.sum(F.when(F.col("dead_end"), F.col("score")))),
        )
        base_score = (1 - damping + damping * score_metrics["stuck"]) / node_count
        scores = (
            transitions.join(
                with_join_hint(scores.drop("dead_end"), node_count), "node"
            )
            .groupBy(F.col("dst").alias("node"))
            .agg(
                (base_score + damping * F.sum(F.col("score") * F.col("share"))).alias(
                    "score"
                ),
                F.bool_or("dead_end").alias("dead_end"),
            )
        )
    return scores.drop("dead_end")
