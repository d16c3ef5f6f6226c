"""Route overlap and bus volume on the road sections between consecutive stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.feeds import ROUTE_STOPS, TRIPS
from ridelake.operators.courses import SECTION_KEY, build_route_links
from ridelake.operators.joins import join_lookup, tiled_join
from ridelake.runtime import checkpoint
from ridelake.sources.tables import Tables


def route_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of current routes that share a section, with the Jaccard similarity of their sections.

    The self-join is on the section key, so it only produces pairs that overlap. The tiled join spreads
    sections with many routes across multiple tasks.
    """
    route_sections = checkpoint(
        build_route_links(Tables(spark, data_dir).current(ROUTE_STOPS))
        .select("rte_id", *SECTION_KEY)
        .distinct()
    )
    section_counts = route_sections.groupBy("rte_id").count()
    left, right = (
        route_sections.withColumnRenamed("rte_id", name)
        for name in ("rte_id_a", "rte_id_b")
    )
    shared_count = F.col("shared_sections")
    jaccard = shared_count / (F.col("sections_a") + F.col("sections_b") - shared_count)
    pairs = (
        tiled_join(left, right, SECTION_KEY)
        .filter(F.col("rte_id_a") < F.col("rte_id_b"))
        .groupBy("rte_id_a", "rte_id_b")
        .agg(F.count("*").alias("shared_sections"))
    )
    pairs = join_lookup(
        pairs, section_counts.toDF("rte_id_a", "sections_a"), "rte_id_a"
    )
    pairs = join_lookup(
        pairs, section_counts.toDF("rte_id_b", "sections_b"), "rte_id_b"
    )
    return pairs.select(
        "rte_id_a",
        "rte_id_b",
        "sections_a",
        "sections_b",
        shared_count,
        jaccard.alias("jaccard"),
    )


def corridor_bus_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current section's route count, length and average daily bus volume since the current snapshot."""
    tables = Tables(spark, data_dir)
    avg_daily_buses = (
        tables.settled_since(TRIPS, ROUTE_STOPS, through="bus_opr")
        .groupBy("rte_id", F.col("stop_id").alias("from_stop_id"))
        .agg(F.avg("bus_opr").alias("buses"))
    )
    return (
        build_route_links(tables.current(ROUTE_STOPS))
        .groupBy("rte_id", *SECTION_KEY)
        .agg(F.min(F.when(F.col("lnkg_len") >= 0, F.col("lnkg_len"))).alias("length_m"))
        .join(avg_daily_buses, ["rte_id", "from_stop_id"], "left")
        .groupBy(*SECTION_KEY)
        .agg(
            F.count("*").alias("route_count"),
            F.sum("buses").alias("buses_per_day"),
            F.min("length_m").alias("length_m"),
        )
        .withColumn("bus_km_per_day", F.col("buses_per_day") * F.col("length_m") / 1000)
    )
