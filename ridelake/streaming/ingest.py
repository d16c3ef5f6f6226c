"""Streaming ingestion: cast landed files to typed tables and upsert them as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelake.feeds import AREA_BOARDINGS, TRIPS, Feed
from ridelake.lake import Lake
from ridelake.operators.projection import to_typed, parse_field
from ridelake.plans.merges import (
    AREA_FACT_SCHEMA,
    keyed_area_fact,
    merge_area_boardings,
)
from ridelake.sinks.table import Table
from ridelake.sources.landing import LandedFeed
from ridelake.sources.tables import Tables
from ridelake.streaming.runner import AVAILABLE_NOW, Pace, replay


def get_ingest_tables(lake: Lake, feed: Feed) -> tuple[Table, Table]:
    """Return the typed sink table for a feed's stream and the log table for its rejected raw records.

    The typed table is separate from the batch load's table because a streaming sink must be its only writer.
    """
    return Table(f"{lake.typed(feed).path}_stream"), lake.log(f"rejected/{feed.name}")


def start_typed_ingest(
    spark: SparkSession, lake: Lake, feed: Feed = TRIPS, pace: Pace = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Start streams that cast a feed's landed files to its schema, rejecting records with a null required column.

    Both outputs are Spark file sinks, whose commit log guarantees exactly-once output.
    """
    raw_df = (
        LandedFeed(spark, lake, feed)
        .stream(pace.max_files)
        .drop("portal_id", "landed_at")
    )
    null_checks = [
        parse_field(field).isNull()
        for field in feed.fields
        if field.name in feed.required
    ]
    is_rejected = F.array_contains(F.array(*null_checks), True)
    outputs = {
        "accepted": to_typed(raw_df.filter(~is_rejected), feed),
        "rejected": raw_df.filter(is_rejected),
    }
    return [
        pace.start(
            df.writeStream.format("parquet")
            .partitionBy("dt")
            .option("path", table.path),
            lake.stream_folder(f"typed_ingest/{feed.name}/{name}"),
        )
        for (name, df), table in zip(outputs.items(), get_ingest_tables(lake, feed))
    ]


def start_area_upsert(
    spark: SparkSession, lake: Lake, pace: Pace = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Start a stream that upserts into the keyed area fact table. Merges are idempotent and order-independent."""
    typed_df = to_typed(
        LandedFeed(spark, lake, AREA_BOARDINGS).stream(pace.max_files), AREA_BOARDINGS
    )
    writer = typed_df.writeStream.foreachBatch(
        lambda batch_df, _: merge_area_boardings(batch_df, lake)
    )
    return [pace.start(writer, lake.stream_folder("area_upsert"))]


def stream_typed_ingest(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Replay the trip feed through typed ingestion and count accepted rows, rejects and bus calls per run date."""
    lake = lake or Lake.scratch(spark)
    replay(
        spark,
        Tables(spark, data_dir),
        [TRIPS],
        lake,
        lambda: start_typed_ingest(spark, lake),
    )
    accepted, rejected = get_ingest_tables(lake, TRIPS)
    return (
        accepted.read(spark, "bus_opr float, dt date")
        .withColumn("accepted", F.lit(True))
        .unionByName(
            rejected.read(spark, "dt date").withColumn("accepted", F.lit(False)),
            allowMissingColumns=True,
        )
        .groupBy("dt")
        .agg(
            F.count_if("accepted").alias("accepted_rows"),
            F.count_if(~F.col("accepted")).alias("rejected_rows"),
            F.sum("bus_opr").alias("bus_calls"),
        )
    )


def stream_dong_fact_upsert(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Replay the area feed through the upsert stream and return the keyed fact table."""
    lake = lake or Lake.scratch(spark)
    replay(
        spark,
        Tables(spark, data_dir),
        [AREA_BOARDINGS],
        lake,
        lambda: start_area_upsert(spark, lake),
    )
    return keyed_area_fact(lake).read(spark, AREA_FACT_SCHEMA)
