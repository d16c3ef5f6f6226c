"""Extract completion detection, so that downstream jobs can be triggered by a notice instead of a schedule."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelake import files
from ridelake.functions.arithmetic import null_to_zero
from ridelake.lake import Lake
from ridelake.operators.joins import materialize_lookup
from ridelake.operators.ordered import (
    with_range_blocks,
    with_previous,
    with_running_sums,
)
from ridelake.runtime import checkpoint, run_with_metrics
from ridelake.sinks.staged import rewrite
from ridelake.sinks.table import Table
from ridelake.sources import responses as api
from ridelake.sources.responses import EXTRACT_KEY, REQUEST_KEY
from ridelake.sources.tables import Tables
from ridelake.streaming.runner import REPLAY_PARTS, AVAILABLE_NOW, Pace, await_all

PROGRESS_SCHEMA = "portal_id bigint, feed string, dt date, completed_at timestamp_ntz, total bigint, records bigint, complete boolean"
NOTICE_SCHEMA = "portal_id bigint, feed string, completed_at timestamp_ntz, dt date, batch_id bigint"


def extract_progress(lake: Lake) -> Table:
    return lake.log("extract_progress")


def completion_notices(lake: Lake) -> Table:
    return lake.log("completion_notices", partition_by=("dt", "batch_id"))


def first_completions(headers: DataFrame) -> DataFrame:
    """Return the time at which each extract first became complete, as ``completed_at``.

    Each valid response contributes a delta to the total or the record count, relative to the response it supersedes.
    Running sums of these deltas give the state after every response without iterating over them.
    """
    arrival_order = ["fetched_at", "response_id"]
    block = F.col("block")
    reported_count = (
        F.when(api.is_probe(), F.col("announced"))
        .otherwise(F.col("record_count"))
        .cast("decimal(20)")
    )
    valid_df = with_range_blocks(
        headers.dropna(subset="record_count").withColumn("stated", reported_count),
        EXTRACT_KEY,
        arrival_order,
    )
    lagged_df = checkpoint(
        with_previous(valid_df, REQUEST_KEY, arrival_order, block, ["stated"])
    )
    delta = F.col("stated") - null_to_zero("previous.stated")
    return (
        with_running_sums(
            lagged_df,
            EXTRACT_KEY,
            arrival_order,
            block,
            total=F.when(api.is_probe(), delta).otherwise(0),
            records=F.when(api.is_probe(), 0).otherwise(delta),
        )
        .filter(api.is_complete(F.col("total"), F.col("records")))
        .groupBy(*EXTRACT_KEY)
        .agg(F.min("fetched_at").alias("completed_at"))
    )


def start_completion_watch(
    spark: SparkSession, lake: Lake, pace: Pace = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Stream the lake's inbox, upsert each extract's progress and write one notice when it first completes.

    Each body is parsed once and only its header is stored. Every write either overwrites the micro-batch's own
    partitions or is derived from the headers, so a retried batch writes no duplicate notices. Only extracts with
    responses in the current batch are re-evaluated.
    """
    stream_dir = lake.stream_folder("completion")
    header_log = Table(f"{stream_dir}/headers", partition_by=("dt", "batch_id"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        batch_id_column = F.lit(batch_id).cast("bigint").alias("batch_id")
        new_headers_df = api.parse_response_headers(batch_df).select(
            "*", batch_id_column
        )
        _, metrics = run_with_metrics(
            header_log.replace_partitions, new_headers_df, dates=F.collect_set("dt")
        )
        logged_df = header_log.read(session, new_headers_df.schema, metrics["dates"])
        changed_keys_df = materialize_lookup(
            logged_df.filter(F.col("batch_id") == batch_id)
            .select(*EXTRACT_KEY)
            .distinct()
        )
        headers_df = logged_df.join(changed_keys_df, EXTRACT_KEY, "left_semi")
        extracts_df = api.summarize_extracts(api.deduplicate_requests(headers_df)).drop(
            "responses", "bad_responses"
        )
        progress_df = checkpoint(
            extracts_df.join(first_completions(headers_df), EXTRACT_KEY, "left")
        )
        existing_notices_df = completion_notices(lake).read(
            session, NOTICE_SCHEMA, metrics["dates"]
        )
        prior_notices_df = existing_notices_df.filter(F.col("batch_id") < batch_id)
        notices_df = progress_df.dropna(subset="completed_at").join(
            prior_notices_df, EXTRACT_KEY, "left_anti"
        )

        def upsert_progress(existing_df: DataFrame) -> DataFrame:
            return existing_df.join(
                changed_keys_df, EXTRACT_KEY, "left_anti"
            ).unionByName(progress_df)

        rewrite(
            session,
            extract_progress(lake),
            progress_df.schema,
            upsert_progress,
            metrics["dates"],
        )
        completion_notices(lake).replace_partitions(
            notices_df.select(*EXTRACT_KEY, "completed_at", batch_id_column)
        )

    files.make_dir(spark, lake.inbox.path)
    reader = spark.readStream.schema(api.RESPONSE_SCHEMA)
    if pace.max_files:
        reader = reader.option("maxFilesPerTrigger", pace.max_files)
    return [
        pace.start(
            reader.parquet(lake.inbox.path).writeStream.foreachBatch(process_batch),
            stream_dir,
        )
    ]


def stream_extract_completion(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    parts: int = REPLAY_PARTS,
) -> DataFrame:
    """Replay archived responses in arrival order, resuming the stream after each part, and return the progress."""
    lake = lake or Lake.scratch(spark)
    responses_df = Tables(spark, data_dir).responses()
    arrival_micros = F.timestamp_diff(
        "MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), "fetched_at"
    )
    quantiles = [part / parts for part in range(1, parts + 1)]
    cutoffs = (
        responses_df.agg(F.percentile_approx(arrival_micros, quantiles)).first()[0]
        or []
    )
    high_watermark = (
        lake.inbox.read(spark, api.RESPONSE_SCHEMA)
        .agg(F.max(arrival_micros))
        .first()[0]
    )
    start = float("-inf") if high_watermark is None else high_watermark
    for lower_bound, upper_bound in pairwise(
        [start, *sorted({cutoff for cutoff in cutoffs if cutoff > start})]
    ):
        lake.inbox.append(
            responses_df.filter(
                (arrival_micros > lower_bound) & (arrival_micros <= upper_bound)
            )
        )
        await_all(start_completion_watch(spark, lake))
    return extract_progress(lake).read(spark, PROGRESS_SCHEMA)
