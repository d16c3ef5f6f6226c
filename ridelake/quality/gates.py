"""Quality gates that a delivery must pass before it is published: schema, non-empty and not-null checks."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import zip_longest

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelake.errors import QualityCheckError
from ridelake.feeds import DAILY_FEEDS, MONTHLY_FEEDS, Feed
from ridelake.functions.arithmetic import null_to_zero
from ridelake.lake import Lake
from ridelake.operators.projection import DELIVERY_COLUMNS, union_all
from ridelake.plans.typed import load_typed_from_archive
from ridelake.run_dates import ALL_DATES, RunDates
from ridelake.runtime import (
    checkpoint,
    map_concurrently,
    run_with_metrics,
    create_local_df,
)

logger = logging.getLogger(__name__)

_MAX_ERROR_EXAMPLES = 10


def count_schema_differences(
    actual_schema: StructType, expected_schema: StructType
) -> int:
    """Count the positions at which two schemas differ in name or type, ignoring the delivery columns."""
    actual_fields, expected_fields = (
        [
            (field.name, field.dataType)
            for field in schema
            if field.name not in DELIVERY_COLUMNS
        ]
        for schema in (actual_schema, expected_schema)
    )
    return sum(
        actual != expected
        for actual, expected in zip_longest(actual_fields, expected_fields)
    )


def check_rows(typed_dfs: Mapping[Feed, DataFrame], deliveries: DataFrame) -> DataFrame:
    """Count ``violations`` of the ``non_empty`` and ``not_null:<column>`` checks per table and expected delivery.

    All checks for a table share a single scan of its required columns.
    """
    join_keys = deliveries.columns

    def check_feed(feed: Feed, df: DataFrame) -> DataFrame:
        null_counts = [
            F.count_if(F.col(column).isNull()).alias(column) for column in feed.required
        ]
        counts = df.groupBy(*join_keys).agg(
            F.count("*").alias("row_count"), *null_counts
        )
        violations = {"non_empty": F.col("row_count").isNull().cast("bigint")}
        violations |= {
            f"not_null:{column}": null_to_zero(column) for column in feed.required
        }
        checks = F.create_map(
            *(
                item
                for name, count in violations.items()
                for item in (F.lit(name), count)
            )
        )
        return deliveries.join(counts, join_keys, "left").select(
            F.lit(feed.name).alias("table_name"),
            *join_keys,
            F.explode(checks).alias("check_name", "violations"),
        )

    return union_all(check_feed(feed, df) for feed, df in typed_dfs.items())


def aggregate_failure_reasons(checks: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Collect each delivery's failures into sorted ``table:check`` ``reasons``; empty if every check passed."""
    reason = F.when(
        F.col("violations") > 0, F.concat_ws(":", "table_name", "check_name")
    )
    return checks.groupBy(*key_cols).agg(
        F.sort_array(F.collect_set(reason)).alias("reasons")
    )


def check_typed(
    spark: SparkSession, lake: Lake, feeds: Sequence[Feed], dates: RunDates = ALL_DATES
) -> DataFrame:
    """Run all checks on the stored partitions, for each run date present in any of the feeds.

    Failures are logged; pass the report to :func:`require_passed` to raise on them.
    """
    schemas = dict(
        zip(
            feeds,
            map_concurrently(
                spark,
                lambda feed: _read_partition_schemas(spark, lake, feed, dates),
                feeds,
            ),
        )
    )
    days = dates.expected(day for by_date in schemas.values() for day in by_date)
    schema_checks = [
        (
            feed.name,
            day,
            "schema",
            (
                count_schema_differences(by_date[day], feed.typed_schema)
                if day in by_date
                else 0
            ),
        )
        for feed, by_date in schemas.items()
        for day in days
    ]
    required_dfs = map_concurrently(
        spark,
        lambda feed: _read_required_columns(spark, lake, feed, schemas[feed]),
        feeds,
    )
    row_checks = check_rows(
        dict(zip(feeds, required_dfs)),
        create_local_df(spark, [(day,) for day in days], "dt date"),
    )
    checks = row_checks.union(
        create_local_df(spark, schema_checks, row_checks.schema.toNullable())
    )
    report, metrics = run_with_metrics(
        checkpoint,
        checks.withColumn("passed", F.col("violations") == 0),
        failed=F.count_if(~F.col("passed")),
    )
    if metrics["failed"]:
        logger.warning(
            "%d checks of the typed tables under %s failed",
            metrics["failed"],
            lake.root,
        )
    return report


def require_passed(report: DataFrame) -> None:
    """Raise :class:`QualityCheckError` if a quality gate's report is empty or contains a failed check."""
    if report.isEmpty():
        raise QualityCheckError("nothing was delivered for these run dates")
    failed = report.filter(~F.col("passed")).drop("passed")
    if examples := failed.take(_MAX_ERROR_EXAMPLES):
        lines = (
            ", ".join(f"{name}={value}" for name, value in row.asDict().items())
            for row in examples
        )
        raise QualityCheckError(
            f"{failed.count()} failed, among them:\n" + "\n".join(lines)
        )


def daily_quality_gate(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    dates: RunDates = ALL_DATES,
    enforce: bool = False,
) -> DataFrame:
    """Load archived daily feeds into typed tables and validate the partitions; ``enforce`` raises on failure."""
    return _type_and_check(
        spark, data_dir, lake or Lake.scratch(spark), DAILY_FEEDS, dates, enforce
    )


def monthly_quality_gate(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    dates: RunDates = ALL_DATES,
    enforce: bool = False,
) -> DataFrame:
    """Load archived master data into typed tables and validate the snapshots; ``enforce`` raises on failure."""
    return _type_and_check(
        spark, data_dir, lake or Lake.scratch(spark), MONTHLY_FEEDS, dates, enforce
    )


def _type_and_check(
    spark: SparkSession,
    data_dir: str,
    lake: Lake,
    feeds: Sequence[Feed],
    dates: RunDates,
    enforce: bool,
) -> DataFrame:
    load_typed_from_archive(spark, data_dir, lake, feeds, dates)
    report = check_typed(spark, lake, feeds, dates)
    if enforce:
        require_passed(report)
    return report


def _read_partition_schemas(
    spark: SparkSession, lake: Lake, feed: Feed, dates: RunDates
) -> dict[date, StructType]:
    """Return each partition's schema, or an empty schema if its files are incompatible or unreadable."""
    table = lake.typed(feed)
    days = [day for day in table.dates(spark) if day in dates]

    def read_schema(day: date) -> StructType:
        try:
            return spark.read.parquet(table.folder_of(day), mergeSchema=True).schema
        except (AnalysisException, Py4JJavaError):
            logger.warning(
                "%s has no readable schema", table.folder_of(day), exc_info=True
            )
            return StructType()

    return dict(zip(days, map_concurrently(spark, read_schema, days)))


def _read_required_columns(
    spark: SparkSession, lake: Lake, feed: Feed, schemas: Mapping[date, StructType]
) -> DataFrame:
    """Read required columns as true/null flags, using stored types so a schema mismatch doesn't mask other checks."""
    dates_by_schema = defaultdict(set)
    for day, schema in schemas.items():
        if schema.names:
            dates_by_schema[
                tuple(
                    field.simpleString()
                    for field in schema
                    if field.name in feed.required
                )
            ].add(day)

    def read_partitions(fields: tuple[str, ...], days: set[date]) -> DataFrame:
        df = lake.typed(feed).read(
            spark, f"struct<{', '.join([*fields, 'dt:date'])}>", days
        )
        flags = {
            name: F.col(name).isNotNull() if name in df.columns else F.lit(False)
            for name in feed.required
        }
        return df.select(
            "dt",
            *(
                F.when(is_present, True).alias(name)
                for name, is_present in flags.items()
            ),
        )

    return union_all(
        read_partitions(fields, days)
        for fields, days in (dates_by_schema or {(): set()}).items()
    )
