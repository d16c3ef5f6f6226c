"""In-place table rewrites that go through a staging directory, so an interrupted job loses no rows."""

from __future__ import annotations

from collections.abc import Callable, Collection, Container
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ridelake import files
from ridelake.functions.calendar import is_in_dates
from ridelake.sinks.table import Table


def rewrite(
    spark: SparkSession,
    table: Table,
    schema: StructType,
    transform: Callable[[DataFrame], DataFrame],
    dates: Container[date] | None = None,
) -> None:
    """Apply ``transform`` to the table, or only to the partitions for ``dates``, and write the result back.

    Spark replaces partitions one at a time, so the full result is first staged next to the table. If a
    previous rewrite was interrupted while publishing, its staged rows are published before the table is read.
    Concurrent writers to the same table are not supported.
    """
    _publish_staged(spark, table, schema)
    transform(table.read(spark, schema, dates)).write.mode("overwrite").parquet(
        _staging_path(table)
    )
    files.write_text(spark, f"{_staging_path(table)}/_STAGED")
    _publish_staged(spark, table, schema)


def refresh_days(
    table: Table, df: DataFrame, days: Collection[date] | None
) -> DataFrame:
    """Replace the given service days with ``df``, or all days if ``days`` is None, and return the updated table."""
    spark = df.sparkSession
    if days is None:
        _publish_staged(spark, table, df.schema)
        return table.overwrite(df)
    is_other_day = ~is_in_dates("service_day", days)
    if "service_day" in table.partition_by:
        table.replace_dates(df, days)
    else:
        rewrite(
            spark,
            table,
            df.schema,
            lambda existing_df: existing_df.filter(is_other_day).unionByName(df),
        )
    return table.read(spark, df.schema)


def _staging_path(table: Table) -> str:
    return f"{table.path}.staged"


def _publish_staged(spark: SparkSession, table: Table, schema: StructType) -> None:
    staging_path = _staging_path(table)
    if files.exists(spark, f"{staging_path}/_STAGED"):
        table.replace_partitions(spark.read.schema(schema).parquet(staging_path))
        files.rename(spark, f"{staging_path}/_STAGED", f"{staging_path}/_PUBLISHED")
