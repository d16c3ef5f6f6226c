"""Value-level audits: data lost in casts and mismatches between totals and hourly sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.feeds import API_FEEDS, AREA_BOARDINGS, TRIPS, Feed, hourly_column_names
from ridelake.functions.arithmetic import row_null_count, row_sum
from ridelake.functions.casts import has_fraction, lenient_float, lenient_int
from ridelake.operators.projection import with_pushdown_barrier, union_all
from ridelake.runtime import map_concurrently, create_local_df
from ridelake.sources.tables import Tables

# Maximum difference between a total and its hourly sum, to allow for 32-bit float rounding.
TOTAL_TOLERANCE = 0.001


def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values nulled or truncated by casting per raw numeric column, and report the most common unparseable one.

    Identical strings are pre-aggregated before the shuffle, and each distinct value is parsed once.
    """
    tables = Tables(spark, data_dir)
    group_cols = ["table_name", "column_name"]
    numeric_fields = {
        feed: [field for field in feed.fields if field.kind in ("int", "float")]
        for feed in API_FEEDS
    }

    def count_raw_values(feed: Feed) -> DataFrame:
        is_int = F.col("column_name").isin(
            [field.source for field in numeric_fields[feed] if field.kind == "int"]
        )
        return (
            tables.raw(feed)
            .unpivot(
                [],
                [field.source for field in numeric_fields[feed]],
                "column_name",
                "text",
            )
            .groupBy("column_name", "text")
            .count()
            .select(
                F.lit(feed.name).alias("table_name"),
                "column_name",
                is_int.alias("is_int"),
                "text",
                "count",
            )
        )

    def sum_counts_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    counts = union_all(map_concurrently(spark, count_raw_values, API_FEEDS))
    zero_counts = [
        (feed.name, field.source, False, None, 0)
        for feed in API_FEEDS
        for field in numeric_fields[feed]
    ]
    text, is_int = F.col("text"), F.col("is_int")
    is_parseable = F.when(is_int, lenient_int(text).isNotNull()).otherwise(
        lenient_float(text).isNotNull()
    )
    cast_failed = text.isNotNull() & ~F.col("readable")
    return (
        counts.union(create_local_df(spark, zero_counts, counts.schema.toNullable()))
        .withColumn("readable", is_parseable)
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("row_count"),
            sum_counts_if(text.isNull()).alias("raw_nulls"),
            sum_counts_if(cast_failed).alias("lost_values"),
            sum_counts_if(is_int & F.col("readable") & has_fraction(text)).alias(
                "cut_values"
            ),
            F.min(F.when(cast_failed, F.struct(-F.col("count"), text)))["text"].alias(
                "commonest_lost"
            ),
        )
    )


def hourly_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows in the two hourly feeds with a null total, null hourly values, or a total that is not their sum."""
    tables = Tables(spark, data_dir)

    def get_totals(feed: Feed) -> DataFrame:
        hourly_cols = hourly_column_names(feed.measure)
        totals = tables.typed_on_all_cores(feed).select(
            F.lit(feed.name).alias("table_name"),
            "dt",
            "base_ymd",
            (
                F.col("rte_id") if "rte_id" in feed.key else F.lit(None).cast("int")
            ).alias("rte_id"),
            F.col(feed.entity).alias("place_id"),
            F.col(feed.measure).cast("double").alias("reported_total"),
            row_sum(hourly_cols).alias("hourly_sum"),
            row_null_count(hourly_cols).alias("null_hours"),
        )
        return with_pushdown_barrier(
            totals, ["reported_total", "hourly_sum", "null_hours"]
        ).select(*totals.columns)

    problem = (
        F.when(F.col("reported_total").isNull(), "no_total")
        .when(F.col("null_hours") > 0, "null_hours")
        .when(
            F.abs(F.col("reported_total") - F.col("hourly_sum")) > TOTAL_TOLERANCE,
            "mismatch",
        )
    )
    return (
        union_all(map(get_totals, (TRIPS, AREA_BOARDINGS)))
        .withColumn("problem", problem)
        .dropna(subset="problem")
    )
