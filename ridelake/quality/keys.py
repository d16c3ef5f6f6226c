"""Key audits: duplicates within a delivery, join fan-out and orphaned foreign keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.feeds import (
    API_FEEDS,
    BOUNDARIES,
    DAILY_FEEDS,
    PASSENGERS,
    ROUTES,
    STOPS,
    Feed,
)
from ridelake.functions.arithmetic import null_to_zero, row_null_count
from ridelake.functions.calendar import is_in_dates
from ridelake.operators.projection import union_all
from ridelake.operators.repeats import possibly_repeated
from ridelake.runtime import map_concurrently
from ridelake.sources.tables import Tables

_MASTER_FEED_BY_KEY = {"rte_id": ROUTES, "stop_id": STOPS, "dong_id": BOUNDARIES}


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys, duplicate keys and duplicates with conflicting values per table and run date.

    Keys are compared after type conversion, so differently formatted ids and remapped area codes count as duplicates.
    Full rows are shuffled and compared only for candidate duplicate keys.
    """
    tables = Tables(spark, data_dir)
    has_key, row_count = F.col("keyed"), F.col("rows")

    def compute_key_metrics(feed: Feed) -> DataFrame:
        key_cols = list(dict.fromkeys([*feed.required, *feed.key]))
        has_key_expr = (row_null_count(key_cols) == 0).alias("keyed")
        typed_df = tables.typed(feed)
        base_counts = (
            typed_df.select("dt", has_key_expr)
            .groupBy("dt")
            .agg(
                F.count_if(~has_key).alias("null_key_rows"),
                F.count_if(has_key).alias("key_count"),
            )
        )
        duplicates = (
            possibly_repeated(typed_df, ["dt", *key_cols])
            .groupBy(*feed.table_schema.names)
            .count()
            .groupBy("dt", *key_cols)
            .agg(F.sum("count").alias("rows"), F.count("*").alias("variants"))
            .select("dt", has_key_expr, "rows", "variants")
            .groupBy("dt")
            .agg(
                F.count_if(has_key & (row_count > 1)).alias("repeated_keys"),
                F.count_if(has_key & (F.col("variants") > 1)).alias("conflicting_keys"),
                F.sum(F.when(has_key, row_count - 1)).alias("surplus_rows"),
            )
            .withColumn("key_count", -F.col("surplus_rows"))
        )
        return base_counts.unionByName(duplicates, allowMissingColumns=True).withColumn(
            "table_name", F.lit(feed.name)
        )

    metric_cols = [
        "null_key_rows",
        "key_count",
        "repeated_keys",
        "conflicting_keys",
        "surplus_rows",
    ]
    return (
        union_all(map_concurrently(spark, compute_key_metrics, API_FEEDS))
        .groupBy("table_name", "dt")
        .agg(*(null_to_zero(F.sum(name)).alias(name) for name in metric_cols))
    )


def route_name_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the join cardinality between the route master and the passenger feed per snapshot and route name.

    Each side is counted rather than joined, so the audit stays cheap even for names with a high fan-out.
    """
    tables = Tables(spark, data_dir)
    snapshot_dates, feed_dates = map_concurrently(
        spark, tables.delivered, (ROUTES, PASSENGERS)
    )
    is_in_scope = (
        is_in_dates("dt", set(snapshot_dates) & set(feed_dates))
        & F.col("rte_nm").isNotNull()
    )
    key_cols = ["dt", "rte_nm", "rte_id"]
    master = (
        tables.typed(ROUTES)
        .filter(is_in_scope)
        .select(*key_cols, F.lit(True).alias("in_master"))
    )
    variants = (
        tables.typed(PASSENGERS)
        .filter(is_in_scope)
        .select(*key_cols, "rte_nm_detail")
        .distinct()
    )
    master_count = F.col("master_rows")
    variant_count = F.col("feed_variants")
    status = (
        F.when(master_count == 0, "feed_only")
        .when(variant_count == 0, "master_only")
        .when((master_count == 1) & (variant_count == 1), "one_to_one")
        .otherwise("fan_out")
    )
    return (
        master.union(variants.select(*key_cols, F.lit(False)))
        .groupBy(*key_cols)
        .agg(
            F.count_if("in_master").alias("master_rows"),
            F.count_if(~F.col("in_master")).alias("feed_variants"),
        )
        .groupBy("dt", "rte_nm")
        .agg(
            F.sum(master_count).alias("master_rows"),
            F.sum(variant_count).alias("feed_variants"),
            F.count_if(F.col("rte_id").isNotNull() & (master_count == 0)).alias(
                "foreign_ids"
            ),
        )
        .withColumns(
            {
                "dim_rows": master_count * F.greatest(variant_count, F.lit(1)),
                "status": status,
            }
        )
    )


def fact_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily feed route, stop and area ids that are missing from the master snapshot effective on their run date.

    Rows are pre-aggregated by id and run date before the join, so a hot key contributes only one row per day.
    """
    tables = Tables(spark, data_dir)
    map_concurrently(spark, tables.run_dates, _MASTER_FEED_BY_KEY.values())
    id_cols = ["id_column", "id_value"]

    def count_references(feed: Feed) -> DataFrame:
        ids = tables.published(feed).unpivot("dt", list(feed.key), *id_cols)
        return ids.groupBy(F.lit(feed.name).alias("table_name"), *id_cols, "dt").agg(
            F.count("id_value").alias("rows")
        )

    def get_master_ids(column: str, master: Feed) -> DataFrame:
        return (
            tables.published(master)
            .select(F.lit(column), column, "dt")
            .toDF(*id_cols, "snapshot")
        )

    def get_snapshot_date(column: str, master: Feed) -> Column:
        return F.when(
            F.col("id_column") == column, tables.in_force(master, F.col("dt"))
        )

    master_ids = union_all(
        get_master_ids(*pair) for pair in _MASTER_FEED_BY_KEY.items()
    ).distinct()
    return (
        union_all(map_concurrently(spark, count_references, DAILY_FEEDS))
        .filter(F.col("rows") > 0)
        .withColumn(
            "snapshot",
            F.coalesce(
                *(get_snapshot_date(*pair) for pair in _MASTER_FEED_BY_KEY.items())
            ),
        )
        .join(master_ids, [*id_cols, "snapshot"], "left_anti")
        .groupBy("table_name", *id_cols)
        .agg(
            F.sum("rows").alias("orphan_rows"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
        )
    )
