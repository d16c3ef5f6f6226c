"""Deduplicate deliveries containing duplicate and corrected records to one row per key.

The retained row is the maximum of a struct, which Spark partially aggregates before the shuffle, so even a key
with a billion duplicates shuffles one row per task. This makes each task sort its entire input, which is too
expensive for rows with hourly columns; :func:`deduplicate_wide` and :func:`deduplicate_and_join_feeds` sort those
in fixed-size partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.feeds import HOURS, Feed
from ridelake.functions.calendar import parse_day
from ridelake.operators.joins import materialize_lookup
from ridelake.operators.projection import with_pushdown_barrier, union_all
from ridelake.runtime import checkpoint

# Target number of rows with hourly columns to sort per task (about 150 MB).
TASK_ROWS = 500_000

_SAMPLE_ROWS_PER_TASK = 500
_HOT_KEY_FRACTION = 0.05


class DedupInput(NamedTuple):
    """Rows to deduplicate (key columns followed by precedence columns) and a sample of those rows."""

    rows: DataFrame
    sample: DataFrame

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> DedupInput:
        return DedupInput(func(self.rows), func(self.sample))


def build_dedup_input(rows: DataFrame) -> DedupInput:
    """Pair the rows with a sample used to size partitions and detect skew."""
    return DedupInput(rows, rows.sample(_SAMPLE_ROWS_PER_TASK / TASK_ROWS, seed=0))


def with_service_day(typed_df: DataFrame) -> DataFrame:
    """Add ``service_day`` parsed from ``base_ymd``, or null if it is not a valid date."""
    return typed_df.withColumn("service_day", parse_day(F.col("base_ymd")))


def filter_valid_keys(typed_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the rows of a daily feed that have a valid service day and no null key columns."""
    key = [*feed.key, "service_day"]
    return with_pushdown_barrier(with_service_day(typed_df), key).dropna(subset=key)


def greatest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the lexicographic maximum of the ``order`` columns for each key, with nulls ordered lowest."""
    return (
        rows.groupBy(*key)
        .agg(F.max(F.struct(*order)).alias("winner"))
        .select(*key, "winner.*")
    )


def deduplicate_daily(
    typed_df: DataFrame, feed: Feed, through: str | None = None
) -> DataFrame:
    """Keep the latest delivered row per service day and key, breaking ties by the highest counts.

    ``through`` is the last count column needed. Later columns can't affect the earlier ones, so they aren't read.
    """
    return greatest_per_key(
        filter_valid_keys(typed_df, feed),
        [*feed.key, "service_day"],
        ["dt", *_get_precedence_columns(feed, through)],
    )


def deduplicate_wide(
    typed_df: DataFrame, feed: Feed, through: str | None = None, by_ids: bool = False
) -> DataFrame:
    """Deduplicate like :func:`deduplicate_daily`, but repartition by key according to the row count before sorting.

    A sample estimates the row count and detects hot keys; only those are pre-aggregated before the shuffle.
    Sampling affects partitioning, never which row is kept. ``by_ids`` keeps all days for the same ids in one
    partition, so they can be aggregated without another shuffle.
    """
    key = [*feed.key, "service_day"]
    order = ["dt", *_get_precedence_columns(feed, through)]
    partition_columns = list(feed.key) if by_ids else key
    sample_counts = (
        filter_valid_keys(build_dedup_input(typed_df).sample, feed)
        .groupBy(*partition_columns)
        .count()
    )
    is_hot = F.col("count") > _HOT_KEY_FRACTION * _SAMPLE_ROWS_PER_TASK
    sample_size, has_hot_keys = sample_counts.agg(
        F.sum("count"), F.bool_or(is_hot)
    ).first()
    rows = filter_valid_keys(typed_df, feed).select(*key, *order)
    if has_hot_keys:
        hot_keys = materialize_lookup(
            sample_counts.filter(is_hot).select(*partition_columns)
        )
        preaggregated = greatest_per_key(
            rows.join(hot_keys, partition_columns, "left_semi"), key, order
        )
        rows = rows.join(hot_keys, partition_columns, "left_anti").unionByName(
            preaggregated
        )
    return greatest_per_key(
        _repartition_by_sample_size(rows, partition_columns, sample_size), key, order
    )


def prepare_daily_dedup(
    typed_df: DataFrame, feed: Feed, through: str | None = None
) -> DedupInput:
    """Return the candidate rows of :func:`deduplicate_daily`, projected to its output columns."""
    columns = [*feed.key, "service_day", "dt", *_get_precedence_columns(feed, through)]
    return build_dedup_input(typed_df).transform(
        lambda rows: filter_valid_keys(rows, feed).select(*columns)
    )


def deduplicate_and_join_feeds(
    key: Sequence[str], group_columns: Sequence[str], **feeds: DedupInput
) -> DataFrame:
    """Deduplicate the feeds and full outer join them on ``key``.

    Each feed's retained row is a struct named after the feed, with all fields null if the feed lacks the key.

    The feeds are combined in one shuffle into fixed-size partitions. Keys with the same ``group_columns`` are
    co-located, so per-group sums reduce to one row before the next shuffle. Hot groups are partitioned by key
    instead, and hot keys are pre-aggregated. Sampling affects partitioning, never which row is kept.
    """

    def to_union_schema(name: str) -> DataFrame:
        rows = feeds[name].rows
        order = F.struct(*(column for column in rows.columns if column not in key))
        return rows.select(
            *key,
            *(
                (order if other == name else F.lit(None)).alias(other)
                for other in feeds
            ),
        )

    key_hash = F.hash(*key)
    group_hash = F.hash(*group_columns)
    hash_columns = [key_hash.alias("_key"), group_hash.alias("_group")]
    sample = checkpoint(
        union_all(
            feeds[name].sample.select(*hash_columns, F.lit(name).alias("_feed"))
            for name in feeds
        )
    )
    sample_counts = sample.groupingSets(
        [["_key"], ["_group"], ["_feed"]], "_key", "_group", "_feed"
    ).count()
    is_hot = F.col("count") > _HOT_KEY_FRACTION * _SAMPLE_ROWS_PER_TASK
    sample_size, hot_key_count, hot_group_count = sample_counts.agg(
        F.max("count"),
        *(
            F.count(F.when(is_hot, F.col(hash_column)))
            for hash_column in ("_key", "_group")
        ),
    ).first()

    def get_hot_hashes(hash_column: str) -> DataFrame:
        return materialize_lookup(
            sample_counts.filter(is_hot).select(hash_column).dropna()
        )

    rows, partition_key = union_all(map(to_union_schema, feeds)), group_hash
    max_per_feed = [F.max(F.struct(f"{name}.*")).alias(name) for name in feeds]
    if hot_key_count:
        hot_keys = get_hot_hashes("_key")
        matches_hot_key = key_hash == F.col("_key")
        preaggregated = (
            rows.join(hot_keys, matches_hot_key, "left_semi")
            .groupBy(*key)
            .agg(*max_per_feed)
        )
        rows = rows.join(hot_keys, matches_hot_key, "left_anti").unionByName(
            preaggregated
        )
    if hot_group_count:
        rows = rows.join(
            get_hot_hashes("_group"), group_hash == F.col("_group"), "left"
        )
        partition_key = F.when(F.col("_group").isNull(), group_hash).otherwise(key_hash)
    rows = _repartition_by_sample_size(
        rows.select(partition_key.alias("_share"), *key, *feeds),
        ["_share"],
        sample_size,
    )
    return rows.groupBy("_share", *key).agg(*max_per_feed).drop("_share")


def deduplicate_snapshots(
    typed_df: DataFrame, feed: Feed, through: str | None = None
) -> DataFrame:
    """Keep the row with the highest precedence columns, up to ``through``, for each snapshot and key."""
    required_columns = list(dict.fromkeys([*feed.key, *feed.required]))
    return greatest_per_key(
        with_pushdown_barrier(typed_df, required_columns).dropna(
            subset=required_columns
        ),
        [*feed.key, "dt"],
        _get_precedence_columns(feed, through),
    )


def is_wide(feed: Feed, through: str | None = None) -> bool:
    """Return whether the feed's deduplicated rows, read up to ``through``, have a column for every hour."""
    return len(_get_precedence_columns(feed, through)) >= len(HOURS)


def _repartition_by_sample_size(
    rows: DataFrame, partition_columns: Sequence[str], sample_size: int | None
) -> DataFrame:
    num_partitions = ceil((sample_size or 0) / _SAMPLE_ROWS_PER_TASK)
    if num_partitions <= 1:
        return rows.repartition(*partition_columns)
    # Without an explicit partition count, AQE would coalesce partitions based on their compressed size.
    return rows.repartition(
        max(
            num_partitions,
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        ),
        *partition_columns,
    )


def _get_precedence_columns(feed: Feed, through: str | None) -> Sequence[str]:
    return (
        feed.precedence[: feed.precedence.index(through) + 1]
        if through
        else feed.precedence
    )
