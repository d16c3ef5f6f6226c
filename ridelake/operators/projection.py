"""Projections that parse raw string columns into typed columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.feeds import Feed, Field
from ridelake.functions.casts import lenient_float, lenient_int, recode
from ridelake.functions.text import column_named, quoted

# Columns that identify a row's source delivery. Only rows ingested from multiple portals have portal_id.
DELIVERY_COLUMNS = ("portal_id", "dt")

_PARSERS = {
    "text": lambda text: text,
    "trimmed": F.trim,
    "int": lenient_int,
    "float": lenient_float,
}


def get_delivery_columns(df: DataFrame) -> list[str]:
    existing_cols = df.columns
    return [column for column in DELIVERY_COLUMNS if column in existing_cols]


def parse_field(field: Field) -> Column:
    """Parse a field's raw column into its typed value."""
    value = _PARSERS[field.kind](F.col(field.source))
    return recode(value, field.recode) if field.recode else value


@cache
def _build_typed_columns(feed: Feed) -> tuple[Column, ...]:
    """Build a feed's typed column expressions. Cached because a wide feed takes about a thousand JVM calls."""
    return tuple(parse_field(field).alias(field.name) for field in feed.fields)


def to_typed(raw_df: DataFrame, feed: Feed, *passthrough_cols: str) -> DataFrame:
    """Convert raw rows to typed rows in a single projection that works for both batch and streaming.

    Unparseable numbers become null. Columns that the feed doesn't declare are dropped, unless they are listed in
    ``passthrough_cols`` or the feed keeps unknown fields, as master feeds do.
    """
    columns = list(_build_typed_columns(feed))
    if feed.keeps_unknown_fields:
        unknown_cols = [
            name
            for name in raw_df.columns
            if name not in (*feed.raw_columns, *DELIVERY_COLUMNS, *passthrough_cols)
        ]
        aliases = resolve_name_collisions(unknown_cols, taken=feed.typed_schema.names)
        columns += [column_named(name).alias(aliases[name]) for name in unknown_cols]
    return raw_df.select(*columns, *get_delivery_columns(raw_df), *passthrough_cols)


def with_pushdown_barrier(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Block predicate pushdown on ``columns``, moving them to the front of the schema.

    A filter pushed below the typed projection, including one that Spark infers from a join, parses every value
    twice. Passing the values through a single-row generator prevents that.
    """
    other_cols = (quoted(name) for name in df.columns if name not in columns)
    return df.selectExpr(
        f"inline(array(struct({', '.join(map(quoted, columns))})))", *other_cols
    )


def resolve_name_collisions(
    names: Iterable[str], taken: Iterable[str]
) -> dict[str, str]:
    """Map each name to a unique lower-case column name, prefixing ``extra_`` on collision."""
    used_names = {"", *taken}
    aliases = {}
    for original in names:
        name = original.lower()
        while name in used_names:
            name = f"extra_{name}"
        used_names.add(name)
        aliases[original] = name
    return aliases


def updated_at_column(load_date: date | None) -> Column:
    """Return the warehouse ``updated_at`` column: the load date, defaulting to the current date."""
    return (F.lit(load_date) if load_date else F.current_date()).alias("updated_at")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
