"""Helpers for joining narrow result tables back to their source document rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.operators.joins import with_join_hint
from ridelake.runtime import materialize, run_with_metrics


def row_key() -> Column:
    """Build a join key from ``doc_id`` and the text hash. Using a struct makes the join null-safe for ``doc_id``."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")


def wrap_in_struct(docs: DataFrame, *columns: Column) -> DataFrame:
    """Nest each row in a ``doc`` struct alongside ``columns`` to avoid column name collisions."""
    return docs.select(F.struct("*").alias("doc"), *columns)


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table for a broadcast join if its row count allows, or a shuffle join otherwise."""
    lookup_df, metrics = run_with_metrics(materialize, df, rows=F.count("*"))
    return with_join_hint(lookup_df, metrics["rows"])


def get_binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one ``label`` of 0 or 1 per ``doc_id``, ignoring other values and taking the maximum on conflict."""
    valid_df = labels.filter(F.col("doc_id").isNotNull() & F.col(column).isin(0, 1))
    return valid_df.groupBy("doc_id").agg(F.max(column).cast("int").alias("label"))
