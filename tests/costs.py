"""Helpers to inspect a job's shuffles, sorts and disk usage."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ridelake.feeds import API_FEEDS, BOUNDARIES
from tests.compare import list_data_files
from tests.samples import raw_table


def write_split_archive(
    spark: SparkSession, archive_dir: Path, **tables: list[dict]
) -> str:
    """Write an archive with one file per core for each given daily table, to mimic large tables."""
    for feed in (*API_FEEDS, BOUNDARIES):
        num_files = (
            spark.sparkContext.defaultParallelism
            if feed.cadence == "daily" and feed.name in tables
            else 1
        )
        (table_dir := archive_dir / f"{feed.name}.parquet").mkdir()
        for i in range(num_files):
            pq.write_table(
                raw_table(feed, tables.get(feed.name, [])[i::num_files]),
                table_dir / f"part-{i}.parquet",
            )
    return str(archive_dir)


def stored_bytes(directory: str) -> int:
    return sum(path.stat().st_size for path in list_data_files(directory))


def plan_text(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def get_dedup_task_counts(df: DataFrame) -> list[int]:
    """Return the input partition count of each sort that deduplicates hourly rows, or 0 if it sorts a whole split."""
    sort_inputs = re.findall(
        r"partial_max\(struct\([^\n]*_00[^\n]*\n[^\n]*Sort [^\n]*\n([^\n]*)",
        plan_text(df),
    )
    return [
        (
            int(match[1])
            if (match := re.search(r"(\d+)\), REPARTITION_BY_NUM", line))
            else 0
        )
        for line in sort_inputs
    ]
