"""Partition version tracking, used to check whether a derived table is up to date with its source."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from ridelake import files
from ridelake.sinks.table import Table

Versions = dict[date, str]


def compute_file_versions(df: DataFrame) -> Versions:
    """Return a hash of the input file names for each run date. Any Spark write to a partition changes its hash."""
    names_by_date = defaultdict(list)
    for path in sorted(df.inputFiles()):
        if match := re.search(r"/dt=([0-9-]+)/([^/]+)$", path):
            names_by_date[date.fromisoformat(match[1])].append(match[2])
    return {
        day: sha256("/".join(file_names).encode()).hexdigest()
        for day, file_names in names_by_date.items()
    }


def read_saved_versions(spark: SparkSession, derived_table: Table) -> Versions:
    saved_versions = json.loads(
        files.read_text(spark, f"{derived_table.path}.versions") or "{}"
    )
    return {date.fromisoformat(day): version for day, version in saved_versions.items()}


def save_versions(
    spark: SparkSession, derived_table: Table, versions: Versions
) -> None:
    versions_json = json.dumps({str(day): version for day, version in versions.items()})
    files.write_text(spark, f"{derived_table.path}.versions", versions_json)
