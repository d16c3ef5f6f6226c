"""Write to the landing zone as UTF-8 JSON Lines, which can be read in parallel."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.feeds import Feed
from ridelake.lake import Lake
from ridelake.runtime import (
    run_with_metrics,
    repartition_small_scan,
    with_concurrent_writers,
)
from ridelake.sinks.table import Table

# Gzip is not splittable, so cap the records per file to let large deliveries be read in parallel.
_RESTORE_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "compression": "gzip",
    "maxRecordsPerFile": "100000",
}


def land_records(
    records: DataFrame, lake: Lake, fetched_dates: Mapping[Feed, Collection[date]]
) -> None:
    """Overwrite each feed's fetched run dates with ``record`` and ``portal_id`` lines, clearing dates with no records.

    The portal id is a field rather than a partition column, because most portals send too little to fill a file.
    Records for a single run date are written without a shuffle.
    """
    portal_id = F.col("portal_id").cast("string")
    line = F.concat(
        F.lit('{"portal_id":'), portal_id, F.lit(',"record":'), "record", F.lit("}")
    )
    lines = records.select(line.alias("value"), "feed", "dt")
    table = replace(lake.landing, regroup=len(set().union(*fetched_dates.values())) > 1)
    _, metrics = run_with_metrics(
        table.replace_partitions, lines, folders=F.collect_set(F.struct("feed", "dt"))
    )
    written_partitions = set(map(tuple, metrics["folders"]))
    for feed, days in fetched_dates.items():
        missing_dates = [
            day for day in days if (feed.name, day) not in written_partitions
        ]
        Table(lake.landing_folder(feed)).empty(records.sparkSession, missing_dates)


def land_raw_rows(raw_df: DataFrame, feed: Feed, lake: Lake) -> None:
    """Restore archived raw rows to the landing zone, overwriting the run dates present in the input.

    The files are gzipped because JSON repeats field names on every line and is much larger than the archive.
    Rows are written without a shuffle unless the archive has too few input splits to use the available cores.
    """
    records = raw_df.toDF(
        *(name if name == "dt" else name.upper() for name in raw_df.columns)
    )
    table = Table(
        lake.landing_folder(feed),
        regroup=False,
        format="json",
        options=_RESTORE_WRITE_OPTIONS,
    )
    table.replace_partitions(
        with_concurrent_writers(repartition_small_scan(records, "dt"))
    )
