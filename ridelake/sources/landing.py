"""Batch and streaming readers for raw records in the landing zone.

A feed's data for a run date is either the directory ``landing/feed=<name>/dt=<date>/`` or the single-file upload
``landing/<cadence>/dt=<date>/<name>.json``; the directory takes precedence if both exist. Each line holds a record,
a JSON array of records, or a record wrapped with its source as ``{"portal_id": 7, "record": {...}}``. An upload may
also be one multiline JSON array. An array is read by a single task, so large deliveries should use JSON Lines.
"""

from __future__ import annotations

from collections.abc import Collection, Container, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ridelake import files
from ridelake.feeds import Feed
from ridelake.functions.json_text import quote_numbers
from ridelake.lake import Lake
from ridelake.operators.projection import (
    DELIVERY_COLUMNS,
    union_all,
    resolve_name_collisions,
)
from ridelake.run_dates import ALL_DATES, collect_distinct_dates
from ridelake.runtime import create_local_df

_FAILFAST_OPTIONS = {"mode": "FAILFAST"}
_BLANK_CHARS = "\ufeff \t\r\n"
_FILE_METADATA_EXPR = "struct(unix_millis(_metadata.file_modification_time) AS time, xxhash64(_metadata.file_path) AS id) AS file"


class _Layout(NamedTuple):
    base: str
    whole_files: bool = False


@dataclass(frozen=True)
class LandedFeed:
    """Reader for one feed's landed files. All values are read as strings, without schema inference."""

    spark: SparkSession
    lake: Lake
    feed: Feed

    def dates(self, within: Container[date] = ALL_DATES) -> list[date]:
        """Return the landed run dates, including those with no records."""
        return sorted(day for paths in self._paths(within) for day in paths)

    def read(
        self, dates: Container[date] = ALL_DATES, unknown_fields: Sequence[str] = ()
    ) -> DataFrame:
        """Read the feed's raw columns, followed by any ``unknown_fields``, ``portal_id`` and ``dt``."""
        if not unknown_fields:
            return self._raw_columns(self._scan(dates, "json", self._schema))
        reserved = [*self.feed.raw_columns, *DELIVERY_COLUMNS]
        aliases = dict(
            zip(self.feed.json_fields, self.feed.raw_columns)
        ) | resolve_name_collisions(unknown_fields, reserved)
        columns = [
            F.try_element_at("record", F.lit(field)).alias(name)
            for field, name in aliases.items()
        ]
        return self._records(dates).select(*columns, *DELIVERY_COLUMNS)

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Stream new files from the feed's landing directory, with the same columns as :meth:`read`.

        An extra ``file`` column identifies the source file. Files are processed by modification time, not run date.
        """
        landing_dir = self.lake.landing_folder(self.feed)
        files.make_dir(self.spark, landing_dir)
        reader = self.spark.readStream.schema(self._schema).options(**_FAILFAST_OPTIONS)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return self._raw_columns(reader.json(landing_dir), _FILE_METADATA_EXPR)

    def oldest_date_after(self, batch_files: Collection[Row]) -> date | None:
        """Return the earliest run date that may still have unprocessed files after a stream reads ``batch_files``."""
        latest_time = max(file.time for file in batch_files)
        latest_file_ids = [file.id for file in batch_files if file.time == latest_time]
        is_unread = (F.col("file.time") >= latest_time) & ~F.col("file.id").isin(
            latest_file_ids
        )
        files_df = (
            self.spark.read.format("binaryFile")
            .load(self.lake.landing_folder(self.feed))
            .selectExpr("dt", _FILE_METADATA_EXPR)
        )
        return files_df.agg(
            F.coalesce(F.min(F.when(is_unread, F.col("dt"))), F.max("dt"))
        ).first()[0]

    def field_names(self, dates: Container[date] = ALL_DATES) -> DataFrame:
        """Return each distinct ``field_name`` per delivery, including fields whose values are all null."""
        field_name = F.explode(F.map_keys("record")).alias("field_name")
        return self._records(dates).select(*DELIVERY_COLUMNS, field_name).distinct()

    def unknown_fields(
        self, dates: Container[date] = ALL_DATES
    ) -> dict[date, tuple[str, ...]]:
        """Return the fields not declared in the feed's schema, by run date. Dates with none are omitted."""
        unknown_df = self.field_names(dates).filter(
            ~F.col("field_name").isin(self.feed.json_fields)
        )
        fields_by_date_df = unknown_df.groupBy("dt").agg(
            F.sort_array(F.collect_set("field_name"))
        )
        return {day: tuple(fields) for day, fields in fields_by_date_df.collect()}

    @property
    def _schema(self) -> str:
        fields = ", ".join(f"{name} string" for name in self.feed.json_fields)
        return f"{fields}, record struct<{fields}>, portal_id bigint, dt date"

    def _raw_columns(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        field_exprs = [
            f"coalesce(record.{name}, {name}) AS {name.lower()}"
            for name in self.feed.json_fields
        ]
        return df.selectExpr(*field_exprs, *DELIVERY_COLUMNS, *extra_exprs)

    def _records(self, dates: Container[date]) -> DataFrame:
        """Parse each record into a map, which preserves field name case and distinguishes null from missing."""
        lines_df = self._scan(dates, "text", "value string, dt date")
        line = F.ltrim("value", F.lit(_BLANK_CHARS))
        json_array = F.when(line.startswith("["), line).otherwise(
            F.concat(F.lit("["), line, F.lit("]"))
        )
        items = F.from_json(
            quote_numbers(json_array), "array<map<string, string>>", _FAILFAST_OPTIONS
        )
        portal_id, record_json = (
            F.try_element_at("item", F.lit(key)) for key in ("portal_id", "record")
        )
        record = F.coalesce(
            F.when(
                portal_id.isNotNull(), F.from_json(record_json, "map<string, string>")
            ),
            "item",
        )
        return lines_df.select("dt", F.explode(items).alias("item")).select(
            record.alias("record"),
            portal_id.try_cast("bigint").alias("portal_id"),
            "dt",
        )

    def _scan(self, dates: Container[date], file_format: str, schema: str) -> DataFrame:
        def read_paths(layout: _Layout, paths: list[str]) -> DataFrame:
            options = {
                "basePath": layout.base,
                "multiLine": layout.whole_files,
                "wholetext": layout.whole_files,
            }
            return self.spark.read.load(
                paths, file_format, schema, **options, **_FAILFAST_OPTIONS
            )

        dfs = [
            read_paths(layout, paths)
            for layout, paths in self._layouts(dates).items()
            if paths
        ]
        return union_all(dfs) if dfs else create_local_df(self.spark, [], schema)

    @property
    def _uploads(self) -> str:
        return f"{self.lake.landing.path}/{self.feed.cadence}"

    def _paths(self, dates: Container[date]) -> tuple[dict[date, str], dict[date, str]]:
        """Return the landing directories by run date, and the upload files for dates that have no directory."""
        landing_dir = self.lake.landing_folder(self.feed)
        landed, uploaded = (
            [
                day
                for day in files.list_partition_dates(self.spark, base)
                if day in dates
            ]
            for base in (landing_dir, self._uploads)
        )
        upload_paths = {
            day: f"{self._uploads}/dt={day}/{self.feed.name}.json"
            for day in uploaded
            if day not in landed
        }
        return (
            {day: f"{landing_dir}/dt={day}" for day in landed},
            {
                day: path
                for day, path in upload_paths.items()
                if files.exists(self.spark, path)
            },
        )

    def _layouts(self, dates: Container[date]) -> dict[_Layout, list[str]]:
        """Group the paths for ``dates`` by the reader options they need."""
        partition_dirs, upload_paths = self._paths(dates)
        multiline_dates = (
            self._arrays_over_lines(list(upload_paths.values())) if upload_paths else []
        )
        return {
            _Layout(self.lake.landing_folder(self.feed)): list(partition_dirs.values()),
            _Layout(self._uploads): [
                path for day, path in upload_paths.items() if day not in multiline_dates
            ],
            _Layout(self._uploads, whole_files=True): [
                upload_paths[day] for day in multiline_dates
            ],
        }

    def _arrays_over_lines(self, upload_paths: list[str]) -> list[date]:
        """Return the run dates whose upload is a multiline JSON array, opened and closed on different lines."""
        line = F.btrim("value", F.lit(_BLANK_CHARS))
        opens = line.startswith("[")
        closes = line.endswith("]")
        lines_df = self.spark.read.load(
            upload_paths, "text", "value string, dt date", basePath=self._uploads
        )
        is_multiline = (F.bool_or(opens & ~closes) & F.bool_or(closes & ~opens)).alias(
            "spread_out"
        )
        return collect_distinct_dates(
            lines_df.groupBy("dt").agg(is_multiline).filter("spread_out")
        )
