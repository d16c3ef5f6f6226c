"""Table abstraction with three write modes: partition overwrite, append and full overwrite."""

from __future__ import annotations

from collections.abc import Collection, Container, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelake import files
from ridelake.functions.calendar import is_in_dates
from ridelake.functions.text import column_named
from ridelake.run_dates import collect_distinct_dates
from ridelake.runtime import map_concurrently, run_with_metrics, create_local_df


@dataclass(frozen=True)
class Table:
    """A table's storage location and file layout.

    Attributes:
        partition_by: partition columns. Filtering by date requires the first one to be a date.
        sort_by: sort order within each partition, preserved across its files.
        max_files: maximum number of files a single write may add to a partition.
        regroup: rebalance by the partition columns before writing, splitting large partitions across tasks and
            coalescing small ones. Input that is already partitioned by the same dates doesn't need this shuffle.
    """

    path: str
    partition_by: Sequence[str] = ("dt",)
    sort_by: Sequence[str] = ()
    max_files: int | None = None
    regroup: bool = True
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.max_files is not None and (self.max_files < 1 or self.sort_by):
            raise ValueError(
                "max_files must be at least 1 and cannot be combined with sort_by"
            )

    def dates(self, spark: SparkSession) -> list[date]:
        """Return the table's partition dates."""
        return files.list_partition_dates(spark, self.path, self.partition_by[0])

    def folder_of(self, day: date) -> str:
        return f"{self.path}/{self.partition_by[0]}={day}"

    def read(
        self,
        spark: SparkSession,
        schema: StructType | str | None = None,
        dates: Container[date] | None = None,
    ) -> DataFrame:
        """Read the table, or list and read only the partitions for ``dates``.

        If a schema is given and the table does not exist yet, return an empty DataFrame.
        """
        reader = spark.read.format(self.format).options(**self.options)
        if dates is None:
            paths = (
                [self.path] if schema is None or files.exists(spark, self.path) else []
            )
        else:
            paths = [self.folder_of(day) for day in self.dates(spark) if day in dates]
            reader = reader.option("basePath", self.path)
        if schema is None:
            return reader.option("mergeSchema", "true").load(paths)
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if not paths:
            return create_local_df(spark, [], schema)
        df = reader.schema(schema).load(paths)
        return df if df.columns == schema.names else df.to(schema.toNullable())

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all other partitions untouched."""
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save(self.path)

    def replace_dates(self, df: DataFrame, dates: Collection[date]) -> None:
        """Overwrite the partitions for ``dates`` with ``df``, truncating any that have no rows in ``df``."""
        existing_dates = dates and set(dates).intersection(self.dates(df.sparkSession))
        if existing_dates:
            _, metrics = run_with_metrics(
                self.replace_partitions, df, dates=F.collect_set(self.partition_by[0])
            )
            self.empty(df.sparkSession, existing_dates.difference(metrics["dates"]))
        else:
            self.replace_partitions(df)

    def empty(self, spark: SparkSession, dates: Collection[date]) -> None:
        """Truncate the existing partitions for ``dates``, so that :meth:`dates` no longer lists them."""
        # A partitioned write of an empty DataFrame creates no data files, regardless of the table's format and schema.
        empty_df = create_local_df(spark, [], "folder int, value int")

        def truncate_partition(day: date) -> None:
            writer = empty_df.write.partitionBy("folder").option(
                "partitionOverwriteMode", "static"
            )
            writer.mode("overwrite").parquet(self.folder_of(day))
            files.write_text(
                spark, f"{self.folder_of(day)}/{files.EMPTY_PARTITION_MARKER}"
            )

        if dates:
            map_concurrently(
                spark,
                truncate_partition,
                [day for day in self.dates(spark) if day in dates],
            )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table. Not idempotent: rerunning the same append writes duplicates."""
        self._writer(df).mode("append").save(self.path)

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the entire table with ``df`` and return the rows read back from storage."""
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).save(self.path)
        return self.read(df.sparkSession, df.schema)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = self._laid_out(df).write.format(self.format).options(**self.options)
        return writer.partitionBy(*self.partition_by) if self.partition_by else writer

    def _laid_out(self, df: DataFrame) -> DataFrame:
        if self.sort_by:
            sort_columns = [*self.partition_by, *self.sort_by]
            # Break ties by input partition ID, so that a skewed sort key is spread over consecutive files.
            return df.repartitionByRange(
                *sort_columns, F.spark_partition_id()
            ).sortWithinPartitions(*sort_columns)
        if self.max_files:
            # Hash the row's content so that it goes to the same file when a task is retried.
            file_index = F.pmod(
                F.xxhash64(*map(column_named, df.columns)), F.lit(self.max_files)
            )
            return df.repartition(*self.partition_by, file_index)
        return (
            df.hint("rebalance", *self.partition_by)
            if self.partition_by and self.regroup
            else df
        )


class ConnectorTable(Table):
    """A table accessed through a connector. It has no partition directories to list and provides its own schema."""

    def dates(self, spark: SparkSession) -> list[date]:
        return collect_distinct_dates(self.read(spark))

    def read(
        self,
        spark: SparkSession,
        schema: StructType | str | None = None,
        dates: Container[date] | None = None,
    ) -> DataFrame:
        df = spark.read.format(self.format).options(**self.options).load(self.path)
        if dates is not None:
            df = df.filter(
                is_in_dates(
                    "dt", (day for day in collect_distinct_dates(df) if day in dates)
                )
            )
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return df if schema is None else df.to(schema.toNullable())
