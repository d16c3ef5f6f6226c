"""Intermediate storage and job submission for clusters with ephemeral executors."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from itertools import cycle
from typing import Any, TypeVar

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8
_MAX_OPEN_FILES = 128


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may go without the setting; it is given a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ridelake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/ridelake/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back.

    Unlike a checkpoint, this gives the optimizer accurate size statistics and lets each reader prune columns.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporarily(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a :func:`materialize` variant whose files are deleted on exit. Read its results only inside the block."""
    scratch_dir = new_scratch_path(spark, "steps")

    def write_and_read_back(rows: DataFrame) -> DataFrame:
        rows.write.parquet(path := f"{scratch_dir}/{uuid.uuid4().hex}")
        return spark.read.schema(rows.schema).parquet(path)

    try:
        yield write_and_read_back
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(hadoop_path, True)


def make_loop_materializer(spark: SparkSession) -> Callable[[DataFrame], DataFrame]:
    """Return a :func:`materialize` variant that alternates two paths. Each iteration may read only the previous one."""
    paths = cycle([new_scratch_path(spark, "step"), new_scratch_path(spark, "step")])

    def write_and_read_back(rows: DataFrame) -> DataFrame:
        rows.write.mode("overwrite").parquet(path := next(paths))
        return spark.read.schema(rows.schema).parquet(path)

    return write_and_read_back


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, truncating its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def run_with_metrics(
    action: Callable[[DataFrame], Result], rows: DataFrame, /, **metrics: Column
) -> tuple[Result, dict[str, Any]]:
    """Run an action on a DataFrame and collect aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    result = action(rows.observe(observation, *metric_exprs))
    try:
        return result, observation.get
    except Py4JJavaError:
        # Adaptive query execution (AQE) prunes empty stages from the plan, along with their observations.
        return result, rows.agg(*metric_exprs).first().asDict()


def repartition_small_scan(scan: DataFrame, *cols: Column | str) -> DataFrame:
    """Repartition a scan across all cores if it would use at most half of them. Larger inputs are not shuffled."""
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(parallelism, *cols)
        if 2 * scan.rdd.getNumPartitions() <= parallelism
        else scan
    )


def force_repartition(rows: DataFrame, *cols: str) -> DataFrame:
    """Repartition to an explicit count so that AQE doesn't coalesce small but compute-heavy data into a few tasks."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *cols
    )


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a local relation from a few control rows, such as run dates, without starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def with_settings(rows: DataFrame, overrides: Mapping[str, str]) -> DataFrame:
    """Rebind a DataFrame to a copy of its session with config overrides, leaving other jobs unaffected.

    Call :func:`run_with_metrics` after this step, since an observation is bound to a single session.
    """
    spark = rows.sparkSession
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **overrides,
    }.items() - session.conf.getAll.items():
        # Spark rejects changes to application-level configs, which all sessions share anyway.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    # A union runs in the session of its left-hand DataFrame.
    return create_local_df(session, [], rows.schema).union(rows)


def with_concurrent_writers(rows: DataFrame) -> DataFrame:
    """Enable concurrent writers via :func:`with_settings`, so each task keeps one file open per output partition.

    By default, a task first sorts all its rows by partition and spills what doesn't fit in memory. With concurrent
    writers, it sorts only the rows that remain once it reaches the open file limit.
    """
    return with_settings(
        rows, {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES)}
    )


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's helpers with the tasks that call them, so executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit independent Spark jobs concurrently and return their results in input order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> None:
    """Run independent, zero-argument jobs using :func:`map_concurrently`."""
    map_concurrently(spark, lambda job: job(), jobs)
