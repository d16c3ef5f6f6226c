"""Tests for checkpointing to shared storage, run dates and concurrent jobs."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ridelake import RunDates, runtime
from tests.compare import list_data_files
from tests.samples import RUN_DATE, run_date_plus


def test_checkpoint_writes_to_configured_directory(spark):
    configured_dir = spark.conf.get("spark.checkpoint.dir")
    checkpoint_dir = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    files_before = list_data_files(checkpoint_dir)
    checkpointed_df = runtime.checkpoint(spark.range(3))
    assert (
        Path(checkpoint_dir).is_relative_to(configured_dir)
        and list_data_files(checkpoint_dir).keys() - files_before.keys()
    )
    assert all(
        configured_dir in path
        for path in runtime.materialize(checkpointed_df).inputFiles()
    )


def test_cluster_requires_configured_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_metrics_are_collected_for_empty_result(spark):
    empty_df = spark.range(9).repartition(2).filter("id * id = 2").groupBy("id").count()
    assert runtime.run_with_metrics(runtime.checkpoint, empty_df, rows=F.count("*"))[
        1
    ] == {"rows": 0}


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert runtime.map_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        runtime.map_concurrently(spark, lambda divisor: 1 / divisor, [1, 0])


def test_single_run_date_is_expected_even_when_missing():
    assert RunDates.on(RUN_DATE).expected([]) == [RUN_DATE]
    assert RunDates(RUN_DATE, run_date_plus(2)).expected(
        [run_date_plus(3), run_date_plus(2), run_date_plus(-1), RUN_DATE, RUN_DATE]
    ) == [RUN_DATE, run_date_plus(2)]
    with pytest.raises(ValueError, match="after their end"):
        RunDates(run_date_plus(1), RUN_DATE)
