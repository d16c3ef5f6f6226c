"""Versioned model storage. Each training run adds a version, so a model in use for scoring is never overwritten."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from ridelake import files
from ridelake.lake import Lake


def save_model(
    spark: SparkSession, lake: Lake, name: str, model: PipelineModel
) -> None:
    version_dir = f"{lake.model_folder(name)}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    model.save(version_dir)
    files.write_text(spark, f"{version_dir}/_SAVED")


def load_latest_model(spark: SparkSession, lake: Lake, name: str) -> PipelineModel:
    """Load the latest version that has a ``_SAVED`` completion marker."""
    model_dir = lake.model_folder(name)
    for version in reversed(files.list_dir(spark, model_dir)):
        if files.exists(spark, f"{model_dir}/{version}/_SAVED"):
            return PipelineModel.load(f"{model_dir}/{version}")
    raise FileNotFoundError(f"no model has been saved under {model_dir}")
