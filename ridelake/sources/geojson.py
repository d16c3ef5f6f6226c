"""Reader for boundary features in GeoJSON feature collections."""

from __future__ import annotations

from collections.abc import Container, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.feeds import BOUNDARIES
from ridelake.run_dates import ALL_DATES
from ridelake.sinks.table import Table

PROPERTIES = [
    column
    for column in BOUNDARIES.raw_columns
    if column not in ("geom_type", "coordinates")
]

# Coordinates are read as strings because their nesting depth depends on the geometry type.
_COLLECTION_SCHEMA = """
    features array<struct<properties: map<string, string>, geometry: struct<type: string, coordinates: string>>>,
    dt date
"""


def read_releases(
    spark: SparkSession,
    base_path: str,
    release_dates: Container[date] = ALL_DATES,
    property_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the feature collections under ``base_path/dt=<release>/`` into one raw row per feature.

    ``property_names`` maps column names to the publisher's property names where they differ. Each file is
    read by a single task, so large releases should be split into multiple files.
    """
    overrides = property_names or {}
    table = Table(
        base_path, format="json", options={"multiLine": "true", "mode": "FAILFAST"}
    )
    features_df = table.read(spark, _COLLECTION_SCHEMA, release_dates).select(
        "dt", F.inline("features")
    )
    return features_df.select(
        "dt",
        *(
            F.try_element_at("properties", F.lit(overrides.get(column, column))).alias(
                column
            )
            for column in PROPERTIES
        ),
        F.col("geometry.type").alias("geom_type"),
        F.col("geometry.coordinates").alias("coordinates"),
    )
