"""Export archived boundary rows as GeoJSON FeatureCollection files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.json_text import parse_json_strict
from ridelake.sinks.table import Table
from ridelake.sources.geojson import PROPERTIES

FEATURES_PER_FILE = 500


def write_releases(
    features: DataFrame, output_dir: str, features_per_file: int = FEATURES_PER_FILE
) -> None:
    """Overwrite each release's ``output_dir/dt=<release>/`` partition with feature collections of bounded size.

    Coordinates that are not a JSON array are written as a string, so that the file stays valid JSON and the release
    quality gate can still check them.
    """
    coordinates = F.col("coordinates")
    is_array = parse_json_strict(coordinates, "array<string>", F.isnotnull)
    feature = F.format_string(
        '{"type":"Feature","properties":%s,"geometry":{"type":%s,"coordinates":%s}}',
        F.to_json(F.struct(*PROPERTIES)),
        _to_json_string(F.col("geom_type")),
        F.when(is_array, coordinates).otherwise(_to_json_string(coordinates)),
    )
    file_no = F.call_function(
        "div", F.monotonically_increasing_id(), F.lit(features_per_file)
    )
    collections = (
        features.select("dt", file_no.alias("file_no"), feature.alias("feature"))
        .groupBy("dt", "file_no")
        .agg(F.array_join(F.collect_list("feature"), ",\n").alias("features"))
        .select(
            F.format_string(
                '{"type":"FeatureCollection","features":[\n%s\n]}', "features"
            ).alias("value"),
            "dt",
        )
    )
    Table(
        output_dir, format="text", options={"maxRecordsPerFile": "1"}
    ).replace_partitions(collections)


def _to_json_string(text: Column) -> Column:
    json_array = F.to_json(F.array(text))
    return F.substring(json_array, 2, F.length(json_array) - 2)
