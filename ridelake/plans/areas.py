"""Load boundary releases into the area dimension, accepting or rejecting each release as a whole."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.feeds import BOUNDARIES
from ridelake.functions import geometry
from ridelake.functions.arithmetic import row_sum
from ridelake.functions.calendar import is_in_dates
from ridelake.functions.casts import exact_long
from ridelake.functions.text import nth_word
from ridelake.lake import DIM_AREA, Lake
from ridelake.operators.projection import updated_at_column, to_typed
from ridelake.operators.repair import make_valid
from ridelake.operators.settle import deduplicate_snapshots
from ridelake.operators.shapes import parse_boundary_shape, select_parseable_shapes
from ridelake.quality.gates import require_passed
from ridelake.run_dates import ALL_DATES, RunDates
from ridelake.runtime import checkpoint, run_with_metrics
from ridelake.sinks.geojson import write_releases
from ridelake.sources.geojson import read_releases
from ridelake.sources.tables import Tables

logger = logging.getLogger(__name__)

DIM_AREA_SCHEMA = (
    "dong_id10 bigint, sido_nm string, sgg_nm string, dong_id bigint, "
    "geometry string, dong_nm string, updated_at date, dt date"
)

# Full names have the format "province district area".
_AREA_NAME_TOKEN_INDEX = 3


def check_releases(features: DataFrame) -> DataFrame:
    """Count the features with each blocking defect per release, and flag whether the release ``passed``."""
    no_geometry = F.col("geom_type").isNull() | F.col("coordinates").isNull()
    defects = {
        "null_geometry": no_geometry,
        "unreadable_geometry": ~no_geometry & parse_boundary_shape().isNull(),
        "short_names": nth_word(
            F.col("dong_nm_detail"), _AREA_NAME_TOKEN_INDEX
        ).isNull(),
        "bad_codes": exact_long(F.col("dong_id")).isNull()
        | exact_long(F.col("dong_id10")).isNull(),
    }
    return (
        features.groupBy("dt")
        .agg(
            F.count("*").alias("features"),
            *(
                F.sum(condition.cast("int")).alias(name)
                for name, condition in defects.items()
            ),
        )
        .withColumn("passed", row_sum(defects) == 0)
    )


def build_area_dimension(
    features: DataFrame, load_date: date | None = None, repair: bool = False
) -> DataFrame:
    """Build one dimension row per validated feature, with its cleaned and oriented shape as WKT.

    ``repair`` also resolves self-intersections and drops slivers, for warehouses that accept only valid polygons.
    """
    shapes = select_parseable_shapes(
        features, *(column for column in features.columns if column != "coordinates")
    )
    if repair:
        shapes = make_valid(
            shapes.withColumn("feature_no", F.monotonically_increasing_id()),
            "feature_no",
        )
    else:
        shapes = shapes.withColumn("shape", geometry.orient_shape(F.col("shape")))
    return shapes.select(
        exact_long(F.col("dong_id10")).alias("dong_id10"),
        "sido_nm",
        "sgg_nm",
        exact_long(F.col("dong_id")).alias("dong_id"),
        geometry.to_wkt(
            F.col("shape"), as_polygon=F.col("geom_type") == "Polygon"
        ).alias("geometry"),
        nth_word(F.col("dong_nm_detail"), _AREA_NAME_TOKEN_INDEX).alias("dong_nm"),
        updated_at_column(load_date),
        "dt",
    )


def load_areas(
    spark: SparkSession,
    lake: Lake,
    release_dates: RunDates = ALL_DATES,
    load_date: date | None = None,
    repair: bool = True,
    property_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read GeoJSON releases from the landing folder and load them with :func:`publish_releases`."""
    features = read_releases(
        spark, lake.landing_folder(BOUNDARIES), release_dates, property_names
    )
    return publish_releases(features, lake, load_date, repair)


def publish_releases(
    features: DataFrame,
    lake: Lake,
    load_date: date | None = None,
    repair: bool = True,
    one_per_area: bool = False,
) -> DataFrame:
    """Validate raw features by release and load the releases that pass, repairing shapes by default.

    With ``one_per_area``, features are deduplicated by area within each release. Returns the validation report for
    all releases, which is also written to the lake's ``area_releases`` log.
    """
    report, metrics = run_with_metrics(
        checkpoint,
        check_releases(features),
        checked=F.collect_set("dt"),
        passed=F.collect_set(F.when(F.col("passed"), F.col("dt"))),
    )
    log = lake.log("area_releases")
    log.replace_partitions(report)
    for release in sorted(set(metrics["checked"]) - set(metrics["passed"])):
        logger.warning(
            "boundary release %s is refused; its defects are counted in %s",
            release,
            log.folder_of(release),
        )
    valid_features = features.filter(is_in_dates("dt", metrics["passed"]))
    if one_per_area:
        valid_features = deduplicate_snapshots(
            to_typed(valid_features, BOUNDARIES), BOUNDARIES
        ).to(features.schema)
    lake.warehouse.load(
        DIM_AREA,
        build_area_dimension(valid_features, load_date, repair),
        dates=set(metrics["checked"]),
    )
    return report


def dim_dong_load(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    dates: RunDates = ALL_DATES,
    load_date: date | None = None,
    repair: bool = False,
) -> DataFrame:
    """Restore the archived boundary releases as GeoJSON, load the valid ones and return the area dimension."""
    lake = lake or Lake.scratch(spark)
    write_releases(
        dates.select(Tables(spark, data_dir).raw(BOUNDARIES)),
        lake.landing_folder(BOUNDARIES),
    )
    load_areas(spark, lake, dates, load_date, repair)
    return lake.warehouse.table(DIM_AREA).read(spark, DIM_AREA_SCHEMA, dates)


def boundary_release_gate(
    spark: SparkSession, data_dir: str, enforce: bool = False
) -> DataFrame:
    """Return the validation report for each boundary release. With ``enforce``, raise if any release fails."""
    report = check_releases(Tables(spark, data_dir).raw(BOUNDARIES))
    if enforce:
        require_passed(report)
    return report
