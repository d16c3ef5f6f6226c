"""Route type classification from stop sequences and timetables, to impute missing types and flag suspect ones."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.feeds import HOURLY_CALL_COLUMNS, ROUTE_STOPS, ROUTES, TRIPS
from ridelake.functions.arithmetic import is_finite, row_sum
from ridelake.functions.calendar import is_weekend
from ridelake.lake import Lake
from ridelake.ml.store import save_model
from ridelake.operators.projection import union_all
from ridelake.runtime import checkpoint, map_concurrently
from ridelake.sources.tables import Tables

MODEL_NAME = "route_type"
FOLDS = 4

_TIMES_OF_DAY = {
    "night_share": HOURLY_CALL_COLUMNS[0:4],
    "early_share": HOURLY_CALL_COLUMNS[4:6],
    "rush_share": HOURLY_CALL_COLUMNS[7:10] + HOURLY_CALL_COLUMNS[17:20],
    "late_share": HOURLY_CALL_COLUMNS[22:24],
}
FEATURES = [
    "dist",
    "visits",
    "revisits",
    "link_m",
    "daily_calls",
    "weekend_ratio",
    *_TIMES_OF_DAY,
]

# Valid feature values are never negative, so a tree can separate this sentinel from all of them.
_MISSING_VALUE = -1.0

# Spark can't train a forest on one class, and a binary forest references the session, which isn't serializable to tasks.
_MIN_CLASSES = 3


def build_route_features(tables: Tables) -> DataFrame:
    """Return each current route with its ``rte_type`` and ``FEATURES``. No feature uses the route's id or name."""
    stop_features = (
        tables.current(ROUTE_STOPS)
        .groupBy("rte_id")
        .agg(
            F.count("*").alias("visits"),
            (F.count("*") - F.count_distinct("stop_id")).alias("revisits"),
            F.avg(F.when(F.col("lnkg_len") > 0, F.col("lnkg_len"))).alias("link_m"),
        )
    )
    calls = F.col("bus_opr")
    timetable_features = (
        tables.settled(TRIPS)
        .groupBy("rte_id")
        .agg(
            F.avg(F.when(calls > 0, calls)).alias("daily_calls"),
            F.try_divide(
                F.avg(F.when(is_weekend("service_day"), calls)), F.avg(calls)
            ).alias("weekend_ratio"),
            *(
                F.try_divide(F.sum(row_sum(hours)), F.sum(calls)).alias(name)
                for name, hours in _TIMES_OF_DAY.items()
            ),
        )
    )

    def clean_feature(name: str) -> Column:
        value = F.col(name).cast("double")
        return (
            F.when(is_finite(value), F.round(value, 6))
            .otherwise(_MISSING_VALUE)
            .alias(name)
        )

    routes = (
        tables.current(ROUTES)
        .join(stop_features, "rte_id", "left")
        .join(timetable_features, "rte_id", "left")
    )
    return routes.select("rte_id", "rte_type", *map(clean_feature, FEATURES))


def train(routes: DataFrame) -> PipelineModel | None:
    """Train a random forest on the labelled routes, or return None if there are none."""
    labelled = routes.dropna(subset="rte_type")
    if labelled.isEmpty():
        return None
    indexer = StringIndexer(inputCol="rte_type", outputCol="label").fit(labelled)
    route_types = list(indexer.labelsArray[0])
    label_metadata = {
        "ml_attr": {"type": "nominal", "num_vals": max(len(route_types), _MIN_CLASSES)}
    }
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        RandomForestClassifier(numTrees=30, maxDepth=7, seed=7),
        IndexToString(
            inputCol="prediction", outputCol="predicted_type", labels=route_types
        ),
    ]
    return Pipeline(stages=stages).fit(
        indexer.transform(labelled).withMetadata("label", label_metadata)
    )


def classify(model: PipelineModel | None, routes: DataFrame) -> DataFrame:
    """Return the ``predicted_type`` and ``confidence`` for each row from :func:`build_route_features`."""
    if model is None:
        scored = routes.withColumns(
            {"predicted_type": F.lit(None).cast("string"), "confidence": F.lit(None)}
        )
    else:
        scored = model.transform(routes).withColumn(
            "confidence", F.array_max(vector_to_array(F.col("probability")))
        )
    return scored.select(
        "rte_id", "rte_type", "predicted_type", F.col("confidence").cast("double")
    )


def route_type_classifier(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Predict every current route's type with a model that was not trained on that route's label.

    Labelled routes get out-of-fold predictions. The rest are scored by a model trained on all labels, which is saved
    for new routes. The held-out accuracy per type is written to the ``route_type_accuracy`` log.
    """
    lake = lake or Lake.scratch(spark)
    routes = checkpoint(build_route_features(Tables(spark, data_dir)))
    route_id = F.col("rte_id")
    label = F.col("rte_type")
    min_id, max_id = (
        routes.filter(label.isNotNull()).agg(F.min(route_id), F.max(route_id)).first()
    )
    # Pin two routes to different folds so that no fold has an empty training set.
    cv_fold = (
        F.when(route_id == min_id, 0)
        .when(route_id == max_id, 1)
        .otherwise(F.pmod(F.xxhash64(route_id), F.lit(FOLDS)))
    )
    fold = F.when(label.isNull(), FOLDS).otherwise(cv_fold)

    def score_fold(held_out_fold: int) -> DataFrame:
        model = train(routes.filter(fold != held_out_fold))
        if model and held_out_fold == FOLDS:
            save_model(spark, lake, MODEL_NAME, model)
        return classify(model, routes.filter(fold == held_out_fold))

    scored = checkpoint(
        union_all(map_concurrently(spark, score_fold, range(FOLDS + 1)))
    )
    is_correct = (label == F.col("predicted_type")).cast("double")
    accuracy = (
        scored.filter(label.isNotNull())
        .groupBy(label)
        .agg(F.count("*"), F.avg(is_correct))
    )
    lake.log("route_type_accuracy", partition_by=()).overwrite(
        accuracy.toDF("rte_type", "routes", "accuracy")
    )
    return scored
