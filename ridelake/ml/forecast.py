"""Seven-day forecasts from a cutoff date, using one global model for all stops or all areas.

A series' baseline is the median of its last four values on the same day of the week, which is robust to spikes and
outages. A linear model learns how far to adjust it towards longer-term, shorter-term and similar-day levels, by
backtesting the forecast on every week before the cutoff.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.analytics.ridership import daily_boardings
from ridelake.feeds import AREA_BOARDINGS, HOURLY_BOARDING_COLUMNS
from ridelake.functions.arithmetic import is_finite, null_to_zero, clamp_non_negative
from ridelake.functions.calendar import is_weekend
from ridelake.lake import Lake
from ridelake.ml.store import load_latest_model, save_model
from ridelake.runtime import (
    checkpoint,
    force_repartition,
    materialize,
    create_local_df,
    repartition_small_scan,
)
from ridelake.sources.tables import Tables

logger = logging.getLogger(__name__)

DEFAULT_CUTOFF = date(2026, 5, 20)

# Lookback in weeks for each rolling median.
_BASELINE_WINDOWS = {"latest": 2, "recent": 4, "long": 12}

_DEVIATION_FEATURES = ["to_last", "to_long", "to_rescaled", "to_day_type"]


def build_weekly_history(
    values: DataFrame, series_keys: Sequence[str], cutoff: date
) -> DataFrame:
    """Build features per series and day of the week, for the forecast ``week`` (0) and every earlier week.

    Each row has that day's ``value`` and, from earlier weeks, its baseline (``start``), deviation features and
    ``last_value``, however old. ``series_mean`` is the mean over all days. Rows on or after the cutoff are ignored.
    Window partitions hold at most seven rows per calendar week.
    """
    value = F.col("value")
    days_ahead = F.datediff("service_day", F.lit(cutoff))
    by_weekday = (
        F.max(F.when((F.pmod(days_ahead, F.lit(7)) == day) & is_finite(value), value))
        for day in range(7)
    )
    series_window = Window.partitionBy(*series_keys)
    is_latest_week = F.col("week") == F.max("week").over(series_window)
    weeks = (
        force_repartition(values.filter(days_ahead < 0), *series_keys)
        .groupBy(*series_keys, F.floor(days_ahead / 7).alias("week"))
        .agg(F.array(*by_weekday).alias("values"))
        .withColumn(
            "weeks",
            F.when(is_latest_week, F.array("week", F.lit(0))).otherwise(
                F.array("week")
            ),
        )
        .withColumn("week", F.explode("weeks"))
    )
    days = weeks.select(
        *series_keys, "week", F.posexplode("values").alias("weekday", "value")
    ).select(
        *series_keys,
        "week",
        F.date_add(F.lit(cutoff), "weekday").alias("service_day"),
        F.when(F.col("week") < 0, value).alias("value"),
    )
    return _with_deviation_features(
        days.withColumn("series_mean", F.avg(value).over(series_window)), series_keys
    )


def train(history: DataFrame) -> PipelineModel:
    """Fit the deviation feature coefficients on all weeks from :func:`build_weekly_history`.

    Each example is down-weighted by the size of its deviations, so the fit approximates absolute error and is robust to
    spikes. One pseudo-observation per feature keeps the fit well-defined, and near zero, when there is little history.
    """
    label = F.col("value") - F.col("start")
    weight = 1 / (1 + F.abs(label) + F.greatest(*map(F.abs, _DEVIATION_FEATURES)))
    examples = (
        history.filter("has_past")
        .select(*_DEVIATION_FEATURES, label.alias("label"), weight.alias("weight"))
        .dropna()
    )
    prior_rows = [
        (*(float(other == feature) for other in _DEVIATION_FEATURES), 0.0, 1.0)
        for feature in _DEVIATION_FEATURES
    ]
    regression = GeneralizedLinearRegression(
        family="gaussian", fitIntercept=False, weightCol="weight"
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=_DEVIATION_FEATURES, outputCol="features"),
            regression,
        ]
    )
    return pipeline.fit(
        examples.union(
            create_local_df(history.sparkSession, prior_rows, examples.schema)
        )
    )


def predict(model: PipelineModel, history: DataFrame) -> DataFrame:
    """Return the forecast week's rows from :func:`build_weekly_history` with a non-negative ``predicted`` value."""
    predicted = F.round(clamp_non_negative(F.col("start") + F.col("prediction")), 3)
    return model.transform(history.filter("week = 0")).select(
        *history.columns, predicted.alias("predicted")
    )


def forecast_week(
    values: DataFrame,
    series_keys: Sequence[str],
    cutoff: date,
    lake: Lake,
    name: str,
    fallback: Column,
    retrain: bool,
) -> DataFrame:
    """Forecast each series' ``value`` and join the actuals.

    With ``retrain``, a new model is trained and saved under ``name``; otherwise the latest saved model is used. The
    mean absolute error is written to the ``<name>_error`` log, alongside that of a seasonal naive forecast: the last
    value for the same day of the week, or ``fallback`` if there is none.
    """
    spark = values.sparkSession
    history = materialize(build_weekly_history(values, series_keys, cutoff))
    if retrain:
        model = train(history)
        save_model(spark, lake, name, model)
    else:
        model = load_latest_model(spark, lake, name)
    actuals = values.filter(
        F.datediff("service_day", F.lit(cutoff)).between(0, 6)
    ).withColumnRenamed("value", "actual")
    forecast = checkpoint(
        predict(model, history).join(actuals, [*series_keys, "service_day"], "left")
    )
    errors = forecast.agg(
        F.lit(cutoff).alias("cutoff"),
        F.count("actual").alias("actuals"),
        F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("model_error"),
        F.avg(F.abs(F.coalesce("last_value", fallback) - F.col("actual"))).alias(
            "baseline_error"
        ),
    )
    logger.info(
        "%s: %s",
        name,
        lake.log(f"{name}_error", partition_by=()).overwrite(errors).first(),
    )
    return forecast.select(*series_keys, "service_day", "predicted", "actual")


def stop_boardings_forecast(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    retrain: bool = True,
) -> DataFrame:
    """Return each stop's predicted and actual boardings for the seven days starting at the cutoff."""
    values = checkpoint(
        daily_boardings(Tables(spark, data_dir), "stop_id").withColumnRenamed(
            "boardings", "value"
        )
    )
    lake = lake or Lake.scratch(spark)
    return forecast_week(
        values,
        ["stop_id"],
        cutoff,
        lake,
        "stop_boardings",
        F.col("series_mean"),
        retrain,
    )


def dong_hourly_forecast(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    retrain: bool = True,
) -> DataFrame:
    """Return each area's predicted and actual hourly boardings for the seven days starting at the cutoff."""
    hours = F.posexplode(F.array(*HOURLY_BOARDING_COLUMNS).cast("array<double>")).alias(
        "hour_of_day", "value"
    )
    days = repartition_small_scan(
        checkpoint(Tables(spark, data_dir).settled(AREA_BOARDINGS)), "dong_id"
    )
    values = days.select("dong_id", "service_day", hours)
    lake = lake or Lake.scratch(spark)
    forecast = forecast_week(
        values,
        ["dong_id", "hour_of_day"],
        cutoff,
        lake,
        "dong_hourly",
        F.lit(0.0),
        retrain,
    )
    return forecast.select(
        "dong_id", "service_day", "hour_of_day", "predicted", "actual"
    )


def _with_deviation_features(days: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    def median(values: str) -> Column:
        return F.expr(
            f"(get({values}, int((size({values}) - 1) / 2)) + get({values}, int(size({values}) / 2))) / 2"
        )

    window = Window.partitionBy(*series_keys, "service_day").orderBy("week")
    lag_cols = {
        name: F.sort_array(
            F.collect_list("value").over(window.rangeBetween(-weeks, -1))
        )
        for name, weeks in _BASELINE_WINDOWS.items()
    }
    lag_cols["week_before"] = F.max("value").over(window.rangeBetween(-1, -1))
    lag_cols["last_value"] = F.last("value", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )

    day_type_window = Window.partitionBy(
        *series_keys, "week", is_weekend("service_day")
    )
    short_term_level = F.sum(clamp_non_negative("latest")).over(day_type_window)
    long_term_level = F.sum(
        F.when(F.col("latest").isNotNull(), clamp_non_negative("long"))
    ).over(day_type_window)
    reference_levels = {
        "to_last": F.col("week_before"),
        "to_long": F.col("long"),
        "to_rescaled": F.col("long") * (short_term_level + 1) / (long_term_level + 1),
        "to_day_type": F.avg("recent").over(day_type_window),
    }
    return (
        days.withColumns(lag_cols)
        .withColumns({name: median(name) for name in _BASELINE_WINDOWS})
        .withColumn("start", F.coalesce("recent", "long", "series_mean", F.lit(0.0)))
        .withColumns(
            {
                feature: null_to_zero(level - F.col("start"))
                for feature, level in reference_levels.items()
            }
        )
        .select(
            *days.columns,
            "last_value",
            F.col("long").isNotNull().alias("has_past"),
            "start",
            *_DEVIATION_FEATURES,
        )
    )
