"""Predict the duration of a booked trip from features available at pickup."""

import math
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.clock import timestamp_ntz_literal
from curbside.models import training
from curbside.models.training import Features, clamp
from curbside.operators.quantiles import exact_percentiles
from curbside.operators.trips import clean_booked_trips
from curbside.operators.weather_files import deduplicate_weather_by_day
from curbside.sources.snapshots import load
from curbside.workspace import materialize, new_temp_path

# Distances outside this range are treated as odometer errors and clamped.
PLAUSIBLE_MILES_RANGE = (0.1, 100)
# A zone or hour needs about this many trips before its own effect outweighs the average.
PRIOR_TRIPS = 5
TYPICAL_MINUTES = 15


def train(
    trips: DataFrame,
    weather: DataFrame,
    model_path: str,
    miles_range: tuple[float, float] = PLAUSIBLE_MILES_RANGE,
) -> None:
    """Fit a regression on log duration, so hour, weather and zone effects are multiplicative.

    Durations are neither filtered nor clamped. Those far from the median, relative to the
    interquartile range, are downweighted so that stuck meters cannot distort the fit.
    """
    quartiles = exact_percentiles(
        trips, [], "duration_seconds", {"low": 25, "middle": 50, "high": 75}
    )
    log_q1, log_median, log_q3 = (
        math.log(seconds or 1) for seconds in quartiles.drop("n").first()
    )
    training.fit_and_save(
        trips.join(weather, "pickup_date", "left"),
        _build_features(miles_range),
        F.log(_duration_minutes()),
        lambda n: LinearRegression(
            regParam=PRIOR_TRIPS / n, standardization=False, weightCol="weight"
        ),
        model_path,
        untrained_prediction=math.log(TYPICAL_MINUTES),
        weight=training.robust_weight(
            F.abs(F.log("duration_seconds") - log_median),
            max(2 * (log_q3 - log_q1), 1.0),
        ),
    )


def predict(
    trips: DataFrame,
    weather: DataFrame,
    model_path: str,
    miles_range: tuple[float, float] = PLAUSIBLE_MILES_RANGE,
) -> DataFrame:
    """Return each trip's actual and predicted minutes. ``miles_range`` must match training."""
    with_weather = trips.join(weather, "pickup_date", "left")
    return training.load_and_predict(
        with_weather, _build_features(miles_range), model_path
    ).select(
        "trip_id",
        _duration_minutes().alias("actual_mins"),
        F.exp("prediction").alias("predicted_mins"),
    )


def evaluate(predictions: DataFrame) -> dict[str, object]:
    """Compute the median and 90th percentile of the absolute error, in minutes."""
    error = F.abs(F.col("predicted_mins") - F.col("actual_mins"))
    metrics = predictions.agg(
        F.count("*").alias("trips"),
        F.percentile_approx(error, 0.5).alias("median_absolute_error"),
        F.percentile_approx(error, 0.9).alias("p90_absolute_error"),
    )
    return metrics.first().asDict()


def trip_duration_model(
    spark: SparkSession, data_dir: str, score_from: date = date(2025, 6, 1)
) -> DataFrame:
    """Train on trips before ``score_from`` and predict durations for trips on or after it."""
    trips = clean_booked_trips(load(spark, data_dir, "booked_trips"))
    weather = materialize(
        deduplicate_weather_by_day(load(spark, data_dir, "weather_files"))
    )
    is_train = F.col("pickup_datetime") < timestamp_ntz_literal(score_from)
    model_path = new_temp_path(spark, "duration-model")
    train(trips.filter(is_train), weather, model_path)
    predictions = materialize(predict(trips.filter(~is_train), weather, model_path))
    training.report_quality(spark, model_path, evaluate(predictions))
    return predictions


def _duration_minutes() -> Column:
    return F.col("duration_seconds") / 60


def _build_features(miles_range: tuple[float, float]) -> Features:
    log_miles = F.log(clamp(F.col("trip_distance"), *miles_range))
    return Features(
        numbers={
            "log_miles": log_miles,
            "log_miles_squared": log_miles**2,
            **training.precipitation_features(),
        },
        categories={"hour": training.hour_category(), **training.zone_features()},
    )
