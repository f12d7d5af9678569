"""Forecast hourly street-hail demand from trip history, calendar and weather features."""

from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.clock import ONE_DAY, timestamp_ntz_literal
from curbside.models import training
from curbside.models.training import Features
from curbside.operators.trips import YELLOW_TIMES, clean_yellow_trips
from curbside.operators.weather_files import deduplicate_weather_by_day
from curbside.sources.snapshots import load
from curbside.workspace import materialize, new_temp_path

# A date with no other pickup date within this many days is treated as a clock error.
ISOLATION_WINDOW_DAYS = 7
# Each period of this many days has its own demand level; the latest one is carried forward.
LEVEL_PERIOD_DAYS = 28


def train(
    hourly: DataFrame, weather: DataFrame, first_day: date, model_path: str
) -> None:
    """Fit a Poisson regression to the hourly ``actual_trips`` before ``first_day``.

    Uses the full history. Hours without trips are zero-filled, but days without trips are treated
    as missing data, and isolated dates are dropped as clock errors. Hours above about twice their
    period's 95th percentile are downweighted, so that a spike of records with the same stuck
    timestamp cannot distort the fit.
    """
    history = hourly.filter(F.col("pickup_date") < first_day)
    features = _build_features(first_day)
    period_window = Window.partitionBy(features.categories["level_period"])
    p95_trips = F.percentile("actual_trips", 0.95).over(period_window)
    training.fit_and_save(
        _build_hourly_grid(
            _drop_isolated_days(history.select("pickup_date").distinct()),
            history,
            weather,
        ),
        features,
        F.col("actual_trips"),
        lambda n: GeneralizedLinearRegression(
            family="poisson", regParam=1 / n, tol=1e-4, weightCol="weight"
        ),
        model_path,
        untrained_prediction=0,
        weight=training.robust_weight(F.col("actual_trips"), 2 * (p95_trips + 1)),
    )


def forecast(
    hourly: DataFrame,
    weather: DataFrame,
    first_day: date,
    last_day: date,
    model_path: str,
) -> DataFrame:
    """Return predicted and actual trip counts for every hour in the date range."""
    days = hourly.sparkSession.range(
        (last_day - first_day).days + 1, numPartitions=1
    ).select(F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("pickup_date"))
    hourly_grid = _build_hourly_grid(days, hourly, weather)
    return training.load_and_predict(
        hourly_grid, _build_features(first_day), model_path
    ).select(
        "pickup_date",
        "pickup_hour",
        "actual_trips",
        F.col("prediction").alias("predicted_trips"),
    )


def evaluate(predictions: DataFrame) -> dict[str, object]:
    """Compute mean demand, mean absolute error and bias, in trips per hour."""
    error = F.col("predicted_trips") - F.col("actual_trips")
    metrics = predictions.agg(
        F.avg("actual_trips").alias("mean_trips"),
        F.avg(F.abs(error)).alias("mean_absolute_error"),
        F.avg(error).alias("bias"),
    )
    return metrics.first().asDict()


def hourly_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 7, 1),
    last_day: date = date(2025, 7, 31),
) -> DataFrame:
    """Forecast hourly demand from ``first_day`` to ``last_day``, training on all earlier trips."""
    before_end = F.col(YELLOW_TIMES.pickup) < timestamp_ntz_literal(last_day + ONE_DAY)
    hourly = materialize(
        clean_yellow_trips(load(spark, data_dir, "yellow_trips").filter(before_end))
        .groupBy("pickup_date", "pickup_hour")
        .agg(F.count("*").alias("actual_trips"))
    )
    weather = materialize(
        deduplicate_weather_by_day(load(spark, data_dir, "weather_files"))
    )
    model_path = new_temp_path(spark, "demand-model")
    train(hourly, weather, first_day, model_path)
    predictions = materialize(
        forecast(hourly, weather, first_day, last_day, model_path)
    )
    training.report_quality(spark, model_path, evaluate(predictions))
    return predictions


def _drop_isolated_days(days: DataFrame) -> DataFrame:
    offsets = F.lit(
        [
            offset
            for offset in range(-ISOLATION_WINDOW_DAYS, ISOLATION_WINDOW_DAYS + 1)
            if offset
        ]
    )
    nearby_date = F.explode(
        F.transform(offsets, lambda offset: F.date_add("pickup_date", offset))
    )
    return days.join(
        days.select(nearby_date.alias("pickup_date")), "pickup_date", "left_semi"
    )


def _build_hourly_grid(
    days: DataFrame, hourly: DataFrame, weather: DataFrame
) -> DataFrame:
    return (
        days.join(weather, "pickup_date", "left")
        .withColumn("pickup_hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .join(hourly, ["pickup_date", "pickup_hour"], "left")
        .fillna({"actual_trips": 0})
    )


def _build_features(first_day: date) -> Features:
    days_back = F.greatest(F.datediff(F.lit(first_day), "pickup_date") - 1, F.lit(0))
    return Features(
        numbers=training.precipitation_features(),
        categories={
            "hour": training.hour_category(),
            "weekday": F.weekday("pickup_date"),
            "level_period": F.floor(days_back / LEVEL_PERIOD_DAYS),
        },
    )
