"""Predict whether a booked trip is tipped. Card payments only, as cash tips are not recorded."""

from datetime import date
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.clock import timestamp_ntz_literal
from curbside.models import training
from curbside.models.training import Features, clamp
from curbside.operators.trips import clean_booked_trips
from curbside.sources.snapshots import load
from curbside.workspace import materialize, new_temp_path

CARD_PAYMENT = 1
# The precision of the prior on every coefficient; it shrinks rare zones toward the average.
PRIOR_PRECISION = 8


class FeatureBounds(NamedTuple):
    """Valid feature ranges. Out-of-range values are treated as meter errors and clamped."""

    miles: tuple[float, float] = (0.1, 50)
    minutes_per_mile: tuple[float, float] = (1, 30)


def filter_card_trips(trips: DataFrame) -> DataFrame:
    """Return card-paid trips with a non-null tip amount."""
    return trips.filter(
        (F.col("payment_type") == CARD_PAYMENT) & F.col("tip_amount").isNotNull()
    )


def train(
    trips: DataFrame, model_path: str, bounds: FeatureBounds = FeatureBounds()
) -> None:
    """Fit a logistic regression on distance, pace, time of day and zones."""
    training.fit_and_save(
        trips,
        _build_features(bounds),
        _is_tipped().cast("double"),
        lambda n: LogisticRegression(
            family="binomial",
            regParam=PRIOR_PRECISION / n,
            standardization=False,
            tol=1e-5,
        ),
        model_path,
        untrained_prediction=0.5,
    )


def predict(
    trips: DataFrame, model_path: str, bounds: FeatureBounds = FeatureBounds()
) -> DataFrame:
    """Return each trip's actual ``tipped`` label and predicted tip probability.

    ``bounds`` must match the value used in training.
    """
    return training.load_and_predict(trips, _build_features(bounds), model_path).select(
        "trip_id",
        _is_tipped().alias("tipped"),
        F.col("prediction").alias("tip_probability"),
    )


def evaluate(predictions: DataFrame) -> dict[str, object]:
    """Compute ROC AUC, the mean predicted probability and the actual share of tipped trips."""
    labelled = predictions.withColumn("label", F.col("tipped").cast("double"))
    calibration = labelled.agg(
        F.count("*").alias("trips"),
        F.avg("label").alias("tipped_share"),
        F.avg("tip_probability").alias("mean_probability"),
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="tip_probability")
    auc = evaluator.evaluate(labelled) if calibration.trips else None
    return {**calibration.asDict(), "area_under_roc": auc}


def tip_likelihood_model(
    spark: SparkSession, data_dir: str, score_from: date = date(2025, 6, 1)
) -> DataFrame:
    """Train on card trips before ``score_from`` and score those on or after it."""
    trips = filter_card_trips(clean_booked_trips(load(spark, data_dir, "booked_trips")))
    is_train = F.col("pickup_datetime") < timestamp_ntz_literal(score_from)
    model_path = new_temp_path(spark, "tip-model")
    train(trips.filter(is_train), model_path)
    predictions = materialize(predict(trips.filter(~is_train), model_path))
    training.report_quality(spark, model_path, evaluate(predictions))
    return predictions


def _is_tipped() -> Column:
    return F.col("tip_amount") > 0


def _build_features(bounds: FeatureBounds) -> Features:
    miles = clamp(F.col("trip_distance"), *bounds.miles)
    minutes_per_mile = clamp(
        F.col("duration_seconds") / 60 / miles, *bounds.minutes_per_mile
    )
    return Features(
        numbers={
            "miles": miles,
            "log_pace": F.log(minutes_per_mile),
            "is_night": (~F.col("pickup_hour").between(5, 21)).cast("double"),
        },
        categories=training.zone_features(),
    )
