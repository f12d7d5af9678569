"""Shared utilities for supervised models: features, training, persistence and metrics."""

import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.sources import files
from curbside.workspace import temporary_table

log = logging.getLogger(__name__)

# Rainfall threshold, in mm per hour, at which rain reduces taxi demand instead of raising it.
STORM_MM = 10.0


@dataclass(frozen=True)
class Features:
    """Named feature expressions: numeric (must be non-null) and categorical (any type).

    The model saves an index of the categories seen in training, including null. Unseen categories
    have no coefficient of their own.
    """

    numbers: Mapping[str, Column]
    categories: Mapping[str, Column]

    def add_to(self, df: DataFrame) -> DataFrame:
        categorical = {
            key: F.concat_ws("=", F.lit(key), value)
            for key, value in self.categories.items()
        }
        return df.withColumns({**self.numbers, **categorical})

    def encoding(self) -> list[Estimator | Transformer]:
        """Return the pipeline stages that encode the inputs into the ``features`` vector."""
        categories = list(self.categories)
        indexed = [f"{name}_index" for name in categories]
        encoded = [f"{name}_encoded" for name in categories]
        return [
            StringIndexer(
                inputCols=categories, outputCols=indexed, handleInvalid="keep"
            ),
            OneHotEncoder(inputCols=indexed, outputCols=encoded),
            VectorAssembler(inputCols=[*self.numbers, *encoded], outputCol="features"),
        ]


def fit_and_save(
    df: DataFrame,
    features: Features,
    label: Column,
    make_estimator: Callable[[int], Estimator],
    model_path: str,
    untrained_prediction: float,
    weight: Column | float = 1.0,
) -> None:
    """Fit and save a pipeline that ends in ``make_estimator(row_count)``.

    The estimator reads ``label`` and ``weight`` from columns of those names. If the training set
    is empty, as for a new city, the saved model always predicts ``untrained_prediction``.
    """
    weighted = features.add_to(
        df.withColumns({"label": label, "weight": F.lit(weight)})
    )
    columns = (*features.numbers, *features.categories, "label", "weight")
    with temporary_table(weighted.select(*columns)) as examples:
        if example_count := examples.count():
            stages = [*features.encoding(), make_estimator(example_count)]
        else:
            log.warning("nothing to learn from: %s predicts a constant", model_path)
            fallback_sql = (
                f"SELECT *, double({untrained_prediction}) AS prediction FROM __THIS__"
            )
            stages = [SQLTransformer(statement=fallback_sql)]
        Pipeline(stages=stages).fit(examples).save(model_path)


def load_and_predict(df: DataFrame, features: Features, model_path: str) -> DataFrame:
    """Add the saved model's ``prediction``; for classifiers, the positive-class probability."""
    scored = PipelineModel.load(model_path).transform(features.add_to(df))
    if "probability" in scored.columns:
        return scored.withColumn("prediction", vector_to_array(F.col("probability"))[1])
    return scored


def report_quality(
    spark: SparkSession, model_path: str, metrics: Mapping[str, object]
) -> None:
    """Log a model's quality on later data, and keep it with the model as ``quality.json``."""
    log.info("quality of %s: %s", model_path, metrics)
    files.write_text(spark, f"{model_path}/quality.json", json.dumps(metrics))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``; null becomes ``low``."""
    return F.least(F.greatest(value, F.lit(float(low))), F.lit(float(high)))


def robust_weight(deviation: Column, threshold: Column | float) -> Column:
    """Return a sample weight of 1 up to ``threshold``, with inverse-square decay beyond it.

    A sample's influence is its weight times its deviation, so extreme outliers have the least.
    """
    return F.when(deviation > threshold, (threshold / deviation) ** 2).otherwise(1.0)


def zone_features() -> dict[str, Column]:
    """Return the pickup and dropoff zones as categorical features."""
    return {
        f"{prefix}_zone": F.col(f"{prefix}_location_id")
        for prefix in ("pickup", "dropoff")
    }


def hour_category() -> Column:
    """Return the pickup hour as a category: 0-23 on weekdays, 24-47 on weekends."""
    return F.col("pickup_hour") + F.when(F.weekday("pickup_date") >= 5, 24).otherwise(0)


def precipitation_features() -> dict[str, Column]:
    """Return daily rain, storm and snow indicators; missing weather is treated as dry."""
    rain = clamp(F.col("rain_1h_mm"), 0, STORM_MM)
    snow = clamp(F.col("snow_1h_mm"), 0, STORM_MM)
    return {
        "is_rainy": (rain > 0).cast("double"),
        "is_stormy": (rain >= STORM_MM).cast("double"),
        "is_snowy": (snow > 0).cast("double"),
    }
