"""Distribution drift between a new meter delivery and the stored records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.operators.trips import (
    DISTINCT_YELLOW_SQL,
    MEASURED_TRIPS_SQL,
    YELLOW_TIMES,
    clean_yellow_trips,
)
from curbside.sources.snapshots import load, load_with_inferred_schema

NUMERIC_MEASURES = (
    "trip_distance",
    "duration_seconds",
    "fare_amount",
    "tip_amount",
    "total_amount",
)
CATEGORICAL_MEASURES = (
    "vendor_id",
    "passenger_count",
    "payment_type",
    "pickup_location_id",
    "pickup_hour",
)


def compute_value_drift(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Compute each measure's non-null count in both datasets and a drift score from 0 to 1.

    The score is the Kolmogorov-Smirnov distance for numeric measures and the total variation
    distance for categorical ones, or null if either dataset has no values. Both are exact and use
    value counts, so the single sort per measure scales with cardinality rather than trip count.
    """
    measures = [*NUMERIC_MEASURES, *CATEGORICAL_MEASURES]

    def unpivot_measures(trips: DataFrame, is_new: bool) -> DataFrame:
        labeled = trips.select(F.lit(is_new).alias("is_new"), *measures)
        return labeled.unpivot("is_new", measures, "measure", "value").filter(
            "value IS NOT NULL"
        )

    cumulative_window = Window.partitionBy("measure").orderBy("value")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_numeric = F.col("measure").isin(*NUMERIC_MEASURES)
    old_share, new_share = (
        F.try_divide(
            F.when(is_numeric, F.sum(count_column).over(cumulative_window)).otherwise(
                F.col(count_column)
            ),
            F.sum(count_column).over(total_window),
        )
        for count_column in ("old", "new")
    )
    drift_scores = (
        unpivot_measures(stored, False)
        .union(unpivot_measures(delivered, True))
        .groupBy("measure", "value")
        .agg(
            F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
        )
        .withColumn("gap", F.abs(old_share - new_share))
        .groupBy("measure")
        .agg(
            F.sum("old").alias("stored_values"),
            F.sum("new").alias("delivered_values"),
            F.when(is_numeric, F.max("gap")).otherwise(F.sum("gap") / 2).alias("drift"),
        )
        # Clamp the score, as floating-point rounding in the sum can push it above 1.
        .withColumn("drift", F.expr("if(drift > 1, 1, drift)"))
    )
    all_measures = stored.sparkSession.range(1).select(
        F.explode(F.lit(measures)).alias("measure")
    )
    return all_measures.join(drift_scores, "measure", "left").fillna(
        0, ["stored_values", "delivered_values"]
    )


def yellow_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each measure's drift between the incoming delivery and the stored history."""
    stored = clean_yellow_trips(load(spark, data_dir, "yellow_trips"))
    return compute_value_drift(
        stored,
        clean_yellow_trips(
            load_with_inferred_schema(spark, data_dir, "yellow_arrivals")
        ),
    )


_DELIVERED_SQL = MEASURED_TRIPS_SQL.format(
    source="(SELECT DISTINCT * FROM yellow_arrivals)", **YELLOW_TIMES._asdict()
)

VALUE_DRIFT_SQL = f"""
WITH trips AS (
    SELECT *, seconds AS duration_seconds, false AS is_new FROM ({DISTINCT_YELLOW_SQL})
    UNION ALL BY NAME SELECT *, seconds AS duration_seconds, true AS is_new FROM ({_DELIVERED_SQL})
), counts AS (
    SELECT measure, value, count(*) FILTER (NOT is_new) AS a, count(*) FILTER (is_new) AS b
    FROM (UNPIVOT trips ON {", ".join(NUMERIC_MEASURES + CATEGORICAL_MEASURES)} INTO NAME measure VALUE value)
    WHERE valid GROUP BY ALL
), gaps AS (
    SELECT *, abs(a / sum(a) OVER whole - b / sum(b) OVER whole) AS gap,
           abs(sum(a) OVER below / sum(a) OVER whole - sum(b) OVER below / sum(b) OVER whole) AS ks
    FROM counts WINDOW whole AS (PARTITION BY measure), below AS (whole ORDER BY value)
)
SELECT measure, coalesce(sum(a), 0)::BIGINT AS stored_values,
       coalesce(sum(b), 0)::BIGINT AS delivered_values,
       CASE WHEN stored_values > 0 AND delivered_values > 0
            THEN if(measure IN {NUMERIC_MEASURES}, max(ks), sum(gap) / 2) END AS drift
FROM (SELECT unnest({[*NUMERIC_MEASURES, *CATEGORICAL_MEASURES]}) AS measure) LEFT JOIN gaps USING (measure)
GROUP BY measure
"""
