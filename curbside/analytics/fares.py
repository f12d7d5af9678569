"""Monthly fare and payment analytics for booked trips."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.clock import format_month
from curbside.functions.money import exact_sum_of
from curbside.operators.trips import VALID_BOOKED_SQL, clean_booked_trips
from curbside.sources.snapshots import load


def compute_payment_mix(trips: DataFrame) -> DataFrame:
    """Compute monthly trip share, average tip, tip frequency and tip rate per payment type."""
    tip = F.col("tip_amount")
    has_tip_rate = tip.isNotNull() & (F.col("fare_amount") > 0)
    payment_stats = trips.groupBy("month_start", "payment_type").agg(
        F.count("*").alias("total_trips"),
        F.try_divide(exact_sum_of("tip_amount"), F.count(tip)).alias("avg_tip"),
        F.try_divide(F.count_if(tip > 0), F.count(tip)).alias("tipped_share"),
        F.try_divide(
            exact_sum_of(F.when(has_tip_rate, tip)),
            exact_sum_of(F.when(has_tip_rate, F.col("fare_amount"))),
        ).alias("tip_rate"),
    )
    trips_in_month = F.sum("total_trips").over(Window.partitionBy("month_start"))
    return payment_stats.select(
        format_month("month_start").alias("month"),
        "payment_type",
        "total_trips",
        (F.col("total_trips") / trips_in_month).alias("trip_share"),
        "avg_tip",
        "tipped_share",
        "tip_rate",
    )


def fit_monthly_fare_regression(trips: DataFrame) -> DataFrame:
    """Fit a monthly least-squares regression of fare on distance in one pass using partial sums."""
    fare = F.col("fare_amount")
    distance = F.col("trip_distance")
    distances_vary = F.min(distance) < F.max(distance)
    fares_vary = F.min(fare) < F.max(fare)
    return (
        trips.filter(fare.isNotNull())
        .groupBy(F.col("month_start").alias("month"))
        .agg(
            F.count("*").alias("total_trips"),
            F.when(distances_vary, F.regr_intercept(fare, distance)).alias("base_fare"),
            F.when(distances_vary, F.regr_slope(fare, distance)).alias("per_mile"),
            F.when(distances_vary & fares_vary, F.regr_r2(fare, distance)).alias(
                "r_squared"
            ),
        )
        .withColumn("month", format_month("month"))
    )


def payment_tip_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly payment type mix and tip statistics for booked trips."""
    return compute_payment_mix(
        clean_booked_trips(load(spark, data_dir, "booked_trips"))
    )


def fare_rate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's base fare and price per mile to reveal tariff changes."""
    return fit_monthly_fare_regression(
        clean_booked_trips(load(spark, data_dir, "booked_trips"))
    )


PAYMENT_MIX_SQL = f"""
SELECT month, payment_type, count(*) AS total_trips,
       count(*) / sum(count(*)) OVER (PARTITION BY month) AS trip_share,
       avg(tip_amount) AS avg_tip, avg((tip_amount > 0)::INT) AS tipped_share,
       sum(tip_amount) FILTER (fare_amount > 0)
           / sum(fare_amount) FILTER (fare_amount > 0 AND tip_amount IS NOT NULL) AS tip_rate
FROM ({VALID_BOOKED_SQL}) GROUP BY month, payment_type
"""

MONTHLY_FARE_REGRESSION_SQL = f"""
SELECT month, count(*) AS total_trips,
       if(count(DISTINCT trip_distance) > 1, regr_intercept(fare_amount, trip_distance), NULL)
           AS base_fare,
       if(count(DISTINCT trip_distance) > 1, regr_slope(fare_amount, trip_distance), NULL)
           AS per_mile,
       if(count(DISTINCT trip_distance) > 1 AND count(DISTINCT fare_amount) > 1,
          corr(fare_amount, trip_distance) ^ 2, NULL) AS r_squared
FROM ({VALID_BOOKED_SQL}) WHERE fare_amount IS NOT NULL GROUP BY month
"""
