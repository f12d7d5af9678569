"""Aggregations for the three summary tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.money import (
    to_dollars,
    rounded_mean,
    rounded_mean_of,
    sum_as_cents,
)


def aggregate_totals(trips_df: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate valid trips into per-group counts and exact sums that can be rolled up."""
    return trips_df.groupBy(*keys).agg(
        F.count("*").alias("total_trips"),
        sum_as_cents("total_amount").alias("total_cents"),
        sum_as_cents("trip_distance").alias("distance_hundredths"),
        F.sum("duration_seconds").alias("duration_seconds"),
    )


def roll_up_totals(totals_df: DataFrame, *keys: str | Column) -> DataFrame:
    """Roll up the output of ``aggregate_totals`` to a coarser grain."""
    measures = ("total_trips", "total_cents", "distance_hundredths", "duration_seconds")
    return totals_df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))


def aggregate_hourly_totals(trips_df: DataFrame) -> DataFrame:
    """Aggregate totals by date and hour, so both yellow tables can be built from one pass."""
    return aggregate_totals(trips_df, "pickup_date", "pickup_hour")


def yellow_daily(totals_df: DataFrame) -> DataFrame:
    """Build the daily summary from ``aggregate_totals`` output at daily or finer grain.

    ``avg_fare`` is the mean total amount paid, and ``pickup_month`` does not include the year.
    """
    return roll_up_totals(totals_df, "pickup_date").select(
        "pickup_date",
        F.month("pickup_date").alias("pickup_month"),
        "total_trips",
        rounded_mean("distance_hundredths", "total_trips").alias("avg_distance_miles"),
        rounded_mean("total_cents", "total_trips").alias("avg_fare"),
        to_dollars("total_cents").alias("total_revenue"),
        _mean_minutes(F.col("duration_seconds"), F.col("total_trips")).alias(
            "avg_duration_mins"
        ),
    )


def build_yellow_hourly(hourly_totals_df: DataFrame) -> DataFrame:
    """Build the hourly summary from the output of ``aggregate_hourly_totals``."""
    return hourly_totals_df.select(
        "pickup_date",
        "pickup_hour",
        "total_trips",
        rounded_mean("total_cents", "total_trips").alias("avg_fare"),
        to_dollars("total_cents").alias("total_revenue"),
    )


def aggregate_booked_metrics(trips_df: DataFrame, *keys: str) -> DataFrame:
    """Compute rounded metrics per group of valid booked trips; ``avg_fare`` is base fare only."""
    return trips_df.groupBy(*keys).agg(
        F.count("*").alias("total_trips"),
        rounded_mean_of("trip_distance").alias("avg_distance_miles"),
        rounded_mean_of("fare_amount").alias("avg_fare"),
        rounded_mean_of("tip_amount").alias("avg_tip"),
        to_dollars(sum_as_cents("total_amount")).alias("total_revenue"),
        _mean_minutes(F.sum("duration_seconds"), F.count("*")).alias(
            "avg_duration_mins"
        ),
    )


def with_weather(daily_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Left join weather by date. Unmatched days get nulls; multiple matches duplicate the day."""
    return daily_df.join(weather_df, "pickup_date", "left")


def _mean_minutes(total_seconds: Column, trip_count: Column) -> Column:
    return rounded_mean(total_seconds * 100, trip_count * 60)


DAILY_SUMMARY_SQL = """
SELECT pickup_date, month(pickup_date)::INT AS pickup_month, count(*) AS total_trips,
       round(sum(round(trip_distance * 100)) / count(*)) / 100 AS avg_distance_miles,
       round(sum(cents) / count(*)) / 100 AS avg_fare,
       sum(cents) / 100 AS total_revenue,
       round(100 * sum(seconds) / (60 * count(*))) / 100 AS avg_duration_mins
FROM ({trips}) GROUP BY pickup_date
"""

HOURLY_SUMMARY_SQL = """
SELECT pickup_date, pickup_hour, count(*) AS total_trips,
       round(sum(cents) / count(*)) / 100 AS avg_fare, sum(cents) / 100 AS total_revenue
FROM ({trips}) GROUP BY pickup_date, pickup_hour
"""

BOOKED_METRICS_SQL = """
SELECT {keys}, count(*) AS total_trips,
       round(sum(round(trip_distance * 100)) / count(*)) / 100 AS avg_distance_miles,
       round(sum(round(fare_amount * 100)) / count(fare_amount)) / 100 AS avg_fare,
       round(sum(round(tip_amount * 100)) / count(tip_amount)) / 100 AS avg_tip,
       sum(cents) / 100 AS total_revenue,
       round(100 * sum(seconds) / (60 * count(*))) / 100 AS avg_duration_mins
FROM ({trips}) GROUP BY {keys}
"""
