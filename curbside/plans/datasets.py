"""Cleaned and aggregated datasets computed directly from a snapshot directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators import summaries
from curbside.operators.trips import (
    VALID_BOOKED_SQL,
    VALID_YELLOW_SQL,
    clean_booked_trips,
    clean_yellow_trips,
)
from curbside.operators.weather_files import (
    DATED_WEATHER_SQL,
    select_dated_weather,
    parse_weather_files,
)
from curbside.schemas import BOOKED_TRIP, METER_RECORD
from curbside.sources.snapshots import load


def distinct_meter_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return meter records with exact duplicates removed, without filtering invalid rows."""
    return load(spark, data_dir, "yellow_trips").distinct()


def yellow_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned yellow taxi trips with pickup date, hour, month and trip duration."""
    return clean_yellow_trips(load(spark, data_dir, "yellow_trips")).select(
        *METER_RECORD.names,
        "pickup_date",
        "pickup_hour",
        F.month("pickup_date").alias("pickup_month"),
        _duration_mins(),
    )


def booked_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned booked trips with pickup date, hour and trip duration."""
    return clean_booked_trips(load(spark, data_dir, "booked_trips")).select(
        *BOOKED_TRIP.names, "pickup_date", "pickup_hour", _duration_mins()
    )


def yellow_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yellow taxi trip count, revenue and averages by pickup date."""
    trips_df = clean_yellow_trips(load(spark, data_dir, "yellow_trips"))
    return summaries.yellow_daily(summaries.aggregate_totals(trips_df, "pickup_date"))


def yellow_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yellow taxi trip count, revenue and average total by pickup date and hour."""
    trips_df = clean_yellow_trips(load(spark, data_dir, "yellow_trips"))
    return summaries.build_yellow_hourly(summaries.aggregate_hourly_totals(trips_df))


def booked_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate booked trip count, revenue and averages by pickup date."""
    trips_df = clean_booked_trips(load(spark, data_dir, "booked_trips"))
    return summaries.aggregate_booked_metrics(trips_df, "pickup_date")


def clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather columns to join to trips, for every file that has a date."""
    return select_dated_weather(
        parse_weather_files(load(spark, data_dir, "weather_files"))
    )


def trips_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join daily booked trip metrics to weather, keeping dates with no weather data."""
    return summaries.with_weather(
        booked_daily(spark, data_dir), clean_weather(spark, data_dir)
    )


def _duration_mins() -> Column:
    return (F.col("duration_seconds") / 60).alias("trip_duration_mins")


DISTINCT_METER_RECORDS_SQL = "SELECT DISTINCT * FROM yellow_trips"

YELLOW_CLEAN_TRIPS_SQL = f"""
SELECT {", ".join(METER_RECORD.names)}, pickup_date, pickup_hour,
       month(pickup_date)::INT AS pickup_month, seconds / 60 AS trip_duration_mins
FROM ({VALID_YELLOW_SQL})
"""

BOOKED_CLEAN_TRIPS_SQL = f"""
SELECT {", ".join(BOOKED_TRIP.names)}, pickup_date, pickup_hour, seconds / 60 AS trip_duration_mins
FROM ({VALID_BOOKED_SQL})
"""

YELLOW_DAILY_SQL = summaries.DAILY_SUMMARY_SQL.format(trips=VALID_YELLOW_SQL)
YELLOW_HOURLY_SQL = summaries.HOURLY_SUMMARY_SQL.format(trips=VALID_YELLOW_SQL)
BOOKED_DAILY_SQL = summaries.BOOKED_METRICS_SQL.format(
    trips=VALID_BOOKED_SQL, keys="pickup_date"
)

TRIPS_WITH_WEATHER_SQL = f"""
SELECT * FROM ({BOOKED_DAILY_SQL}) LEFT JOIN ({DATED_WEATHER_SQL}) USING (pickup_date)
"""
