"""Analytics over all weather API readings, rather than the single reading stored per day."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators.asof import asof_join
from curbside.operators.payloads import (
    VALID_READINGS_SQL,
    parse_payloads,
    filter_valid_readings,
)
from curbside.operators.trips import VALID_BOOKED_SQL, clean_booked_trips
from curbside.sources.snapshots import load


def with_latest_reading(
    trips: DataFrame, readings: DataFrame, max_age: timedelta = timedelta(hours=6)
) -> DataFrame:
    """As-of join each trip to the latest weather reading within ``max_age`` before its pickup."""
    return asof_join(
        trips.select("trip_id", "pickup_datetime"),
        readings.select("fetch_id", "fetched_at", "temperature_f", "weather_condition"),
        event_time="pickup_datetime",
        reading_time="fetched_at",
        tie_break="fetch_id",
        max_age=max_age,
    )


def summarize_readings(readings: DataFrame) -> DataFrame:
    """Aggregate daily temperatures, max wind, rain or snow readings and most frequent condition."""
    distinct_readings = readings.select(
        "fetch_id",
        F.col("fetched_at").cast("date").alias("reading_date"),
        "weather_condition",
        "temperature_f",
        "wind_speed_mph",
        ((F.col("rain_1h_mm") > 0) | (F.col("snow_1h_mm") > 0)).alias("wet"),
    ).distinct()
    by_condition = distinct_readings.groupBy("reading_date", "weather_condition").agg(
        F.count("*").alias("calls"),
        F.min("temperature_f").alias("coldest"),
        F.sum("temperature_f").alias("degrees"),
        F.max("temperature_f").alias("warmest"),
        F.max("wind_speed_mph").alias("wind"),
        F.count_if("wet").alias("wet_calls"),
    )
    most_frequent_condition = F.min(F.struct(-F.col("calls"), "weather_condition"))[
        "weather_condition"
    ]
    return by_condition.groupBy("reading_date").agg(
        F.sum("calls").alias("readings"),
        F.min("coldest").alias("min_temp_f"),
        (F.sum("degrees") / F.sum("calls")).alias("avg_temp_f"),
        F.max("warmest").alias("max_temp_f"),
        F.max("wind").alias("max_wind_mph"),
        F.sum("wet_calls").alias("wet_readings"),
        most_frequent_condition.alias("main_condition"),
    )


def trip_weather_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid booked trip with the latest reading from the six hours before pickup."""
    readings = filter_valid_readings(
        parse_payloads(load(spark, data_dir, "weather_payloads"))
    )
    return with_latest_reading(
        clean_booked_trips(load(spark, data_dir, "booked_trips")), readings
    )


def weather_daily_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily weather summary built from all valid readings."""
    return summarize_readings(
        filter_valid_readings(parse_payloads(load(spark, data_dir, "weather_payloads")))
    )


TRIPS_WITH_LATEST_READING_SQL = f"""
WITH readings AS (
    SELECT * FROM ({VALID_READINGS_SQL})
    QUALIFY row_number() OVER (PARTITION BY fetched_at ORDER BY fetch_id DESC) = 1
), trips AS (SELECT trip_id, pickup_datetime FROM ({VALID_BOOKED_SQL})),
matched AS (
    SELECT trip_id, fetch_id, fetched_at, temperature_f, weather_condition
    FROM trips ASOF JOIN readings ON pickup_datetime >= fetched_at
    WHERE pickup_datetime <= fetched_at + INTERVAL 6 HOUR
)
SELECT * FROM trips LEFT JOIN matched USING (trip_id)
"""

DAILY_READINGS_SQL = f"""
SELECT reading_date, count(*) AS readings, min(temperature_f) AS min_temp_f,
       avg(temperature_f) AS avg_temp_f, max(temperature_f) AS max_temp_f,
       max(wind_speed_mph) AS max_wind_mph,
       count(*) FILTER (rain_1h_mm > 0 OR snow_1h_mm > 0) AS wet_readings,
       first(weather_condition ORDER BY alike DESC, weather_condition) AS main_condition
FROM (
    SELECT *, fetched_at::DATE AS reading_date,
           count(*) OVER (PARTITION BY fetched_at::DATE, weather_condition) AS alike
    FROM ({VALID_READINGS_SQL})
)
GROUP BY reading_date
"""
