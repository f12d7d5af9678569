"""Fact table of all valid trips, enriched with zones and weather for ad-hoc SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators.trips import (
    VALID_BOOKED_SQL,
    VALID_YELLOW_SQL,
    YELLOW_TIMES,
    clean_booked_trips,
    clean_yellow_trips,
)
from curbside.operators.weather_files import (
    WEATHER_BY_DAY_SQL,
    deduplicate_weather_by_day,
)
from curbside.schemas import DATE, DOUBLE, INT, LONG, TEXT, TIME, record
from curbside.sources.lake import Lake
from curbside.sources.snapshots import load
from curbside.workspace import materialize, temporary_table

_TRIP = record(
    source=TEXT,
    trip_id=LONG,
    pickup_date=DATE,
    pickup_datetime=TIME,
    duration_seconds=LONG,
    passenger_count=INT,
    trip_distance=DOUBLE,
    payment_type=INT,
    fare_amount=DOUBLE,
    tip_amount=DOUBLE,
    total_amount=DOUBLE,
    pickup_location_id=LONG,
    dropoff_location_id=LONG,
)
TRIP_FACT = record(
    _TRIP,
    pickup_borough=TEXT,
    pickup_zone=TEXT,
    dropoff_borough=TEXT,
    dropoff_zone=TEXT,
    temperature_f=DOUBLE,
    weather_condition=TEXT,
    rain_1h_mm=DOUBLE,
    snow_1h_mm=DOUBLE,
)


def union_valid_trips(yellow_trips: DataFrame, booked_trips: DataFrame) -> DataFrame:
    """Union valid yellow and booked trips in one schema; yellow trips have a null ``trip_id``."""
    valid_yellow = clean_yellow_trips(yellow_trips).withColumnRenamed(
        YELLOW_TIMES.pickup, "pickup_datetime"
    )
    valid_yellow = valid_yellow.withColumns(
        {"source": F.lit("yellow"), "trip_id": F.lit(None)}
    )
    valid_booked = clean_booked_trips(booked_trips).withColumn(
        "source", F.lit("booked")
    )
    return valid_yellow.select(*_TRIP.names).union(valid_booked.select(*_TRIP.names))


def publish_facts(
    lake: Lake, trips: DataFrame, zones: DataFrame, weather: DataFrame
) -> DataFrame:
    """Overwrite and register ``trip_facts``, partitioned by pickup date, and read it back by name.

    ``zones`` and ``weather`` have one row per join key, so the left joins preserve the row count.
    """
    table = lake.table("processed/trip_facts", TRIP_FACT, "pickup_date")
    # The write counts the dates first, so stage the trips to avoid deduplicating them twice.
    with temporary_table(trips) as facts:
        for prefix in ("pickup", "dropoff"):
            zone_columns = (
                f"{prefix}_location_id",
                f"{prefix}_borough",
                f"{prefix}_zone",
            )
            zone_lookup = zones.select("location_id", "borough", "zone_name").toDF(
                *zone_columns
            )
            facts = facts.join(zone_lookup, zone_columns[0], "left")
        table.replace(facts.join(weather, "pickup_date", "left"))
    lake.catalog.register(table)
    return lake.catalog.read(table)


def trip_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all valid trips from both sources with zone names and daily weather."""
    yellow_trips = load(spark, data_dir, "yellow_trips")
    booked_trips = load(spark, data_dir, "booked_trips")
    weather = materialize(
        deduplicate_weather_by_day(load(spark, data_dir, "weather_files"))
    )
    zones = load(spark, data_dir, "zones")
    return publish_facts(
        Lake.scratch(spark),
        union_valid_trips(yellow_trips, booked_trips),
        zones,
        weather,
    )


TRIP_FACTS_SQL = f"""
SELECT {", ".join(_TRIP.names)}, origin.borough AS pickup_borough, origin.zone_name AS pickup_zone,
       goal.borough AS dropoff_borough, goal.zone_name AS dropoff_zone,
       temperature_f, weather_condition, rain_1h_mm, snow_1h_mm
FROM (
    SELECT * RENAME (seconds AS duration_seconds, tpep_pickup_datetime AS pickup_datetime),
           'yellow' AS source FROM ({VALID_YELLOW_SQL})
    UNION ALL BY NAME
    SELECT * RENAME (seconds AS duration_seconds), 'booked' AS source FROM ({VALID_BOOKED_SQL})
)
LEFT JOIN zones origin ON origin.location_id = pickup_location_id
LEFT JOIN zones goal ON goal.location_id = dropoff_location_id
LEFT JOIN ({WEATHER_BY_DAY_SQL}) USING (pickup_date)
"""
