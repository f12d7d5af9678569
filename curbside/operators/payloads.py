"""Parse nested weather API responses into flat readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.clock import to_business_time, business_date
from curbside.functions.json_text import with_json_object
from curbside.operators.weather_files import (
    JSON_INTEGER_SQL,
    JSON_NUMBER_SQL,
    JSON_OBJECT_SQL,
)
from curbside.schemas import LANDED_PAYLOAD, PAYLOAD_BODY, REJECTED_PAYLOAD

DEFAULT_CITY = "New York"


def parse_payloads(payloads_df: DataFrame, city: str = DEFAULT_CITY) -> DataFrame:
    """Flatten each payload into the twelve weather fields, recording any error in ``problem``.

    ``problem`` is ``no_body``, ``malformed``, or ``bad_<field>`` for the first required field that
    is missing or has the wrong type. Visibility, rain and snow are optional and default to zero.
    Only invalid payloads keep their ``body``, to avoid carrying large strings past the scan.
    """
    payload = F.col("payload")
    primary_weather = F.get(payload["weather"], 0)
    visibility = F.when(
        payload["visibility"] % 1 == 0, payload["visibility"].try_cast("int")
    )
    required_fields = {
        "temperature_f": payload["main"]["temp"],
        "feels_like_f": payload["main"]["feels_like"],
        "humidity_pct": payload["main"]["humidity"],
        "weather_condition": primary_weather["main"],
        "weather_description": primary_weather["description"],
        "wind_speed_mph": payload["wind"]["speed"],
    }
    rejection_reason = F.coalesce(
        F.when(F.col("body").isNull(), "no_body"),
        F.when(payload.isNull(), "malformed"),
        *(
            F.when(value.isNull(), f"bad_{name}")
            for name, value in required_fields.items()
        ),
    )
    flattened_df = with_json_object(
        payloads_df, "body", PAYLOAD_BODY, "payload"
    ).select(
        *LANDED_PAYLOAD.names,
        business_date("fetched_at").alias("business_date"),
        business_date("fetched_at").cast("string").alias("date"),
        F.substring_index(to_business_time("fetched_at").cast("string"), ".", 1).alias(
            "timestamp"
        ),
        F.lit(city).alias("city"),
        *(value.alias(name) for name, value in required_fields.items()),
        F.coalesce(visibility, F.lit(0)).alias("visibility_meters"),
        F.coalesce(payload["rain"]["1h"], F.lit(0.0)).alias("rain_1h_mm"),
        F.coalesce(payload["snow"]["1h"], F.lit(0.0)).alias("snow_1h_mm"),
        rejection_reason.alias("problem"),
    )
    return flattened_df.withColumn(
        "body", F.when(F.col("problem").isNotNull(), F.col("body"))
    )


def filter_valid_readings(parsed_df: DataFrame) -> DataFrame:
    """Return the valid readings from ``parse_payloads``, without deduplicating them."""
    return parsed_df.filter(F.col("problem").isNull()).drop("problem", "body")


def filter_invalid_payloads(parsed_df: DataFrame) -> DataFrame:
    """Return the distinct raw payloads rejected by ``parse_payloads``, with their ``problem``."""
    return (
        parsed_df.filter(F.col("problem").isNotNull())
        .select(*REJECTED_PAYLOAD.names)
        .distinct()
    )


def latest_per_business_date(readings_df: DataFrame) -> DataFrame:
    """Return the latest reading for each business date, breaking ties by highest ``fetch_id``."""
    value_cols = [name for name in readings_df.columns if name != "business_date"]
    latest_reading = F.max_by(F.struct(*value_cols), F.struct("fetched_at", "fetch_id"))
    return (
        readings_df.groupBy("business_date")
        .agg(latest_reading.alias("reading"))
        .select("business_date", "reading.*")
    )


PARSED_PAYLOADS_SQL = f"""
SELECT DISTINCT fetch_id, fetched_at,
       (fetched_at + INTERVAL 330 MINUTE)::DATE - 1 AS business_date,
       strftime(business_date, '%Y-%m-%d') AS date,
       strftime(fetched_at + INTERVAL 330 MINUTE, '%Y-%m-%d %H:%M:%S') AS "timestamp",
       '{DEFAULT_CITY}' AS city,
       {JSON_NUMBER_SQL.format("main.temp")} AS temperature_f,
       {JSON_NUMBER_SQL.format("main.feels_like")} AS feels_like_f,
       {JSON_INTEGER_SQL.format("main.humidity")} AS humidity_pct,
       doc ->> '$.weather[0].main' AS weather_condition,
       doc ->> '$.weather[0].description' AS weather_description,
       {JSON_NUMBER_SQL.format("wind.speed")} AS wind_speed_mph,
       coalesce(CASE WHEN {JSON_NUMBER_SQL.format("visibility")} % 1 = 0
                     THEN try_cast(doc ->> '$.visibility' AS INT) END, 0) AS visibility_meters,
       coalesce({JSON_NUMBER_SQL.format("rain.1h")}, 0) AS rain_1h_mm,
       coalesce({JSON_NUMBER_SQL.format("snow.1h")}, 0) AS snow_1h_mm,
       CASE WHEN body IS NULL THEN 'no_body' WHEN doc IS NULL THEN 'malformed'
            WHEN temperature_f IS NULL THEN 'bad_temperature_f'
            WHEN feels_like_f IS NULL THEN 'bad_feels_like_f'
            WHEN humidity_pct IS NULL THEN 'bad_humidity_pct'
            WHEN json_type(doc, '$.weather[0].main') IS DISTINCT FROM 'VARCHAR'
                THEN 'bad_weather_condition'
            WHEN json_type(doc, '$.weather[0].description') IS DISTINCT FROM 'VARCHAR'
                THEN 'bad_weather_description'
            WHEN wind_speed_mph IS NULL THEN 'bad_wind_speed_mph' END AS problem
FROM (SELECT *, {JSON_OBJECT_SQL} AS doc FROM weather_payloads)
"""

VALID_READINGS_SQL = f"SELECT * FROM ({PARSED_PAYLOADS_SQL}) WHERE problem IS NULL"

LATEST_READINGS_SQL = f"""
SELECT * FROM ({VALID_READINGS_SQL})
QUALIFY row_number() OVER (PARTITION BY business_date ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""
