"""Flat weather records, stored as one JSON object per file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.clock import parse_iso_date
from curbside.functions.json_text import with_json_object
from curbside.schemas import DAY_WEATHER, WEATHER_RECORD


def parse_weather_files(weather_files_df: DataFrame) -> DataFrame:
    """Parse (``file_path``, ``body``) rows, adding the twelve weather fields, a date and a status.

    The status is ``malformed``, ``no_date``, ``bad_date`` or ``ok``; only ``ok`` files can be
    joined to trips. A numeric field of the wrong type becomes null without invalidating the file.
    """
    parsed_df = with_json_object(
        weather_files_df, "body", WEATHER_RECORD, "record", any_value_as_text=True
    )
    status = (
        F.when(F.col("record").isNull(), "malformed")
        .when(F.col("date").isNull(), "no_date")
        .when(F.col("pickup_date").isNull(), "bad_date")
        .otherwise("ok")
    )
    return (
        parsed_df.select("*", "record.*")
        .withColumn("pickup_date", parse_iso_date("date"))
        .withColumn("status", status)
        .drop("record")
    )


def select_dated_weather(records_df: DataFrame) -> DataFrame:
    """Select the join key and weather columns of dated records; unparseable dates are null."""
    return records_df.filter(F.col("date").isNotNull()).select(
        "pickup_date", *DAY_WEATHER.names
    )


def deduplicate_weather_by_day(weather_files_df: DataFrame) -> DataFrame:
    """Return one weather record per date, taken from the file whose path sorts first."""
    return (
        parse_weather_files(weather_files_df)
        .filter(F.col("pickup_date").isNotNull())
        .groupBy("pickup_date")
        .agg(F.min_by(F.struct(*DAY_WEATHER.names), "file_path").alias("weather"))
        .select("pickup_date", "weather.*")
    )


def condition_label() -> Column:
    """Trim and lowercase ``weather_condition``, defaulting to ``unknown`` if null or blank."""
    label = F.lower(F.trim("weather_condition"))
    return F.when(label != "", label).otherwise("unknown")


JSON_OBJECT_SQL = (
    "CASE WHEN json_valid(body) AND regexp_matches(body, '^\\s*[{]') THEN body END"
)
JSON_NUMBER_SQL = """CASE WHEN json_type(doc, '$.{0}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                          THEN try_cast(doc ->> '$.{0}' AS DOUBLE) END"""
JSON_INTEGER_SQL = """CASE WHEN json_type(doc, '$.{0}') IN ('BIGINT', 'UBIGINT')
                           THEN try_cast(doc ->> '$.{0}' AS INT) END"""

PARSED_FILES_SQL = f"""
SELECT file_path,
       doc ->> '$.date' AS date,
       doc ->> '$.timestamp' AS "timestamp",
       doc ->> '$.city' AS city,
       {JSON_NUMBER_SQL.format("temperature_f")} AS temperature_f,
       {JSON_NUMBER_SQL.format("feels_like_f")} AS feels_like_f,
       {JSON_INTEGER_SQL.format("humidity_pct")} AS humidity_pct,
       doc ->> '$.weather_condition' AS weather_condition,
       doc ->> '$.weather_description' AS weather_description,
       {JSON_NUMBER_SQL.format("wind_speed_mph")} AS wind_speed_mph,
       {JSON_INTEGER_SQL.format("visibility_meters")} AS visibility_meters,
       {JSON_NUMBER_SQL.format("rain_1h_mm")} AS rain_1h_mm,
       {JSON_NUMBER_SQL.format("snow_1h_mm")} AS snow_1h_mm,
       CASE WHEN regexp_full_match(date, '\\d\\d\\d\\d-\\d\\d-\\d\\d')
            THEN try_cast(date AS DATE) END AS pickup_date,
       CASE WHEN doc IS NULL THEN 'malformed' WHEN date IS NULL THEN 'no_date'
            WHEN pickup_date IS NULL THEN 'bad_date' ELSE 'ok' END AS status
FROM (SELECT file_path, {JSON_OBJECT_SQL} AS doc FROM weather_files)
"""

DATED_WEATHER_SQL = f"""
SELECT pickup_date, {", ".join(DAY_WEATHER.names)} FROM ({PARSED_FILES_SQL}) WHERE date IS NOT NULL
"""

WEATHER_BY_DAY_SQL = f"""
SELECT * FROM ({PARSED_FILES_SQL}) WHERE pickup_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pickup_date ORDER BY file_path) = 1
"""
