"""Ingest landed weather payloads into the raw weather folder and backfill the joined table."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from curbside.functions.clock import (
    business_date,
    day_partition_path,
    is_on_business_date,
)
from curbside.operators import payloads as payload_ops
from curbside.operators.payloads import (
    DEFAULT_CITY,
    LATEST_READINGS_SQL,
    VALID_READINGS_SQL,
)
from curbside.operators.weather_files import DATED_WEATHER_SQL, parse_weather_files
from curbside.plans import datasets
from curbside.schemas import BOOKED_DAILY, DAY_WEATHER, WEATHER_RECORD
from curbside.sources.lake import Lake
from curbside.sources.snapshots import load
from curbside.workspace import checkpoint_dataframe, materialize, run_concurrently

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WeatherReport:
    """Date, condition, temperature and path of each ingested day, plus the rejected payload count."""

    days: list[Row]
    rejected: int

    def __str__(self) -> str:
        day_lines = ["{}: {}, {} F, in {}".format(*day) for day in self.days]
        return "\n".join(
            [
                f"{len(day_lines)} days stored, {self.rejected} payloads rejected",
                *day_lines,
            ]
        )


def flatten_payloads(
    lake: Lake, payloads: DataFrame, city: str = DEFAULT_CITY
) -> tuple[DataFrame, int]:
    """Parse payloads once, quarantine invalid ones, and return the readings and rejected count."""
    parsed = checkpoint_dataframe(payload_ops.parse_payloads(payloads, city))
    invalid_payloads = payload_ops.filter_invalid_payloads(parsed)
    rejected_count, _ = run_concurrently(
        lake.spark,
        invalid_payloads.count,
        lambda: lake.rejected_payloads.append_missing(invalid_payloads, "fetch_id"),
    )
    log.info(
        "%d unusable payloads are in %s", rejected_count, lake.rejected_payloads.path
    )
    return payload_ops.filter_valid_readings(parsed), rejected_count


def ingest_weather(
    lake: Lake, payloads: DataFrame, day: date | None = None, city: str = DEFAULT_CITY
) -> WeatherReport:
    """Write the latest valid payload for each business date, or only for ``day`` if given.

    Each ingested day's partition is overwritten. Days without a valid payload are left unchanged.
    """
    if day is not None:
        payloads = payloads.filter(is_on_business_date("fetched_at", day))
    readings, rejected_count = flatten_payloads(lake, payloads, city)
    latest_readings = checkpoint_dataframe(
        payload_ops.latest_per_business_date(readings)
    )
    lake.weather.replace_days(latest_readings)
    path = F.concat(
        F.lit(f"{lake.weather.path}/"), day_partition_path("business_date")
    ).alias("path")
    days = sorted(
        latest_readings.select(
            "date", "weather_condition", "temperature_f", path
        ).collect()
    )
    report = WeatherReport(days, rejected_count)
    log.info("weather: %s", report)
    return report


def repair_weather(
    lake: Lake, weather_records: DataFrame, payloads: DataFrame
) -> DataFrame:
    """Backfill the joined table from landed payloads for days that have no weather file.

    Only the partitions of repaired days are overwritten. Returns every day without a file,
    with a null ``fetch_id`` where no valid payload was available.
    """
    table = lake.trips_with_weather
    unmatched_days = materialize(
        table.read()
        .join(weather_records, "pickup_date", "left_anti")
        .select(*BOOKED_DAILY.names)
    )
    date_matches = business_date("fetched_at") == F.col("pickup_date")
    parsed = payload_ops.parse_payloads(
        payloads.join(unmatched_days, date_matches, "left_semi")
    )
    latest_readings = payload_ops.latest_per_business_date(
        payload_ops.filter_valid_readings(parsed)
    ).select(
        F.col("business_date").alias("pickup_date"), "fetch_id", *DAY_WEATHER.names
    )
    days = checkpoint_dataframe(
        unmatched_days.join(latest_readings, "pickup_date", "left")
    )
    table.replace_partitions(days.filter(F.col("fetch_id").isNotNull()))
    return days.select(
        "pickup_date", "total_trips", "fetch_id", "temperature_f", "weather_condition"
    )


def weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON record per business date from a snapshot's payloads, and read them back."""
    lake = Lake.scratch(spark)
    ingest_weather(lake, load(spark, data_dir, "weather_payloads"))
    return lake.weather.read().select(*WEATHER_RECORD.names)


def weather_payload_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the full payload history into typed readings, one per valid API response."""
    readings, _ = flatten_payloads(
        Lake.scratch(spark), load(spark, data_dir, "weather_payloads")
    )
    return readings.select("fetch_id", *WEATHER_RECORD.names).distinct()


def weather_files_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every weather file with the fixed schema and flag whether it can be joined to trips."""
    folder = Lake.scratch(spark).weather
    folder.import_files(load(spark, data_dir, "weather_files"))
    return folder.read()


def booked_weather_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a snapshot's joined table, backfill its weather, and list days with no weather file."""
    lake = Lake.scratch(spark)
    lake.trips_with_weather.replace(datasets.trips_with_weather(spark, data_dir))
    weather_records = parse_weather_files(load(spark, data_dir, "weather_files"))
    return repair_weather(
        lake, weather_records, load(spark, data_dir, "weather_payloads")
    )


_RECORD_COLUMNS = ", ".join(f'"{name}"' for name in WEATHER_RECORD.names)

INGESTED_WEATHER_SQL = f"SELECT {_RECORD_COLUMNS} FROM ({LATEST_READINGS_SQL})"
FLAT_PAYLOADS_SQL = f"SELECT fetch_id, {_RECORD_COLUMNS} FROM ({VALID_READINGS_SQL})"

REPAIRED_DAYS_SQL = f"""
SELECT pickup_date, total_trips, fetch_id, temperature_f, weather_condition
FROM ({datasets.BOOKED_DAILY_SQL}) ANTI JOIN ({DATED_WEATHER_SQL}) USING (pickup_date)
LEFT JOIN ({LATEST_READINGS_SQL}) ON business_date = pickup_date
"""
