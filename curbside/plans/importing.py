"""Initialize a lake from a snapshot: a directory with one exported Parquet table per input."""

from pyspark.sql import SparkSession

from curbside.sources.lake import Lake
from curbside.sources.snapshots import load, table_path
from curbside.workspace import run_concurrently


def import_snapshot(lake: Lake, data_dir: str) -> None:
    """Load all inputs for a nightly run into a new lake without transforming any rows.

    Fails before writing anything else if the lake already has meter records.
    """
    spark = lake.spark
    lake.yellow.create(load(spark, data_dir, "yellow_trips"))
    run_concurrently(
        spark,
        lambda: _import_day_folders(lake, data_dir),
        lambda: lake.operational.create(load(spark, data_dir, "booked_trips")),
        lambda: lake.landed_batches.append(load(spark, data_dir, "booking_batches")),
        lambda: lake.landed_payloads.append(load(spark, data_dir, "weather_payloads")),
        lambda: lake.landed_changes.append(load(spark, data_dir, "booked_changes")),
    )


def build_raw_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Build a scratch lake with the three raw sources, reading the meter records in place."""
    lake = Lake.scratch(spark, yellow_path=table_path(data_dir, "yellow_trips"))
    _import_day_folders(lake, data_dir)
    return lake


def _import_day_folders(lake: Lake, data_dir: str) -> None:
    run_concurrently(
        lake.spark,
        lambda: lake.booked.store(load(lake.spark, data_dir, "booked_trips")),
        lambda: lake.weather.import_files(load(lake.spark, data_dir, "weather_files")),
    )
