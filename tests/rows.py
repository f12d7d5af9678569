"""Factories for test input rows. All values are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbside.schemas import DOUBLE, METER_RECORD, record
from curbside.sources.snapshots import DECLARED_SCHEMAS

Time = str | datetime | None

DRIFTED_METER_RECORD = record(METER_RECORD, passenger_count=DOUBLE, zone_fee=DOUBLE)


def to_datetime(value: Time) -> datetime | None:
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def make_meter_record(
    pickup: Time = "2025-01-05 10:00", seconds: float = 600, **overrides
) -> dict:
    """Build a meter record from valid defaults and any ``overrides``."""
    start = to_datetime(pickup)
    return {
        "vendor_id": 1,
        "tpep_pickup_datetime": start,
        "tpep_dropoff_datetime": start and start + timedelta(seconds=seconds),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "rate_code": 1,
        "store_and_fwd_flag": "N",
        "pickup_location_id": 1,
        "dropoff_location_id": 2,
        "payment_type": 1,
        "fare_amount": 8.0,
        "extra": 0.0,
        "tip_amount": 1.5,
        "tolls_amount": 0.0,
        "surcharge_amount": 0.5,
        "total_amount": 10.0,
    } | overrides


def booked(
    trip_id: int, pickup: Time = "2025-01-05 10:00", seconds: float = 600, **overrides
) -> dict:
    """Build a booked trip from valid defaults and any ``overrides``."""
    start = to_datetime(pickup)
    trip = {
        "trip_id": trip_id,
        "pickup_datetime": start,
        "dropoff_datetime": start and start + timedelta(seconds=seconds),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "fare_amount": 8.0,
        "tip_amount": 1.5,
        "total_amount": 10.0,
        "payment_type": 1,
        "pickup_location_id": 1,
        "dropoff_location_id": 2,
        "created_at": "2025-01-01",
    } | overrides
    return trip | {"created_at": to_datetime(trip["created_at"])}


def make_batched_trip(
    batch_id: int, pickup: Time = "2025-01-05 10:00", **overrides
) -> dict:
    """Build a pending trip in a booking batch."""
    return booked(
        0,
        pickup,
        batch_id=batch_id,
        submitted_at=to_datetime("2025-01-05 21:00"),
        **overrides,
    )


def make_change(change_id: int, trip: dict) -> dict:
    """Build a change log entry that upserts a full trip row."""
    return {
        "change_id": change_id,
        "changed_at": to_datetime("2025-08-01"),
        "is_deleted": False,
        **trip,
    }


def make_cancellation(change_id: int, trip_id: int) -> dict:
    """Build a change log entry that deletes a trip."""
    return make_change(change_id, {"trip_id": trip_id}) | {"is_deleted": True}


def make_payload(
    fetch_id: int, fetched_at: Time, temp: object = 50.0, **overrides
) -> dict:
    """Build a weather API response, applying ``overrides`` to a valid default body."""
    body = {
        "main": {"temp": temp, "feels_like": 48.5, "humidity": 60},
        "weather": [{"main": "Clouds", "description": "patchy cover"}],
        "wind": {"speed": 5.5},
    } | overrides
    return {
        "fetch_id": fetch_id,
        "fetched_at": to_datetime(fetched_at),
        "body": json.dumps(body),
    }


def make_weather_file(day: object, file_path: str | None = None, **overrides) -> dict:
    """Build a weather file record for ``day`` with a pretty-printed JSON body."""
    body = {
        "date": day,
        "timestamp": "2025-01-06 03:30:00",
        "city": "Testville",
        "temperature_f": 40.5,
        "feels_like_f": 38.0,
        "humidity_pct": 70,
        "weather_condition": "Clear",
        "weather_description": "open sky",
        "wind_speed_mph": 3.25,
        "visibility_meters": 10000,
        "rain_1h_mm": 0,
        "snow_1h_mm": 0,
    } | overrides
    return {
        "file_path": file_path or f"weather_{day}.json",
        "body": json.dumps(body, indent=2),
    }


def run(run_id: int, started_at: Time) -> dict:
    """Build a record for a scheduled run of the nightly job."""
    return {
        "run_id": run_id,
        "started_at": to_datetime(started_at),
        "started_by": "schedule",
    }


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from ``rows``, dropping keys not in ``schema``. Missing fields are null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def collect_trip_ids(trips: DataFrame) -> list[int]:
    """Return the sorted trip IDs, including duplicates."""
    return sorted(trip.trip_id for trip in trips.select("trip_id").collect())


def write_file(path: Path, schema: StructType, rows: Iterable[dict]) -> None:
    """Write ``rows`` to a single Parquet file, simulating a non-Spark writer."""
    pq.write_table(_to_arrow_table(schema, rows), path)


def write_snapshot(directory: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write a snapshot directory, creating empty tables for any missing from ``tables``."""
    for name, schema in {
        **DECLARED_SCHEMAS,
        "yellow_arrivals": DRIFTED_METER_RECORD,
    }.items():
        write_file(directory / f"{name}.parquet", schema, tables.get(name, ()))
    return str(directory)


def get_data_file_mtimes(directory: str | Path) -> dict[str, int]:
    """Return the mtime of each data file under ``directory``, keyed by relative path."""
    data_files = (path for path in Path(directory).rglob("[!._]*") if path.is_file())
    return {
        str(path.relative_to(directory)): path.stat().st_mtime_ns for path in data_files
    }


def corrupt_files(directory: str) -> None:
    """Overwrite the data files under ``directory`` with invalid content so that reads fail."""
    for relative_path in get_data_file_mtimes(directory):
        Path(directory, relative_path).write_text("this was a Parquet file")


def _to_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
