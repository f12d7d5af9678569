"""Input tables exported as ``<name>.parquet`` into one folder."""

from pyspark.sql import DataFrame, SparkSession

from curbside import schemas

DECLARED_SCHEMAS = {
    "yellow_trips": schemas.METER_RECORD,
    "booked_trips": schemas.BOOKED_TRIP,
    "booked_lake": schemas.STORED_TRIP,
    "booking_batches": schemas.BOOKING_BATCH,
    "booked_changes": schemas.BOOKED_CHANGE,
    "weather_payloads": schemas.LANDED_PAYLOAD,
    "weather_files": schemas.WEATHER_FILE,
    "nightly_runs": schemas.NIGHTLY_RUN,
    "zones": schemas.ZONE,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the file or folder that holds the table ``name``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(DECLARED_SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with an inferred schema, for deliveries that may have schema drift."""
    return spark.read.parquet(table_path(data_dir, name))
