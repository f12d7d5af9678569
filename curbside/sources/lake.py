"""Storage layout of the data lake."""

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from curbside import schemas
from curbside.sources.catalog import Catalog
from curbside.sources.meter_folder import MeterFolder
from curbside.sources.operational import ParquetTripTable
from curbside.sources.tables import StoredTable
from curbside.sources.trip_folders import TripFolders
from curbside.sources.weather_folder import WeatherFolder
from curbside.workspace import new_temp_path, run_concurrently

DEFAULT_DATABASE = "curbside"


class Lake:
    """The datasets under one root path, and the SQL database that catalogs the summary tables.

    Raw source paths can be overridden for data stored outside the root.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str = DEFAULT_DATABASE,
        *,
        yellow_path: str | None = None,
        booked_path: str | None = None,
        weather_path: str | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.catalog = Catalog(spark, database, self.path("catalog"))

        self.landed_batches = self.table(
            "landing/booking_batches", schemas.BOOKING_BATCH
        )
        self.landed_payloads = self.table(
            "landing/weather_payloads", schemas.LANDED_PAYLOAD
        )
        self.landed_changes = self.table(
            "landing/booked_changes", schemas.BOOKED_CHANGE
        )
        self.landed_trips = self.table("landing/booked_trips", schemas.BOOKED_TRIP)
        self.landed_records = self.table("landing/meter_records", schemas.METER_RECORD)
        self.operational = ParquetTripTable(spark, self.path("operational/taxi_trips"))

        self.yellow = MeterFolder(
            spark,
            yellow_path or self.path("raw/yellow_taxi"),
            self.path("raw/yellow_deliveries"),
        )
        self.booked = TripFolders(
            spark,
            booked_path or self.path("raw/rds_trips"),
            self.path("raw/undated"),
            self.path("raw/rds_trips_by_month"),
        )
        self.weather = WeatherFolder(spark, weather_path or self.path("raw/weather"))
        self.rejected_payloads = self.table(
            "quarantine/weather_payloads", schemas.REJECTED_PAYLOAD
        )

        self.daily = self.summary(
            "yellow_taxi_daily", schemas.YELLOW_DAILY, "pickup_month"
        )
        self.hourly = self.summary(
            "yellow_taxi_hourly", schemas.YELLOW_HOURLY, "pickup_date"
        )
        self.trips_with_weather = self.summary(
            "rds_trips_with_weather", schemas.TRIPS_WITH_WEATHER, "pickup_date"
        )
        self.summary_tables = (self.daily, self.hourly, self.trips_with_weather)

    @classmethod
    def scratch(cls, spark: SparkSession, **source_paths: str) -> "Lake":
        """Create an empty temporary lake with its own database in the session's shared folder."""
        root = new_temp_path(spark, "lake")
        return cls(spark, root, f"{DEFAULT_DATABASE}_{root[-12:]}", **source_paths)

    def path(self, relative_path: str) -> str:
        return f"{self.root}/{relative_path}"

    def table(
        self, relative_path: str, schema: StructType, *partition_by: str
    ) -> StoredTable:
        """Return a table that supports partitions of any size."""
        return StoredTable(self.spark, self.path(relative_path), schema, partition_by)

    def summary(self, name: str, schema: StructType, *partition_by: str) -> StoredTable:
        """Return a summary table under ``processed``, with few rows per partition."""
        path = self.path(f"processed/{name}")
        return StoredTable(self.spark, path, schema, partition_by, summary=True)

    def register_tables(self) -> list[str]:
        """Register or refresh all tables under ``processed`` and return their SQL names.

        The three summary tables have declared schemas, so they are registered even when empty.
        """
        existing = [table for table in self.summary_tables if table.exists()]
        run_concurrently(
            self.spark, *(partial(self.catalog.register, table) for table in existing)
        )
        crawled_names = self.catalog.crawl(
            self.path("processed"), [table.name for table in existing]
        )
        return [*map(self.catalog.name_of, existing), *crawled_names]
