"""Raw booked trips, partitioned by pickup date as ``year=YYYY/month=MM/day=DD``."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.clock import day_partition_columns, is_on_dates
from curbside.schemas import BOOKED_TRIP, DAY_FOLDER, LONG, record
from curbside.sources.month_archive import MonthArchive
from curbside.sources.tables import StoredTable
from curbside.workspace import run_concurrently, temporary_table

_PARTITIONED_TRIP = record(BOOKED_TRIP, DAY_FOLDER)
# Daily files exported through pandas store all integers as int64.
_DAY_FILE_READ_SCHEMA = record(
    _PARTITIONED_TRIP, passenger_count=LONG, payment_type=LONG
)


def with_day_folder(trips: DataFrame) -> DataFrame:
    """Select the twelve trip columns and append the year, month and day partition columns."""
    return trips.select(*BOOKED_TRIP.names).withColumns(
        day_partition_columns("pickup_datetime")
    )


def pickup_date() -> Column:
    """Return a trip's expected partition date as ``folder_date``; null for the undated folder."""
    return F.col("pickup_datetime").cast("date").alias("folder_date")


def folder_date() -> Column:
    """Return the date of the partition a trip was read from; null for the undated folder."""
    return F.make_date(*DAY_FOLDER.names).alias("folder_date")


class TripFolders:
    """Trip storage: daily partitions, a folder for undated trips, and a compacted monthly archive.

    All timestamps are ``timestamp_ntz``, which Parquet stores as microseconds.
    """

    def __init__(
        self, spark: SparkSession, path: str, undated_path: str, archive_path: str
    ):
        self.spark = spark
        self.path = path
        self.days = StoredTable(
            spark,
            path,
            _PARTITIONED_TRIP,
            DAY_FOLDER.names,
            sort_by="trip_id",
            file_schema=_DAY_FILE_READ_SCHEMA,
        )
        self.undated = StoredTable(spark, undated_path, BOOKED_TRIP)
        self.archive = MonthArchive(self.days, archive_path)

    def read(self) -> DataFrame:
        """Read all trips with their partition columns; fails if the daily table is missing."""
        dated_source = self.days if self.archive.is_empty() else self.archive
        return self._with_undated(dated_source.read())

    def read_or_empty(self) -> DataFrame:
        """Read all trips, treating tables that do not exist yet as empty."""
        return (
            self.read()
            if self.days.exists()
            else self._with_undated(self.archive.read())
        )

    def read_days(self, start_date: date, end_date: date) -> DataFrame:
        """Read trips in an inclusive date range without scanning other daily partitions."""
        return self.archive.read(
            [start_date + timedelta(n) for n in range((end_date - start_date).days + 1)]
        )

    def read_folders_of(self, trips: DataFrame) -> DataFrame:
        """Read the existing rows of the partitions that ``trips`` belong to."""
        dates = _collect_pickup_dates(trips)
        dated = self.archive.read(dates - {None})
        return self._with_undated(dated) if None in dates else dated

    def replace_days(self, trips: DataFrame) -> None:
        """Overwrite only the partitions for the pickup dates in ``trips``.

        Compacted dates are replaced in the archive, where the replacement is atomic.
        """
        dated = with_day_folder(trips.where(_has_pickup_time()))
        if not self.archive.is_empty():
            if archived_dates := self.archive.holds(_collect_pickup_dates(dated)):
                is_archived = is_on_dates("pickup_datetime", archived_dates)
                self.archive.supersede(archived_dates, dated.where(is_archived))
                dated = dated.where(~is_archived)
        self.days.replace_partitions(dated)

    def replace_undated(self, trips: DataFrame) -> None:
        """Overwrite the undated folder with the ``trips`` that have no pickup time."""
        self.undated.replace(_filter_undated(trips))

    def store(self, trips: DataFrame) -> None:
        """Overwrite all stored data with ``trips``, clearing dates absent from the input."""
        existing_dates = self.archive.dates()
        run_concurrently(
            self.spark,
            lambda: self.replace_days(trips),
            lambda: self.replace_undated(trips),
        )
        if existing_dates:
            self.archive.supersede(existing_dates - _collect_pickup_dates(trips))

    def missing(self, trips: DataFrame, among: Column) -> DataFrame:
        """Return trips not yet in their partition, checking only stored rows matching ``among``."""
        existing_ids = self.read_folders_of(trips).where(among).select("trip_id")
        return trips.join(existing_ids, "trip_id", "left_anti")

    def add(self, trips: DataFrame) -> None:
        """Append ``trips`` to their partitions."""
        run_concurrently(
            self.spark,
            lambda: self.days.append(with_day_folder(trips.where(_has_pickup_time()))),
            lambda: self.undated.append(_filter_undated(trips)),
        )

    def add_missing(self, trips: DataFrame, among: Column) -> None:
        """Append only the trips returned by ``missing``, so retries are idempotent."""
        with temporary_table(self.missing(trips, among)) as new_trips:
            self.add(new_trips)

    def _with_undated(self, dated: DataFrame) -> DataFrame:
        return dated.unionByName(self.undated.read_or_empty(), allowMissingColumns=True)


def _collect_pickup_dates(trips: DataFrame) -> set[date | None]:
    return {day for (day,) in trips.select(pickup_date()).distinct().collect()}


def _has_pickup_time() -> Column:
    return F.col("pickup_datetime").isNotNull()


def _filter_undated(trips: DataFrame) -> DataFrame:
    return trips.where(~_has_pickup_time()).hint("rebalance")
