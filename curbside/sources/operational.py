"""Parquet-backed operational table of booked trips, for deployments without a database."""

import uuid
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.schemas import BOOKED_TRIP, LONG, TRIP_VALUES, record
from curbside.sources import files
from curbside.sources.tables import empty_frame

_STORED_TRIP = record(BOOKED_TRIP, batch_id=LONG)
_BATCH_SUMMARY = record(batch_id=LONG, last_id=LONG)
_SUMMARY_PATH = "_summary/batches"


class TripTable(Protocol):
    """Interface that jobs use to access the operational table."""

    def read(self) -> DataFrame:
        """Read all trips with their twelve columns, partitioned for daily or nightly extracts."""

    def read_whole(self) -> DataFrame:
        """Read the same trips as ``read``, partitioned for a full table scan."""

    def append(self, batches: DataFrame) -> int:
        """Insert the batches that are not yet in the table and return the inserted row count.

        Each batch is committed atomically. Rows are assigned new ids and use ``submitted_at``
        as their creation time.
        """


class ParquetTripTable:
    """A ``TripTable`` that writes each append to a new folder, visible only once committed.

    Rows store their ``batch_id``, so committed batches can be derived from the data itself. Ids
    increase across appends but have gaps, like a database sequence. Concurrent writers are not
    supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def create(self, trips: DataFrame) -> None:
        """Initialize the table from ``trips``, preserving ids; fail if it is already loaded."""
        if self._loads():
            raise FileExistsError(self.path)
        self._write(
            trips.select(*BOOKED_TRIP.names, F.lit(None).cast("long").alias("batch_id"))
        )

    def read(self) -> DataFrame:
        return self._stored().drop("batch_id")

    def read_whole(self) -> DataFrame:
        return self.read()

    def append(self, batches: DataFrame) -> int:
        committed_batches = self._finished_batches()
        last_id = committed_batches.agg(F.max("last_id")).first()[0] or 0
        new_trips = batches.join(committed_batches, "batch_id", "left_anti").select(
            (F.monotonically_increasing_id() + (last_id + 1)).alias("trip_id"),
            *TRIP_VALUES.names,
            F.col("submitted_at").alias("created_at"),
            "batch_id",
        )
        return (
            self.spark.read.schema(_STORED_TRIP).parquet(self._write(new_trips)).count()
        )

    def _finished_batches(self) -> DataFrame:
        """Return each committed batch with its maximum trip id.

        Summaries are persisted so that each load is scanned once rather than on every nightly run.
        """
        load_paths = self._loads()
        existing_summaries = set(
            files.list_committed_folders(
                self.spark, f"{self.path}/load-*/{_SUMMARY_PATH}"
            )
        )
        for load_path in load_paths:
            if f"{load_path}/{_SUMMARY_PATH}" not in existing_summaries:
                self._summarize(load_path)
        if not load_paths:
            return empty_frame(self.spark, _BATCH_SUMMARY)
        summary_paths = (f"{load_path}/{_SUMMARY_PATH}" for load_path in load_paths)
        return self.spark.read.schema(_BATCH_SUMMARY).parquet(*summary_paths)

    def _summarize(self, load_path: str) -> None:
        trips = self.spark.read.schema(_STORED_TRIP).parquet(load_path)
        summary_df = trips.groupBy("batch_id").agg(F.max("trip_id").alias("last_id"))
        files.writer_with_success_marker(summary_df).mode("append").parquet(
            f"{load_path}/{_SUMMARY_PATH}"
        )

    def _write(self, df: DataFrame) -> str:
        load_path = f"{self.path}/load-{uuid.uuid4().hex}"
        files.writer_with_success_marker(df.to(_STORED_TRIP)).parquet(load_path)
        self._summarize(load_path)
        return load_path

    def _loads(self) -> list[str]:
        return files.list_committed_folders(self.spark, f"{self.path}/load-*")

    def _stored(self) -> DataFrame:
        load_paths = self._loads()
        if not load_paths:
            return empty_frame(self.spark, _STORED_TRIP)
        return self.spark.read.schema(_STORED_TRIP).parquet(*load_paths)
