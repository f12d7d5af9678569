"""Load booked trips into the operational table and extract them to daily lake partitions."""

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.errors import ReconciliationError
from curbside.functions.checksums import checksum_agg
from curbside.functions.clock import (
    is_between_dates,
    get_business_date,
    day_partition_path,
    day_folder_of,
    day_partition_columns,
    is_on_dates,
)
from curbside.functions.money import exact_sum_of
from curbside.operators.summaries import BOOKED_METRICS_SQL, aggregate_booked_metrics
from curbside.operators.trips import VALID_BOOKED_SQL, clean_booked_trips
from curbside.schemas import BOOKED_TRIP
from curbside.sources.lake import Lake
from curbside.sources.snapshots import load
from curbside.sources.trip_folders import folder_date, pickup_date
from curbside.workspace import checkpoint_dataframe, temporary_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractReport:
    """Result of a daily extract. ``path`` is ``None`` if the day had no trips."""

    business_date: date
    row_count: int
    path: str | None


def extract_day(lake: Lake, trips: DataFrame, run_time: datetime) -> ExtractReport:
    """Extract the raw trips for the run's business date to that date's partition.

    ``trips`` is the operational table; for a database source, the date filter is pushed down.
    A rerun overwrites the partition. Nothing is written if the date has no trips.
    """
    business_date = get_business_date(run_time)
    day_df = checkpoint_dataframe(
        trips.filter(is_between_dates("pickup_datetime", business_date, business_date))
    )
    row_count = day_df.count()
    if row_count:
        lake.booked.replace_days(day_df)
    path = f"{lake.booked.path}/{day_folder_of(business_date)}" if row_count else None
    log.info("extracted %d trips of %s to %s", row_count, business_date, path)
    return ExtractReport(business_date, row_count, path)


def backfill(lake: Lake, trips: DataFrame) -> DataFrame:
    """Export the full operational table in one job and return statistics per written partition.

    The source is read once, so it can safely change during the backfill. Partitions are
    overwritten, and those no longer in the source are emptied, so an interrupted backfill can be
    rerun. Raises ``ReconciliationError`` if a partition's row count does not match the source.
    """
    with temporary_table(trips) as source_df:
        lake.booked.store(source_df)
        by_partition = lake.booked.read().groupBy(folder_date())
        actual_df = by_partition.agg(
            F.count("*").alias("row_count"),
            F.min("trip_id").alias("min_trip_id"),
            F.max("trip_id").alias("max_trip_id"),
            F.max("pickup_datetime").alias("last_pickup"),
            exact_sum_of("total_amount").alias("total_amount"),
        )
        expected_df = source_df.groupBy(pickup_date()).agg(
            F.count("*").alias("source_rows")
        )
        stats_df = checkpoint_dataframe(
            _with_folder_name(actual_df).join(
                _with_folder_name(expected_df), "folder", "full"
            )
        )
    if mismatch := stats_df.filter("NOT source_rows <=> row_count").first():
        raise ReconciliationError(
            f"{mismatch.folder} holds {mismatch.row_count or 0} rows, the source {mismatch.source_rows or 0}"
        )
    return stats_df.drop("source_rows")


def repair_days(lake: Lake, trips: DataFrame) -> DataFrame:
    """Re-extract and list the partitions that differ from the operational table.

    Row counts and checksums detect missed runs, late-arriving rows, corrections and rows in the
    wrong partition. Only those two aggregates per partition are shuffled, and matching partitions
    are not rewritten. A partition is emptied if the source no longer has trips for its date.
    """

    def compute_partition_stats(
        df: DataFrame, date_col: Column, suffix: str
    ) -> DataFrame:
        return df.groupBy(F.struct(date_col).alias("key")).agg(
            F.count("*").alias(f"rows_{suffix}"),
            checksum_agg(BOOKED_TRIP.names).alias(f"sum_{suffix}"),
        )

    mismatched_df = checkpoint_dataframe(
        compute_partition_stats(trips, pickup_date(), "after")
        .join(
            compute_partition_stats(
                lake.booked.read_or_empty(), folder_date(), "before"
            ),
            "key",
            "full",
        )
        .filter("NOT (rows_before <=> rows_after AND sum_before <=> sum_after)")
        .select("key.folder_date", "rows_before", "rows_after")
        .fillna(0)
    )
    source_counts = dict(mismatched_df.select("folder_date", "rows_after").collect())
    if stale_dates := [day for day in source_counts if day and source_counts[day]]:
        with temporary_table(
            trips.filter(is_on_dates("pickup_datetime", stale_dates))
        ) as replacement_df:
            lake.booked.replace_days(replacement_df)
    if None in source_counts:
        lake.booked.replace_undated(trips)
    lake.booked.archive.supersede(
        [day for day in source_counts if day and not source_counts[day]]
    )
    log.info("extracted %d folders again", len(source_counts))
    return _with_folder_name(mismatched_df)


def read_hourly_metrics(lake: Lake, first: date, last: date) -> DataFrame:
    """Aggregate booked trips by hour, reading only the partitions from ``first`` to ``last``."""
    trips_df = clean_booked_trips(lake.booked.read_days(first, last))
    return aggregate_booked_metrics(trips_df, "pickup_date", "pickup_hour").drop(
        "avg_distance_miles", "avg_duration_mins"
    )


def latest_run_time(runs_df: DataFrame) -> datetime | None:
    """Return the start time of the latest nightly run, or ``None`` if there are no runs."""
    return runs_df.agg(F.max("started_at")).first()[0]


def booking_batch_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the pending batches to a copy of the operational table and return the result."""
    table = Lake.scratch(spark).operational
    table.create(load(spark, data_dir, "booked_trips"))
    inserted_count = table.append(load(spark, data_dir, "booking_batches"))
    log.info("inserted %d trips", inserted_count)
    return table.read()


def booked_day_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the business date of the latest recorded run and read its partition back."""
    lake = Lake.scratch(spark)
    if run_time := latest_run_time(load(spark, data_dir, "nightly_runs")):
        extract_day(lake, load(spark, data_dir, "booked_trips"), run_time)
    return lake.booked.days.read_or_empty()


def booked_lake_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily partitions from a snapshot's operational table and return their statistics."""
    return backfill(Lake.scratch(spark), load(spark, data_dir, "booked_trips"))


def booked_lake_resync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore a snapshot's daily partitions as is, then repair any that differ from the source."""
    lake = Lake.scratch(spark)
    snapshot_df = load(spark, data_dir, "booked_lake")
    dated_df = snapshot_df.filter("folder_date IS NOT NULL")
    lake.booked.days.append(dated_df.withColumns(day_partition_columns("folder_date")))
    lake.booked.undated.append(snapshot_df.filter("folder_date IS NULL"))
    return repair_days(lake, load(spark, data_dir, "booked_trips"))


def booked_hourly_range(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 12, 20),
    last: date = date(2025, 2, 10),
) -> DataFrame:
    """Write a snapshot's booked trips to daily partitions and aggregate a date range by hour."""
    lake = Lake.scratch(spark)
    lake.booked.replace_days(load(spark, data_dir, "booked_trips"))
    return read_hourly_metrics(lake, first, last)


def _with_folder_name(df: DataFrame) -> DataFrame:
    """Replace ``folder_date`` with a ``folder`` column containing the partition path."""
    return df.select(day_partition_path("folder_date").alias("folder"), "*").drop(
        "folder_date"
    )


LATEST_BUSINESS_DATE_SQL = """
SELECT (max(started_at) + INTERVAL 330 MINUTE)::DATE - 1 FROM nightly_runs
"""

TRIPS_BY_DAY_FOLDER_SQL = """
SELECT *, strftime(pickup_datetime, '%Y') AS year, strftime(pickup_datetime, '%m') AS month,
       strftime(pickup_datetime, '%d') AS day
FROM booked_trips
"""

EXTRACTED_DAY_SQL = f"""
{TRIPS_BY_DAY_FOLDER_SQL} WHERE pickup_datetime::DATE = ({LATEST_BUSINESS_DATE_SQL})
"""

BACKFILLED_FOLDERS_SQL = """
SELECT coalesce(strftime(pickup_datetime, 'year=%Y/month=%m/day=%d'), 'undated') AS folder,
       count(*) AS row_count, min(trip_id) AS min_trip_id, max(trip_id) AS max_trip_id,
       max(pickup_datetime) AS last_pickup, sum(round(total_amount * 100)) / 100 AS total_amount
FROM booked_trips GROUP BY folder
"""

DIFFERING_FOLDERS_SQL = """
SELECT coalesce(strftime(folder_date, 'year=%Y/month=%m/day=%d'), 'undated') AS folder,
       sum(stored)::BIGINT AS rows_before, sum(due)::BIGINT AS rows_after
FROM (
    SELECT * EXCLUDE (is_stored), count(*) FILTER (is_stored) AS stored,
           count(*) FILTER (NOT is_stored) AS due
    FROM (
        SELECT *, true AS is_stored FROM booked_lake
        UNION ALL SELECT *, pickup_datetime::DATE, false FROM booked_trips
    )
    GROUP BY ALL
)
GROUP BY folder HAVING bool_or(stored != due)
"""

HOURLY_RANGE_SQL = f"""
SELECT pickup_date, pickup_hour, total_trips, avg_fare, avg_tip, total_revenue
FROM ({BOOKED_METRICS_SQL.format(trips=VALID_BOOKED_SQL, keys="pickup_date, pickup_hour")})
WHERE pickup_date BETWEEN DATE '2024-12-20' AND DATE '2025-02-10'
"""
