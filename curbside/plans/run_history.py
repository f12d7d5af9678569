"""Batch replay of extracts from the nightly job's run history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.clock import (
    to_naive_utc,
    business_date,
    day_partition_path,
    day_partition_columns,
    timestamp_ntz_literal,
)
from curbside.plans.extract import repair_days
from curbside.schemas import LONG, TEXT, TIME, record
from curbside.sources import files
from curbside.sources.lake import Lake
from curbside.sources.snapshots import load
from curbside.sources.tables import empty_frame
from curbside.sources.trip_folders import folder_date
from curbside.workspace import temporary_table

RUN_ORDER = ("started_at", "run_id")

_ADDITION = record(run_id=LONG, started_at=TIME, folder=TEXT, new_trips=LONG)
_COUNTED_ADDITION = record(run_id=LONG, folder=TEXT, new_trips=LONG, folder_trips=LONG)


def replay_extracts(lake: Lake, trips: DataFrame, runs: DataFrame) -> DataFrame:
    """Replay the recorded daily extracts into day partitions and return a summary per run.

    Each run extracts the trips created up to its start time. A later run for the same date
    extracts a superset of those, so only the last run per date needs to be written.
    """
    date_window = Window.partitionBy("business_date").orderBy(*RUN_ORDER)
    runs = runs.withColumn("business_date", business_date("started_at")).withColumns(
        {
            "previous_start": F.lag("started_at").over(date_window),
            "is_last": F.lead("run_id").over(date_window).isNull(),
        }
    )
    created_at = F.col("created_at")
    in_extract = (F.col("pickup_datetime").cast("date") == F.col("business_date")) & (
        created_at <= F.col("started_at")
    )
    lake.booked.replace_days(
        trips.join(runs.filter("is_last"), in_extract, "left_semi")
    )

    # Count each trip in the first run that extracted it; a running sum covers the later runs.
    is_new = in_extract & F.coalesce(created_at > F.col("previous_start"), F.lit(True))
    new_trips = (
        trips.join(runs, is_new).groupBy("run_id").agg(F.count("*").alias("new_trips"))
    )
    extracted_count = F.coalesce(F.sum("new_trips").over(date_window), F.lit(0))
    return runs.join(new_trips, "run_id", "left").select(
        "run_id",
        "business_date",
        extracted_count.alias("trips_extracted"),
        F.when(extracted_count > 0, day_partition_path("business_date")).alias(
            "folder"
        ),
        (F.col("is_last") & (extracted_count > 0)).alias("is_current"),
    )


class IncrementalExtract:
    """Appends trips created since the previous run to their day partitions, however late.

    Each call writes a plan with the missing trip count per partition, appends those trips, and
    commits the partition counts in a record named after the creation time it reached. That time
    is the watermark. If a call fails after writing its plan, the next call completes that plan
    first, using trip ids to skip rows that were already appended.
    """

    def __init__(self, lake: Lake):
        self.lake = lake
        self.spark = lake.spark
        self.path = lake.path("state/incremental_extract")

    def position(self) -> datetime | None:
        """Return the watermark: the creation time up to which all trips are in the lake."""
        return self._latest("until")

    def run(self, trips: DataFrame, run_time: datetime) -> DataFrame:
        """Run one extract, using its UTC timestamp as the run id, and return its history rows."""
        started_at = to_naive_utc(run_time)
        run_id = F.lit(int(f"{started_at:%Y%m%d%H%M%S}"))
        single_run = self.spark.range(1, numPartitions=1).select(
            run_id, timestamp_ntz_literal(started_at)
        )
        self.catch_up(trips, single_run.toDF("run_id", "started_at"))
        return self.history().filter(F.col("run_id") == run_id)

    def catch_up(self, trips: DataFrame, runs: DataFrame) -> None:
        """Process all ``runs`` after the watermark, reading the source once."""
        if (
            planned_watermark := self._latest("planned")
        ) and planned_watermark != self.position():
            with temporary_table(self._due(trips, planned_watermark)) as batch:
                self.lake.booked.add_missing(
                    batch, among=self._after_position("created_at")
                )
                self._conclude(batch, planned_watermark)

        runs = runs.filter(self._after_position("started_at"))
        first_start, last_start = runs.agg(
            F.min("started_at"), F.max("started_at")
        ).first()
        if last_start is None:
            return
        is_new = self._after_position("created_at")
        with (
            temporary_table(self._due(trips, last_start)) as batch,
            temporary_table(
                self.lake.booked.missing(batch, among=is_new)
            ) as missing_trips,
        ):
            self._write(
                "planned", last_start, _additions(missing_trips, runs, first_start)
            )
            self.lake.booked.add(missing_trips)
            self._conclude(batch, last_start)

    def history(self) -> DataFrame:
        """Return the number of trips added and the resulting total, per run and partition."""
        committed_paths = files.list_committed_folders(
            self.spark, f"{self.path}/until-*"
        )
        if not committed_paths:
            return empty_frame(self.spark, _COUNTED_ADDITION)
        return self.spark.read.schema(_COUNTED_ADDITION).parquet(*committed_paths)

    def _conclude(self, batch: DataFrame, reached: datetime) -> None:
        """Commit each run's partition totals: the current count minus what later runs added."""
        date_counts = (
            self.lake.booked.read_folders_of(batch).groupBy(folder_date()).count()
        )
        partition_counts = date_counts.select(
            day_partition_path("folder_date").alias("folder"), "count"
        )
        planned = self.spark.read.schema(_ADDITION).parquet(
            self._folder("planned", reached)
        )
        run_window = Window.partitionBy("folder").orderBy(*RUN_ORDER)
        added_later = F.sum("new_trips").over(
            run_window.rowsBetween(1, Window.unboundedFollowing)
        )
        run_totals = planned.join(partition_counts, "folder").withColumn(
            "folder_trips", F.col("count") - F.zeroifnull(added_later)
        )
        self._write("until", reached, run_totals)

    def _due(self, trips: DataFrame, cutoff: datetime) -> DataFrame:
        within_cutoff = F.col("created_at") <= timestamp_ntz_literal(cutoff)
        return trips.filter(self._after_position("created_at") & within_cutoff)

    def _after_position(self, column: str) -> Column:
        watermark = self.position()
        return (
            F.lit(True)
            if watermark is None
            else F.col(column) > timestamp_ntz_literal(watermark)
        )

    def _write(self, kind: str, reached: datetime, rows: DataFrame) -> None:
        files.writer_with_success_marker(rows).mode("overwrite").parquet(
            self._folder(kind, reached)
        )

    def _folder(self, kind: str, reached: datetime) -> str:
        return f"{self.path}/{kind}-{reached:%Y%m%dT%H%M%S.%f}"

    def _latest(self, kind: str) -> datetime | None:
        committed_paths = files.list_committed_folders(
            self.spark, f"{self.path}/{kind}-*"
        )
        return (
            datetime.fromisoformat(committed_paths[-1].rpartition("-")[2])
            if committed_paths
            else None
        )


def _additions(trips: DataFrame, runs: DataFrame, first_start: datetime) -> DataFrame:
    """Count trips by partition and by the first run at or after their creation time.

    Consecutive run starts define time intervals. Exploding each interval into the dates it covers
    gives the range join a date key, so a trip is compared only with that date's runs. The
    unpartitioned window sorts only the run log, not the trips.
    """
    started_at = F.col("started_at")
    previous_start = F.col("previous_start")
    covered_dates = F.sequence(
        F.coalesce(previous_start, started_at).cast("date"), started_at.cast("date")
    )
    run_intervals = (
        runs.groupBy("started_at")
        .agg(F.min("run_id").alias("run_id"))
        .withColumn(
            "previous_start", F.lag("started_at").over(Window.orderBy("started_at"))
        )
        .withColumn("covered_date", F.explode(covered_dates))
    )
    eligible_at = F.greatest(F.col("created_at"), timestamp_ntz_literal(first_start))
    in_interval = (eligible_at <= started_at) & F.coalesce(
        eligible_at > previous_start, F.lit(True)
    )
    return (
        trips.join(
            run_intervals,
            (eligible_at.cast("date") == F.col("covered_date")) & in_interval,
        )
        .groupBy(
            "run_id",
            "started_at",
            F.col("pickup_datetime").cast("date").alias("pickup_date"),
        )
        .agg(F.count("*").alias("new_trips"))
        .select(
            "run_id",
            "started_at",
            day_partition_path("pickup_date").alias("folder"),
            "new_trips",
        )
    )


def business_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business date and day partition of each run and each weather API call."""
    runs = load(spark, data_dir, "nightly_runs")
    payloads = load(spark, data_dir, "weather_payloads")
    return (
        runs.select(F.lit("run"), "run_id", "started_at")
        .union(payloads.select(F.lit("call"), "fetch_id", "fetched_at").distinct())
        .toDF("kind", "id", "utc_time")
        .withColumn("business_date", business_date("utc_time"))
        .withColumns(day_partition_columns("business_date"))
    )


def booked_extract_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the daily extract for every recorded run and report what each one wrote."""
    trips = load(spark, data_dir, "booked_trips")
    runs = load(spark, data_dir, "nightly_runs")
    return replay_extracts(Lake.scratch(spark), trips, runs)


def booked_lake_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill trips that the recorded extracts missed and return the repaired partitions."""
    lake = Lake.scratch(spark)
    trips = load(spark, data_dir, "booked_trips")
    replay_extracts(lake, trips, load(spark, data_dir, "nightly_runs"))
    return repair_days(lake, trips)


def booked_incremental_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract incrementally by creation time and report additions per recorded run and partition."""
    extract = IncrementalExtract(Lake.scratch(spark))
    extract.catch_up(
        load(spark, data_dir, "booked_trips"), load(spark, data_dir, "nightly_runs")
    )
    return extract.history()


BUSINESS_DATES_SQL = """
SELECT *, (utc_time + INTERVAL 330 MINUTE)::DATE - 1 AS business_date,
       strftime(business_date, '%Y') AS year, strftime(business_date, '%m') AS month,
       strftime(business_date, '%d') AS day
FROM (
    SELECT 'run' AS kind, run_id AS id, started_at AS utc_time FROM nightly_runs
    UNION SELECT 'call', fetch_id, fetched_at FROM weather_payloads
)
"""

REPLAYED_RUNS_SQL = """
WITH counted AS (
    SELECT run_id, started_at, business_date, count(trip_id) AS trips_extracted
    FROM (SELECT *, (started_at + INTERVAL 330 MINUTE)::DATE - 1 AS business_date FROM nightly_runs)
    LEFT JOIN booked_trips ON pickup_datetime::DATE = business_date AND created_at <= started_at
    GROUP BY ALL
)
SELECT run_id, business_date, trips_extracted,
       CASE WHEN trips_extracted > 0 THEN strftime(business_date, 'year=%Y/month=%m/day=%d') END
           AS folder,
       trips_extracted > 0 AND row_number() OVER (
           PARTITION BY business_date, trips_extracted > 0 ORDER BY started_at DESC, run_id DESC
       ) = 1 AS is_current
FROM counted
"""

REPAIRED_FOLDERS_SQL = f"""
SELECT folder, coalesce(max(trips_extracted), 0) AS rows_before, count(*) AS rows_after
FROM (
    SELECT coalesce(strftime(pickup_datetime, 'year=%Y/month=%m/day=%d'), 'undated') AS folder
    FROM booked_trips
)
LEFT JOIN (SELECT * FROM ({REPLAYED_RUNS_SQL}) WHERE is_current) USING (folder)
GROUP BY folder HAVING rows_before != rows_after
"""

INCREMENTAL_ADDITIONS_SQL = """
WITH starts AS (SELECT started_at, min(run_id) AS run_id FROM nightly_runs GROUP BY started_at),
added AS (
    SELECT run_id, started_at, count(*) AS new_trips,
           coalesce(strftime(pickup_datetime, 'year=%Y/month=%m/day=%d'), 'undated') AS folder
    FROM booked_trips ASOF JOIN starts ON created_at <= started_at
    GROUP BY ALL
)
SELECT run_id, folder, new_trips,
       (sum(new_trips) OVER (PARTITION BY folder ORDER BY started_at))::BIGINT AS folder_trips
FROM added
"""
