"""Completeness checks for trips or weather missing from the lake despite successful nightly runs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.clock import SECONDS_PER_DAY, business_date, format_month
from curbside.functions.money import to_cents, to_dollars, overflow_safe_sum
from curbside.operators.calendar import (
    TRIPS_PER_CALENDAR_DAY_SQL,
    trips_per_calendar_day,
)
from curbside.operators.weather_files import DATED_WEATHER_SQL, parse_weather_files
from curbside.sources.snapshots import load

BASELINE_WEEKS = 5
NIGHTLY_RUN_HOUR = 22


def reconcile_extracts(trips: DataFrame, runs: DataFrame) -> DataFrame:
    """Reconcile source trips against those captured by the last extract for each pickup date."""
    last_runs = runs.groupBy(business_date("started_at").alias("pickup_date")).agg(
        F.max("started_at").alias("last_run_at")
    )
    is_missed = F.col("last_run_at").isNull() | (
        F.col("created_at") > F.col("last_run_at")
    )
    missed_cents = F.coalesce(
        overflow_safe_sum(F.when(is_missed, to_cents("total_amount"))), F.lit(0)
    )
    status = (
        F.when(F.col("last_run_at").isNull(), "never_extracted")
        .when(F.col("missed_trips") > 0, "incomplete")
        .otherwise("complete")
    )
    return (
        trips.filter(F.col("pickup_datetime").isNotNull())
        .withColumn("pickup_date", F.col("pickup_datetime").cast("date"))
        .join(last_runs, "pickup_date", "left")
        .groupBy("pickup_date", "last_run_at")
        .agg(
            F.count("*").alias("source_trips"),
            F.count_if(~is_missed).alias("lake_trips"),
            F.count_if(is_missed).alias("missed_trips"),
            to_dollars(missed_cents).alias("missed_amount"),
        )
        .withColumn("status", status)
    )


def compute_entry_lag(trips: DataFrame, run_hour: int = NIGHTLY_RUN_HOUR) -> DataFrame:
    """Count trips per pickup month by how many nights after their scheduled extract they arrived.

    ``captured_share`` is the fraction of the month's trips that the lake would contain if every
    run used a lookback window of that many days.
    """
    pickup_date = F.col("pickup_datetime").cast("date")
    scheduled_run_at = pickup_date.cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.lit(run_hour)
    )
    lag_days = F.timestamp_diff("MICROSECOND", scheduled_run_at, "created_at") / (
        SECONDS_PER_DAY * 1e6
    )
    nights_late = F.greatest(F.ceil(lag_days), F.lit(0)).alias("nights_late")
    month_window = Window.partitionBy("month")
    cumulative_trips = F.sum("trips").over(month_window.orderBy("nights_late"))
    return (
        trips.filter(F.col("pickup_datetime").isNotNull())
        .groupBy(F.trunc(pickup_date, "month").alias("month"), nights_late)
        .agg(F.count("*").alias("trips"))
        .withColumn(
            "captured_share", cumulative_trips / F.sum("trips").over(month_window)
        )
        .withColumn("month", format_month("month"))
    )


def find_weather_gaps(daily_counts: DataFrame, weather_records: DataFrame) -> DataFrame:
    """Find ranges of consecutive days with no weather file (missing) or several (repeated)."""
    file_counts = weather_records.groupBy("pickup_date").agg(
        F.count("*").alias("files")
    )
    problem = F.when(F.col("files").isNull(), "missing").when(
        F.col("files") > 1, "repeated"
    )
    # Gaps and islands: date minus row number is constant within a range of consecutive days.
    row_number = F.row_number().over(
        Window.partitionBy("problem").orderBy("pickup_date")
    )
    return (
        daily_counts.join(file_counts, "pickup_date", "left")
        .withColumn("problem", problem)
        .filter(F.col("problem").isNotNull())
        .withColumn("stretch", F.date_sub("pickup_date", row_number))
        .groupBy("problem", "stretch")
        .agg(
            F.min("pickup_date").alias("first_date"),
            F.max("pickup_date").alias("last_date"),
            F.count("*").alias("days"),
            F.sum("trips").alias("trips_affected"),
        )
        .select("first_date", "last_date", "problem", "days", "trips_affected")
    )


def find_volume_alerts(
    daily_counts: DataFrame, low_ratio: float = 0.5, high_ratio: float = 1.5
) -> DataFrame:
    """Find days whose trip count is far from the same-weekday median of the previous five weeks."""
    weekday_window = Window.partitionBy(F.weekday("pickup_date")).orderBy("pickup_date")
    prior_counts = F.sort_array(
        F.collect_list("trips").over(weekday_window.rowsBetween(-BASELINE_WEEKS, -1))
    )
    baseline = F.when(
        F.size(prior_counts) == BASELINE_WEEKS, F.get(prior_counts, BASELINE_WEEKS // 2)
    )
    trip_count = F.col("trips")
    alert = F.when(trip_count < F.col("baseline") * low_ratio, "low").when(
        trip_count > F.col("baseline") * high_ratio, "high"
    )
    return (
        daily_counts.withColumn("baseline", baseline)
        .withColumn("alert", alert)
        .filter(F.col("alert").isNotNull())
    )


def booked_lake_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which days are complete and which lack trips due to missed runs or late arrivals."""
    return reconcile_extracts(
        load(spark, data_dir, "booked_trips"), load(spark, data_dir, "nightly_runs")
    )


def booked_entry_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late booked trips arrive, to help size the extract's lookback window."""
    return compute_entry_lag(load(spark, data_dir, "booked_trips"))


def weather_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges that cause null weather or duplicate days in the joined table."""
    daily_counts = trips_per_calendar_day(load(spark, data_dir, "booked_trips"))
    return find_weather_gaps(
        daily_counts, parse_weather_files(load(spark, data_dir, "weather_files"))
    )


def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with unusually low or high booked trip volume, including days with no trips."""
    return find_volume_alerts(
        trips_per_calendar_day(load(spark, data_dir, "booked_trips"))
    )


EXTRACT_RECONCILIATION_SQL = """
WITH trips AS (
    SELECT pickup_datetime::DATE AS pickup_date, total_amount, created_at,
           (SELECT max(started_at) FROM nightly_runs
            WHERE (started_at + INTERVAL 330 MINUTE)::DATE - 1 = pickup_datetime::DATE)
               AS last_run_at
    FROM booked_trips WHERE pickup_datetime IS NOT NULL
)
SELECT pickup_date, last_run_at, count(*) AS source_trips,
       count(*) FILTER (created_at <= last_run_at) AS lake_trips,
       source_trips - lake_trips AS missed_trips,
       coalesce(sum(round(total_amount * 100)) FILTER ((created_at <= last_run_at) IS NOT TRUE), 0)
           / 100 AS missed_amount,
       CASE WHEN last_run_at IS NULL THEN 'never_extracted'
            WHEN missed_trips > 0 THEN 'incomplete' ELSE 'complete' END AS status
FROM trips GROUP BY pickup_date, last_run_at
"""

ENTRY_LAG_SQL = """
SELECT month, nights_late, count(*) AS trips, max(captured) AS captured_share
FROM (
    SELECT *, cume_dist() OVER (PARTITION BY month ORDER BY nights_late) AS captured
    FROM (
        SELECT strftime(pickup_datetime, '%Y-%m') AS month,
               greatest(0, created_at::DATE - pickup_datetime::DATE
                           + (created_at::TIME > TIME '22:00')::INT) AS nights_late
        FROM booked_trips WHERE pickup_datetime IS NOT NULL
    )
)
GROUP BY month, nights_late
"""

WEATHER_GAPS_SQL = f"""
WITH days AS (
    SELECT day.pickup_date, trips,
           CASE count(file.pickup_date) WHEN 0 THEN 'missing' WHEN 1 THEN 'fine' ELSE 'repeated' END
               AS problem
    FROM ({TRIPS_PER_CALENDAR_DAY_SQL}) day
    LEFT JOIN ({DATED_WEATHER_SQL}) file ON file.pickup_date = day.pickup_date
    GROUP BY 1, 2
), turns AS (
    SELECT *, problem IS DISTINCT FROM lag(problem) OVER (ORDER BY pickup_date) AS turned FROM days
)
SELECT min(pickup_date) AS first_date, max(pickup_date) AS last_date, problem, count(*) AS days,
       sum(trips)::BIGINT AS trips_affected
FROM (SELECT *, sum(turned::INT) OVER (ORDER BY pickup_date) AS stretch FROM turns)
WHERE problem != 'fine' GROUP BY stretch, problem
"""

VOLUME_ALERTS_SQL = f"""
WITH days AS ({TRIPS_PER_CALENDAR_DAY_SQL})
SELECT today.pickup_date, today.trips, median(past.trips)::BIGINT AS baseline,
       CASE WHEN today.trips < baseline THEN 'low' ELSE 'high' END AS alert
FROM days today JOIN days past ON today.pickup_date - past.pickup_date IN (7, 14, 21, 28, 35)
GROUP BY 1, 2
HAVING count(*) = 5 AND (2 * today.trips < baseline OR 2 * today.trips > 3 * baseline)
"""
