"""Streaming booked demand per pickup zone. Storage scales with zones and time, not trip count."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from curbside.functions.clock import format_month, time_bucket
from curbside.functions.money import exact_sum_of
from curbside.operators.trips import VALID_BOOKED_SQL, clean_booked_trips
from curbside.schemas import DATE, DOUBLE, LONG, TEXT, TIME, record
from curbside.sources.lake import Lake
from curbside.sources.tables import StoredTable
from curbside.streaming.runner import (
    merge_batch_idempotently,
    checkpointed_writer,
    run_available_now,
    replay_snapshot_table,
)
from curbside.workspace import checkpoint_dataframe

ZONE_WINDOW = record(
    pickup_location_id=LONG,
    window_start=TIME,
    window_end=TIME,
    total_trips=LONG,
    passengers=LONG,
    total_revenue=DOUBLE,
)
ZONE_SESSION = record(
    pickup_location_id=LONG,
    first_pickup=TIME,
    last_pickup=TIME,
    total_trips=LONG,
    total_revenue=DOUBLE,
)


def sliding_demand_table(lake: Lake) -> StoredTable:
    """Return the table written by ``maintain_sliding_demand``: one row per non-empty zone window."""
    schema = record(ZONE_WINDOW, batch_id=LONG, window_date=DATE)
    return lake.summary("zone_sliding_demand", schema, "window_date")


def maintain_sliding_demand(
    lake: Lake,
    trips: DataFrame,
    window_duration: str = "60 minutes",
    slide_duration: str = "15 minutes",
) -> DataStreamWriter:
    """Add each batch's trips, passengers and revenue to the stored sliding window totals.

    The table holds the running totals, so the stream is stateless. A batch rewrites only the date
    partitions its trips affect, however late they arrive.
    """
    table = sliding_demand_table(lake)

    def sum_by_zone_window(df: DataFrame) -> DataFrame:
        return df.groupBy(
            "pickup_location_id", "window_start", "window_end", "window_date"
        ).agg(
            F.sum("total_trips").alias("total_trips"),
            F.sum("passengers").alias("passengers"),
            exact_sum_of("total_revenue").alias("total_revenue"),
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        windowed = _filter_valid_trips_with_zone(batch).withColumn(
            "window", F.window("pickup_datetime", window_duration, slide_duration)
        )
        deltas = windowed.select(
            "pickup_location_id",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            F.col("window.start").cast("date").alias("window_date"),
            F.lit(1).alias("total_trips"),
            F.col("passenger_count").alias("passengers"),
            F.col("total_amount").alias("total_revenue"),
        )
        merge_batch_idempotently(table, deltas, batch_id, sum_by_zone_window)

    return checkpointed_writer(lake, table.name, trips).foreachBatch(write_batch)


class ZoneSessions:
    """Per-zone sessions in which consecutive pickups are at most ``max_gap`` apart.

    A session window would send all of a zone's trips to one task and, without a watermark, keep
    every session in state. Instead, each batch pre-aggregates trips into ``max_gap``-wide time
    buckets, which cannot span two sessions, and merges them with the stored sessions. Stored
    sessions are split at month boundaries, so a batch rewrites only the month partitions its trips
    affect, however late they arrive.
    """

    def __init__(self, lake: Lake, max_gap: timedelta = timedelta(minutes=30)):
        self.lake = lake
        self.max_gap = max_gap
        self.table = lake.table(
            "processed/zone_busy_spells",
            record(ZONE_SESSION, batch_id=LONG, month=TEXT),
            "month",
        )

    def read(self) -> DataFrame:
        """Return one row per session, merging sessions that were split at a month boundary."""
        sessions = self.table.read_or_empty()
        gap = F.lit(self.max_gap)
        padded_start_month = F.trunc(
            (F.col("first_pickup") - gap).cast("date"), "month"
        )
        padded_end_month = F.trunc((F.col("last_pickup") + gap).cast("date"), "month")
        within_month = sessions.filter(padded_start_month == padded_end_month).select(
            *ZONE_SESSION.names
        )
        return within_month.unionByName(
            self._link(sessions.filter(padded_start_month != padded_end_month))
        )

    def follow(self, trips: DataFrame) -> DataStreamWriter:
        """Build the stream writer that updates the sessions from ``trips``."""
        return checkpointed_writer(self.lake, self.table.name, trips).foreachBatch(
            self._apply
        )

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        trips = _filter_valid_trips_with_zone(batch).withColumns(
            {
                "month": format_month("pickup_datetime"),
                "first_pickup": F.col("pickup_datetime"),
                "last_pickup": F.col("pickup_datetime"),
                "total_trips": F.lit(1),
                "total_revenue": F.col("total_amount"),
            }
        )
        bucket = time_bucket(
            "pickup_datetime", int(self.max_gap.total_seconds())
        ).alias("slot")
        bucket_totals = checkpoint_dataframe(
            _merged(trips, "pickup_location_id", "month", bucket).drop("slot")
        )
        merge_batch_idempotently(
            self.table, bucket_totals, batch_id, lambda df: self._link(df, "month")
        )

    def _link(self, intervals: DataFrame, *extra_keys: str) -> DataFrame:
        """Merge each zone's intervals that overlap or are at most ``max_gap`` apart."""
        keys = ("pickup_location_id", *extra_keys)
        ordered_window = Window.partitionBy(*keys).orderBy("first_pickup")
        preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        session_cutoff = F.max("last_pickup").over(preceding_window) + F.lit(
            self.max_gap
        )
        sessionized = intervals.withColumn(
            "after_gap", F.col("first_pickup") > session_cutoff
        ).withColumn("spell", F.count_if("after_gap").over(ordered_window))
        return _merged(sessionized, *keys, "spell").drop("spell")


def stream_zone_sliding_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a snapshot's booked trips into one-hour windows per zone, sliding every 15 minutes."""
    lake = Lake.scratch(spark)
    run_available_now(
        maintain_sliding_demand(
            lake, replay_snapshot_table(spark, data_dir, "booked_trips")
        )
    )
    return sliding_demand_table(lake).read_or_empty().select(*ZONE_WINDOW.names)


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a snapshot's booked trips and return each zone's pickup sessions."""
    sessions = ZoneSessions(Lake.scratch(spark))
    run_available_now(
        sessions.follow(replay_snapshot_table(spark, data_dir, "booked_trips"))
    )
    return sessions.read()


def _filter_valid_trips_with_zone(trips: DataFrame) -> DataFrame:
    return clean_booked_trips(trips).filter(F.col("pickup_location_id").isNotNull())


def _merged(intervals: DataFrame, *keys: str | Column) -> DataFrame:
    """Merge each group's intervals into one, summing trips and revenue."""
    return intervals.groupBy(*keys).agg(
        F.min("first_pickup").alias("first_pickup"),
        F.max("last_pickup").alias("last_pickup"),
        F.sum("total_trips").alias("total_trips"),
        exact_sum_of("total_revenue").alias("total_revenue"),
    )


SLIDING_DEMAND_SQL = f"""
SELECT pickup_location_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS total_trips, sum(passenger_count)::BIGINT AS passengers,
       sum(cents) / 100 AS total_revenue
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, pickup_datetime) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM ({VALID_BOOKED_SQL}) WHERE pickup_location_id IS NOT NULL
)
GROUP BY 1, 2
"""

ZONE_SESSIONS_SQL = f"""
WITH gaps AS (
    SELECT *, pickup_datetime > INTERVAL 30 MINUTE + lag(pickup_datetime) OVER (
                  PARTITION BY pickup_location_id ORDER BY pickup_datetime) AS after_gap
    FROM ({VALID_BOOKED_SQL}) WHERE pickup_location_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (
                  PARTITION BY pickup_location_id ORDER BY pickup_datetime) AS spell
    FROM gaps
)
SELECT pickup_location_id, min(pickup_datetime) AS first_pickup,
       max(pickup_datetime) AS last_pickup, count(*) AS total_trips,
       sum(cents) / 100 AS total_revenue
FROM numbered GROUP BY pickup_location_id, spell
"""
