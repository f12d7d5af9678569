"""Streaming daily and hourly booked trip demand, enriched with weather data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from curbside.functions.clock import truncate_to_hour, format_month
from curbside.functions.money import exact_sum_of
from curbside.operators.payloads import (
    VALID_READINGS_SQL,
    parse_payloads,
    filter_valid_readings,
)
from curbside.operators.trips import VALID_BOOKED_SQL, clean_booked_trips
from curbside.operators.weather_files import (
    WEATHER_BY_DAY_SQL,
    deduplicate_weather_by_day,
)
from curbside.schemas import DATE, DOUBLE, INT, LONG, TEXT, TIME, record
from curbside.sources.lake import Lake
from curbside.sources.snapshots import load
from curbside.sources.tables import StoredTable
from curbside.streaming.runner import (
    merge_batch_idempotently,
    checkpointed_writer,
    run_available_now,
    for_each_batch,
    replay_snapshot_table,
)
from curbside.workspace import checkpoint_dataframe, materialize

DAILY_DEMAND = record(
    pickup_date=DATE,
    total_trips=LONG,
    total_revenue=DOUBLE,
    avg_fare=DOUBLE,
    avg_tip=DOUBLE,
    temperature_f=DOUBLE,
    weather_condition=TEXT,
    year=INT,
)
HOURLY_DEMAND = record(
    hour_start=TIME, total_trips=LONG, readings=LONG, avg_temp_f=DOUBLE, year=INT
)
_HOURLY_SUMS = record(
    hour_start=TIME,
    total_trips=LONG,
    readings=LONG,
    degrees=DOUBLE,
    batch_id=LONG,
    year=INT,
)
_SEEN_FETCH = record(fetch_id=LONG, month=TEXT)


def daily_demand_table(lake: Lake) -> StoredTable:
    """Return the table written by ``maintain_daily_demand``: one row per pickup date."""
    return lake.summary("booked_weather_daily", DAILY_DEMAND, "year")


def hourly_demand_table(lake: Lake) -> StoredTable:
    """Return the table written by ``maintain_hourly_demand``: one row per hour with a pickup."""
    return lake.summary("booked_weather_hourly", HOURLY_DEMAND, "year")


def maintain_daily_demand(
    lake: Lake, trips: DataFrame, weather: DataFrame
) -> DataStreamWriter:
    """Upsert aggregates for dates with new trips, joined to the daily weather.

    ``weather`` is the static output of ``deduplicate_weather_by_day``.
    """
    table = daily_demand_table(lake)
    daily_demand = (
        clean_booked_trips(trips)
        .groupBy("pickup_date")
        .agg(
            F.count("*").alias("total_trips"),
            exact_sum_of("total_amount").alias("total_revenue"),
            F.try_divide(exact_sum_of("fare_amount"), F.count("fare_amount")).alias(
                "avg_fare"
            ),
            F.try_divide(exact_sum_of("tip_amount"), F.count("tip_amount")).alias(
                "avg_tip"
            ),
        )
        .withColumn("year", F.year("pickup_date"))
    )

    def write_batch(batch: DataFrame) -> None:
        table.upsert(
            checkpoint_dataframe(batch.join(weather, "pickup_date", "left")),
            ["pickup_date"],
        )

    return for_each_batch(lake, table.name, daily_demand, "update", write_batch)


def maintain_hourly_demand(
    lake: Lake, trips: DataFrame, payloads: DataFrame
) -> DataStreamWriter:
    """Merge each batch's trips and readings into hourly aggregates, regardless of arrival order.

    Both streams update a table of hourly sums. Unlike a stream-stream join, this needs no state
    store and avoids a cross product of each hour's trips and readings. Fetches are deduplicated
    against a table of fetch IDs partitioned by month. A batch records its IDs only after their
    readings have been counted.
    """
    table = hourly_demand_table(lake)
    hourly_sums = lake.table(f"state/{table.name}/sums", _HOURLY_SUMS, "year")
    seen_fetches = lake.table(f"state/{table.name}/calls", _SEEN_FETCH, "month")
    pickups = clean_booked_trips(trips).select(
        truncate_to_hour("pickup_datetime").alias("hour_start")
    )
    readings = filter_valid_readings(parse_payloads(payloads)).select(
        truncate_to_hour("fetched_at").alias("hour_start"),
        format_month("fetched_at").alias("month"),
        "fetch_id",
        F.col("temperature_f").alias("degrees"),
    )

    def sum_by_hour(df: DataFrame) -> DataFrame:
        metric_cols = ("total_trips", "readings", "degrees")
        grouped = df.groupBy("hour_start", F.year("hour_start").alias("year"))
        return grouped.agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in metric_cols)
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch_counts = checkpoint_dataframe(
            batch.groupBy(*batch.columns).agg(F.count("*").alias("total_trips"))
        )
        fetches = batch_counts.filter("fetch_id IS NOT NULL").drop("total_trips")
        new_fetches = fetches.join(
            seen_fetches.read_partitions_of(fetches), "fetch_id", "left_anti"
        )
        deltas = batch_counts.filter("fetch_id IS NULL").unionByName(
            new_fetches.withColumn("readings", F.lit(1)), allowMissingColumns=True
        )
        deltas = checkpoint_dataframe(sum_by_hour(deltas))
        merge_batch_idempotently(hourly_sums, deltas, batch_id, sum_by_hour)
        hours_with_trips = hourly_sums.read_partitions_of(deltas).filter(
            "total_trips > 0"
        )
        avg_temp = F.try_divide("degrees", "readings")
        table.replace_partitions(hours_with_trips.withColumn("avg_temp_f", avg_temp))
        seen_fetches.append(new_fetches)

    events = pickups.unionByName(readings, allowMissingColumns=True)
    return checkpointed_writer(lake, table.name, events).foreachBatch(write_batch)


def stream_booked_weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a snapshot's booked trips and return daily demand with weather."""
    lake = Lake.scratch(spark)
    weather = materialize(
        deduplicate_weather_by_day(load(spark, data_dir, "weather_files"))
    )
    run_available_now(
        maintain_daily_demand(
            lake, replay_snapshot_table(spark, data_dir, "booked_trips"), weather
        )
    )
    return daily_demand_table(lake).read_or_empty().drop("year")


def stream_trip_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a snapshot's trips and payloads and return hourly demand with weather."""
    lake = Lake.scratch(spark)
    trips = replay_snapshot_table(spark, data_dir, "booked_trips")
    run_available_now(
        maintain_hourly_demand(
            lake, trips, replay_snapshot_table(spark, data_dir, "weather_payloads")
        )
    )
    return hourly_demand_table(lake).read_or_empty().drop("year")


DAILY_DEMAND_SQL = f"""
SELECT pickup_date, count(*) AS total_trips, sum(cents) / 100 AS total_revenue,
       avg(fare_amount) AS avg_fare, avg(tip_amount) AS avg_tip, temperature_f, weather_condition
FROM ({VALID_BOOKED_SQL}) LEFT JOIN ({WEATHER_BY_DAY_SQL}) USING (pickup_date)
GROUP BY pickup_date, temperature_f, weather_condition
"""

HOURLY_DEMAND_SQL = f"""
SELECT hour_start, total_trips, count(fetch_id) AS readings, avg(temperature_f) AS avg_temp_f
FROM (
    SELECT date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS total_trips
    FROM ({VALID_BOOKED_SQL}) GROUP BY 1
)
LEFT JOIN ({VALID_READINGS_SQL}) ON date_trunc('hour', fetched_at) = hour_start
GROUP BY 1, 2
"""
