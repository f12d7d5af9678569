"""Streaming equivalents of the nightly lake ingestion jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from curbside.functions.money import sum_as_cents
from curbside.operators import payloads as payload_ops
from curbside.operators.payloads import LATEST_READINGS_SQL
from curbside.operators.summaries import aggregate_hourly_totals, build_yellow_hourly
from curbside.operators.trips import (
    YELLOW_TIMES,
    is_valid,
    clean_yellow_trips,
    with_measures,
)
from curbside.schemas import DATE, DOUBLE, LONG, TEXT, TIME, YELLOW_HOURLY, record
from curbside.sources import files
from curbside.sources.lake import Lake
from curbside.sources.tables import StoredTable, empty_frame
from curbside.streaming.runner import (
    checkpointed_writer,
    run_available_now,
    for_each_batch,
    replay_snapshot_table,
)
from curbside.workspace import checkpoint_dataframe, run_concurrently

CURRENT_WEATHER = record(
    business_date=DATE,
    fetch_id=LONG,
    fetched_at=TIME,
    temperature_f=DOUBLE,
    weather_condition=TEXT,
    rain_1h_mm=DOUBLE,
    snow_1h_mm=DOUBLE,
)


def maintain_hourly_table(lake: Lake, records: DataFrame) -> DataStreamWriter:
    """Update the hourly table with each batch's meter records that are not yet in the lake.

    Streaming deduplication would keep every record in the state store indefinitely. Instead, each
    batch is deduplicated against stored records with the same pickup times. The updated hourly
    totals are staged before any table changes, so a replayed batch writes the same totals.
    """
    if not lake.yellow.exists():
        lake.yellow.create(empty_frame(lake.spark, records.schema))
    if not files.list_committed_folders(lake.spark, lake.hourly.path):
        lake.hourly.replace(
            build_yellow_hourly(
                aggregate_hourly_totals(clean_yellow_trips(lake.yellow.read()))
            )
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        staging_table = lake.table(
            f"state/streams/{lake.hourly.name}/hours/{batch_id}", YELLOW_HOURLY
        )
        if not files.list_committed_folders(lake.spark, staging_table.path):
            staging_table.replace(
                _compute_updated_hourly_totals(
                    lake, batch.filter(is_valid(YELLOW_TIMES))
                )
            )
        run_concurrently(
            lake.spark,
            lambda: lake.yellow.add_delivery(batch),
            lambda: lake.hourly.replace_partitions(staging_table.read()),
        )

    return checkpointed_writer(lake, lake.hourly.name, records).foreachBatch(
        write_batch
    )


def ingest_booked_trips(lake: Lake, trips: DataFrame) -> DataStreamWriter:
    """Append each trip to its pickup date partition exactly once.

    Spark's file sink would hide files previously written by the nightly extract, and expose
    output from failed tasks to other engines. Instead, each batch skips trips already in their
    partition, checking only the batch's trip ID range.
    """

    def write_batch(batch: DataFrame) -> None:
        min_id, max_id = batch.agg(F.min("trip_id"), F.max("trip_id")).first()
        if min_id is not None:
            lake.booked.add_missing(
                batch, among=F.col("trip_id").between(min_id, max_id)
            )

    return for_each_batch(lake, lake.booked.days.name, trips, "append", write_batch)


def current_weather_table(lake: Lake) -> StoredTable:
    """Return the table written by ``maintain_current_weather``: one row per business date."""
    return lake.summary("current_weather", CURRENT_WEATHER)


def maintain_current_weather(lake: Lake, payloads: DataFrame) -> DataStreamWriter:
    """Upsert the latest valid payload per business date and quarantine invalid payloads.

    Incoming records are ranked together with the stored one, so an older fetch never overwrites it.
    """
    table = current_weather_table(lake)

    def upsert(readings: DataFrame) -> None:
        table.recover()
        candidates = table.read_or_empty().unionByName(
            readings.select(*CURRENT_WEATHER.names)
        )
        latest = checkpoint_dataframe(payload_ops.latest_per_business_date(candidates))
        table.upsert(latest, ["business_date"])

    def write_batch(batch: DataFrame) -> None:
        parsed = checkpoint_dataframe(payload_ops.parse_payloads(batch))
        run_concurrently(
            lake.spark,
            lambda: lake.rejected_payloads.append_missing(
                payload_ops.filter_invalid_payloads(parsed), "fetch_id"
            ),
            lambda: upsert(payload_ops.filter_valid_readings(parsed)),
        )

    return for_each_batch(lake, table.name, payloads, "append", write_batch)


def stream_yellow_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a snapshot's meter records into the hourly table and return its contents."""
    lake = Lake.scratch(spark)
    run_available_now(
        maintain_hourly_table(
            lake, replay_snapshot_table(spark, data_dir, "yellow_trips")
        )
    )
    return lake.hourly.read_or_empty()


def stream_booked_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a snapshot's booked trips into daily partitions and return the stored trips."""
    lake = Lake.scratch(spark)
    run_available_now(
        ingest_booked_trips(
            lake, replay_snapshot_table(spark, data_dir, "booked_trips")
        )
    )
    return lake.booked.read_or_empty()


def stream_weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a snapshot's weather payloads and return the latest record per business date."""
    lake = Lake.scratch(spark)
    run_available_now(
        maintain_current_weather(
            lake, replay_snapshot_table(spark, data_dir, "weather_payloads")
        )
    )
    return current_weather_table(lake).read_or_empty()


def _compute_updated_hourly_totals(lake: Lake, valid_records: DataFrame) -> DataFrame:
    """Add new trips to the existing hourly totals and return all hours of the affected dates."""
    existing_records = lake.yellow.read_simultaneous(valid_records)
    new_records = valid_records.select(*existing_records.columns).subtract(
        existing_records
    )
    deltas = checkpoint_dataframe(
        build_yellow_hourly(
            aggregate_hourly_totals(with_measures(new_records, YELLOW_TIMES))
        )
    )
    combined = lake.hourly.read_partitions_of(deltas).unionByName(deltas)
    totals = combined.groupBy("pickup_date", "pickup_hour").agg(
        F.sum("total_trips").alias("total_trips"),
        sum_as_cents("total_revenue").alias("total_cents"),
    )
    return build_yellow_hourly(totals)


CURRENT_WEATHER_SQL = (
    f"SELECT {', '.join(CURRENT_WEATHER.names)} FROM ({LATEST_READINGS_SQL})"
)
