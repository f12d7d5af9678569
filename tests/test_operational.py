"""Tests for the Parquet and JDBC implementations of the operational table.

The JDBC tests use the Derby library that ships with Spark as an in-memory database embedded in
the session's process. They start no server and open no port.
"""

import uuid
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from curbside.functions.clock import is_between_dates
from curbside.plans.extract import backfill, booking_batch_append, extract_day
from curbside.schemas import BOOKED_TRIP, BOOKING_BATCH, TRIP_VALUES
from curbside.sources.database import JdbcTripTable
from curbside.sources.operational import TripTable
from tests.comparison import assert_same_rows, duckdb_rows, physical_plan
from tests.interruptions import stopping
from tests.rows import to_datetime, make_batched_trip, make_df

BATCHES = [
    make_batched_trip(1, "2025-01-05 10:00:00.123456"),
    make_batched_trip(1, "2025-01-05 10:00:00.123456"),
    make_batched_trip(1, None, passenger_count=None),
    make_batched_trip(2, "2025-01-06 00:00", total_amount=-4.35),
]


@pytest.fixture
def database(spark) -> JdbcTripTable:
    return JdbcTripTable(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=2
    )


@pytest.fixture(params=["parquet", "jdbc"])
def table(request, lake, database) -> TripTable:
    return lake.operational if request.param == "parquet" else database


def test_append_preserves_values_and_assigns_unique_ids(spark, table):
    batches = make_df(spark, BOOKING_BATCH, BATCHES)
    assert table.append(batches) == 4
    stored_df = table.read()
    assert stored_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in BOOKED_TRIP
    ]
    assert_same_rows(
        stored_df.drop("trip_id"), batches.select(*TRIP_VALUES.names, "submitted_at")
    )
    assert stored_df.agg(F.count_distinct("trip_id")).first()[0] == 4


def test_append_skips_committed_batches(spark, table):
    assert table.append(make_df(spark, BOOKING_BATCH, BATCHES[:3])) == 3
    assert table.append(make_df(spark, BOOKING_BATCH, BATCHES)) == 1
    assert table.append(make_df(spark, BOOKING_BATCH, BATCHES)) == 0
    assert table.read().agg(F.count("*"), F.count_distinct("trip_id")).first() == (4, 4)


def test_append_is_atomic_when_one_row_fails(spark, table):
    batches = make_df(spark, BOOKING_BATCH, BATCHES).repartition(4)
    failing_df = batches.withColumn(
        "tip_amount", F.expr("if(batch_id = 2, raise_error('bad'), 1D)")
    )
    with pytest.raises(Exception, match="bad"):
        table.append(failing_df)
    assert table.read().count() == 0
    assert table.append(batches) == 4


def test_interruption_after_staging_leaves_jdbc_table_unchanged(spark, database):
    batches = make_df(spark, BOOKING_BATCH, BATCHES)
    with stopping(JdbcTripTable, "_stage", after=True):
        database.append(batches)
    assert database.read().count() == 0
    assert database.append(batches) == 4


def test_append_deduplicates_rows_staged_by_task_retries(spark, database, monkeypatch):
    original_stage = database._stage
    monkeypatch.setattr(
        database, "_stage", lambda rows, name: original_stage(rows.union(rows), name)
    )
    assert database.append(make_df(spark, BOOKING_BATCH, BATCHES)) == 4


def test_daily_extract_pushes_date_filter_down_to_database(spark, lake, database):
    database.append(make_df(spark, BOOKING_BATCH, BATCHES))
    day = date(2025, 1, 5)
    day_df = database.read().filter(is_between_dates("pickup_datetime", day, day))
    plan = physical_plan(day_df).lower()
    assert "numpartitions=2" in plan
    assert (
        "*greaterthanorequal(pickup_datetime" in plan
        and "*lessthan(pickup_datetime" in plan
    )
    assert sorted(day_df.select(F.spark_partition_id()).collect()) == [(0,), (1,)]
    assert (
        extract_day(lake, database.read(), to_datetime("2025-01-05 22:00")).row_count
        == 2
    )


def test_backfill_supports_jdbc_source(spark, lake, database):
    database.append(make_df(spark, BOOKING_BATCH, BATCHES))
    assert database.read_whole().select(F.spark_partition_id()).distinct().count() == 2
    backfill(lake, database.read_whole())
    assert_same_rows(lake.booked.read().select(*BOOKED_TRIP.names), database.read())


def test_batch_append_preserves_existing_rows_and_inserts_all_new_rows(spark, snapshot):
    result_rows = booking_batch_append(spark, snapshot).collect()
    existing_rows = duckdb_rows(snapshot, "FROM booked_trips")
    value_columns = ", ".join(TRIP_VALUES.names)
    new_rows = duckdb_rows(
        snapshot, f"SELECT {value_columns}, submitted_at FROM booking_batches"
    )
    existing_ids = {row[0] for row in existing_rows}
    assert len({row.trip_id for row in result_rows} - {None}) == len(result_rows)
    assert_same_rows(
        [row for row in result_rows if row.trip_id in existing_ids], existing_rows
    )
    assert_same_rows(
        [row[1:] for row in result_rows if row.trip_id not in existing_ids], new_rows
    )


@pytest.mark.parametrize(
    ("url", "given", "mode"),
    [
        ("jdbc:postgresql://db.example/trips", {}, "require"),
        (
            "jdbc:postgresql://db.example/trips",
            {"sslmode": "verify-full"},
            "verify-full",
        ),
        ("jdbc:postgresql://db.example/trips?sslmode=disable", {}, None),
        ("jdbc:derby:memory:trips", {}, None),
    ],
)
def test_postgresql_requires_tls_by_default(spark, url, given, mode):
    assert JdbcTripTable(spark, url, properties=given).properties.get("sslmode") == mode


def test_append_does_not_rescan_existing_trips(spark, lake):
    table = lake.operational
    batches = make_df(spark, BOOKING_BATCH, BATCHES)
    for _ in range(2):
        table.append(batches.filter("batch_id = 1"))
    for data_file in Path(table.path).glob("load-*/*.parquet"):
        data_file.write_text("made-up junk that fails any scan")
    assert table.append(batches) == 1
