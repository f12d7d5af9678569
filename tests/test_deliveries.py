"""Tests for merging late-arriving meter records and handling schema drift."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from curbside.errors import SchemaError
from curbside.operators.drift import SchemaDrift, check_schema_drift
from curbside.plans.deliveries import MERGED_DAILY_SQL, union_deliveries, merge_delivery
from curbside.plans.etl import rebuild_yellow_tables
from curbside.schemas import METER_RECORD
from curbside.sources.snapshots import table_path
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.rows import (
    DRIFTED_METER_RECORD,
    get_data_file_mtimes,
    make_df,
    make_meter_record,
    write_file,
)

ORIGINALS = [
    make_meter_record(day)
    for day in ("2024-01-05", "2025-01-05", "2025-01-06", "2025-03-01")
]
DELIVERY = [
    make_meter_record("2025-01-06", zone_fee=0.75),
    make_meter_record("2025-01-05 00:30"),
    make_meter_record("2025-03-01 08:00", total_amount=0.0),
    make_meter_record("2025-08-01", passenger_count=1.5),
]


@pytest.fixture
def delivery(spark):
    return make_df(spark, DRIFTED_METER_RECORD, DELIVERY)


@pytest.fixture
def summarized(spark, lake):
    lake.yellow.create(make_df(spark, METER_RECORD, ORIGINALS))
    rebuild_yellow_tables(lake, lake.yellow.read())
    return lake


def get_rewritten_partitions(before, after):
    return {name.split("/")[0] for name, _ in before.items() ^ after.items()}


def test_merge_rewrites_only_affected_partitions_and_matches_full_rebuild(
    summarized, delivery
):
    daily = summarized.daily
    hourly = summarized.hourly
    daily_mtimes = get_data_file_mtimes(daily.path)
    hourly_mtimes = get_data_file_mtimes(hourly.path)
    upserted_hours_df = merge_delivery(summarized, delivery)
    assert_same_rows(
        upserted_hours_df.select("previous_trips", "action"),
        [(1, "update"), (0, "insert")],
    )
    assert get_rewritten_partitions(daily_mtimes, get_data_file_mtimes(daily.path)) == {
        "pickup_month=1",
        "pickup_month=8",
    }
    assert get_rewritten_partitions(
        hourly_mtimes, get_data_file_mtimes(hourly.path)
    ) == {
        "pickup_date=2025-01-05",
        "pickup_date=2025-08-01",
    }
    merged_daily = daily.read().collect()
    merged_hourly = hourly.read().collect()
    assert sum(row.total_trips for row in merged_daily) == 6
    rebuild_yellow_tables(summarized, summarized.yellow.read())
    assert_same_rows(daily.read(), merged_daily)
    assert_same_rows(hourly.read(), merged_hourly)


def test_merge_delivery_is_idempotent(summarized, delivery):
    merge_delivery(summarized, delivery)
    daily_rows = summarized.daily.read().collect()
    hourly_mtimes = get_data_file_mtimes(summarized.hourly.path)
    assert merge_delivery(summarized, delivery).isEmpty()
    assert_same_rows(summarized.daily.read(), daily_rows)
    assert get_data_file_mtimes(summarized.hourly.path) == hourly_mtimes


def test_schema_drift_reports_added_missing_and_retyped_columns(delivery):
    assert check_schema_drift(delivery.drop("extra").schema) == SchemaDrift(
        added=["zone_fee"],
        missing=["extra"],
        retyped={"passenger_count": ("int", "double")},
    )


def test_rejects_delivery_missing_required_column(delivery):
    with pytest.raises(SchemaError, match="total_amount"):
        union_deliveries({"late": delivery.drop("total_amount")})


def test_rejects_delivery_with_incompatible_schema(summarized, delivery):
    mistyped_df = delivery.withColumn("extra", F.col("extra").cast("string"))
    with pytest.raises(SchemaError, match="extra"):
        union_deliveries({"late": mistyped_df})
    with pytest.raises(SchemaError, match="extra"):
        merge_delivery(summarized, mistyped_df)
    with pytest.raises(SchemaError, match="total_amount"):
        merge_delivery(summarized, delivery.drop("total_amount"))


@pytest.mark.parametrize("names", ["ab", "ba"])
def test_rebuild_handles_mixed_schemas_in_raw_directory(lake, awkward, names):
    Path(lake.yellow.path).mkdir(parents=True)
    for table, name in zip(("yellow_trips", "yellow_arrivals"), names):
        shutil.copy(table_path(awkward, table), f"{lake.yellow.path}/{name}.parquet")
    rebuild_yellow_tables(lake, lake.yellow.read())
    assert_matches_sql(lake.daily.read(), awkward, MERGED_DAILY_SQL)


def test_column_missing_from_one_file_does_not_deduplicate_distinct_trips(lake):
    raw_dir = Path(lake.yellow.path)
    raw_dir.mkdir(parents=True)
    write_file(raw_dir / "a.parquet", METER_RECORD[1:], [make_meter_record()])
    write_file(
        raw_dir / "b.parquet",
        METER_RECORD,
        [make_meter_record(vendor_id=1), make_meter_record(vendor_id=2)],
    )
    rebuild_yellow_tables(lake, lake.yellow.read())
    assert lake.daily.read().first().total_trips == 3
