"""Tests for physical plans and for code paths that only run on large or skewed data."""

import random
import re
from collections import Counter
from datetime import datetime, timedelta

import pytest

from curbside.analytics import fleet, routes, trends, zones
from curbside.operators.asof import asof_join
from curbside.operators.salting import repartition_with_salt
from curbside.plans import datasets
from curbside.plans.trip_history import TRIP_VERSIONS_SQL, build_trip_versions
from curbside.quality import booked_trips, meter_records, profile
from curbside.schemas import INT, LONG, METER_RECORD, TIME, record
from curbside.sources.snapshots import load
from tests.comparison import assert_matches_sql, assert_same_rows, physical_plan
from tests.rows import get_data_file_mtimes, make_df, make_meter_record


@pytest.fixture
def configure(spark):
    """Yield a setter for Spark session options and restore the originals after the test."""
    original_conf = {}

    def set_option(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_option
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (datasets.yellow_clean_trips, 1),
        (datasets.yellow_daily, 2),
        (datasets.yellow_hourly, 2),
        (datasets.booked_daily, 1),
        (datasets.trips_with_weather, 1),
        (booked_trips.booked_rule_violations, 0),
        (meter_records.yellow_vendor_quality, 2),
        (profile.yellow_column_profile, 2),
        (routes.route_duration_percentiles, 3),
        (trends.monthly_weighted_trend, 3),
        (zones.revenue_rollup, 3),
        (fleet.shareable_trips, 4),
    ],
)
def test_plan_is_jvm_only_with_one_trip_scan_and_expected_shuffles(
    spark, small, query, shuffles
):
    plan = physical_plan(query(spark, small))
    assert len(re.findall(r"Location: .*_trips\.parquet", plan)) == 1
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small):
    plan = physical_plan(datasets.booked_daily(spark, small))
    (pushed_filters,), (read_schema,) = re.findall(
        "PushedFilters: .*", plan
    ), re.findall("ReadSchema: .*", plan)
    for column in ("passenger_count", "trip_distance", "total_amount"):
        assert f"GreaterThan({column},0" in pushed_filters
    assert "trip_id" not in read_schema and "location_id" not in read_schema


def test_weather_json_is_parsed_once_per_row(spark, small):
    assert (
        physical_plan(datasets.trips_with_weather(spark, small)).count("parseJson") == 1
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (datasets.trips_with_weather, datasets.TRIPS_WITH_WEATHER_SQL),
        (booked_trips.booked_double_inserts, booked_trips.DUPLICATE_INSERTS_SQL),
        (booked_trips.booked_rule_violations, booked_trips.RULE_VIOLATIONS_SQL),
        (booked_trips.booked_fare_outliers, booked_trips.FARE_OUTLIERS_SQL),
    ],
    ids=["weather", "double_inserts", "rule_violations", "fare_outliers"],
)
def test_joins_use_shuffle_above_broadcast_threshold(
    spark, awkward, configure, query, sql
):
    configure("spark.sql.autoBroadcastJoinThreshold", "1")
    result = query(spark, awkward)
    assert "Broadcast" not in physical_plan(result)
    assert_matches_sql(result, awkward, sql)


@pytest.mark.parametrize("value", ["xxhash64(id)", "7"], ids=["different", "copies"])
def test_only_skewed_partition_is_written_by_multiple_tasks(spark, lake, value):
    table = lake.table("skewed", record(value=LONG, part=INT), "part")
    df = spark.range(100_000, numPartitions=16)
    table.replace(
        df.selectExpr(f"{value} AS value", "if(id < 500, id % 5 + 1, 0) AS part")
    )
    assert len(get_data_file_mtimes(f"{table.path}/part=0")) >= 4
    assert len(get_data_file_mtimes(f"{table.path}/part=1")) == 1
    assert table.read().count() == 100_000


def test_salted_repartition_splits_by_size_beyond_core_count(spark, configure):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    df = spark.range(300_000, numPartitions=16).selectExpr(
        "xxhash64(id) AS x", "id % 3 AS key"
    )
    salted_df = repartition_with_salt(df, ["key"], rows_per_task=30_000)
    task_df = salted_df.selectExpr("spark_partition_id() AS task", "x")
    partition_sizes = Counter(row.task for row in task_df.collect()).values()
    assert sum(partition_sizes) == 300_000 and max(partition_sizes) < 300_000 / 16


@pytest.mark.parametrize("changes_per_block", [1, 25])
def test_trip_versions_are_linked_across_change_log_blocks(
    spark, awkward, changes_per_block
):
    trips = load(spark, awkward, "booked_trips")
    change_log = load(spark, awkward, "booked_changes")
    assert_matches_sql(
        build_trip_versions(trips, change_log, changes_per_block),
        awkward,
        TRIP_VERSIONS_SQL,
    )


def test_duplicate_records_are_quarantined_in_chunks(spark):
    validated_df = meter_records.validate_records(
        make_df(spark, METER_RECORD, [make_meter_record(seconds=0)] * 101)
    )
    rejected_df = meter_records.get_rejected_records(validated_df, copies_per_chunk=7)
    assert_same_rows(
        rejected_df.groupBy("reason").count(), [("duplicate", 100), ("duration", 1)]
    )


def test_rejected_records_partition_count_scales_with_volume(spark, configure):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")

    def count_partitions(num_records):
        validated_df = spark.range(num_records, numPartitions=16).selectExpr(
            "xxhash64(id) AS vendor_id", "1L AS count", "'duration' AS broken_rule"
        )
        rejected_df = meter_records.get_rejected_records(validated_df)
        arrow_table = rejected_df.selectExpr(
            "spark_partition_id() AS task", "vendor_id"
        ).toArrow()
        assert len(arrow_table) == num_records
        return len(arrow_table["task"].unique())

    assert (
        count_partitions(300)
        < spark.sparkContext.defaultParallelism
        < count_partitions(300_000)
    )


@pytest.mark.parametrize("readings_per_slot", [1, 10_000])
@pytest.mark.parametrize("events_per_piece", [1, 5, 10_000])
def test_asof_join_result_is_independent_of_time_bucket_splits(
    spark, events_per_piece, readings_per_slot
):
    rng = random.Random(5)
    max_age = timedelta(minutes=7)
    timestamps = [
        datetime(1970, 1, 1) + timedelta(seconds=30 * n) for n in range(-120, 120)
    ]
    reading_times = [
        *rng.choices(timestamps, k=15),
        *timestamps[118:122],
        timestamps[120],
        None,
    ]
    event_times = [*timestamps, *[timestamps[120]] * 150, *[None] * 50]
    burst = [timestamps[120] + timedelta(milliseconds=n) for n in range(-200, 200, 5)]
    reading_times, event_times = (
        reading_times + rng.sample(burst, 12),
        event_times + burst,
    )

    def get_latest_reading(event_ts):
        readings = [(ts, n) for n, ts in enumerate(reading_times) if ts and event_ts]
        return max(
            (r for r in readings if event_ts - max_age <= r[0] <= event_ts),
            default=(None, None),
        )

    def make_indexed_df(times, **columns):
        rows = [dict(zip(columns, (ts, n))) for n, ts in enumerate(times)]
        return make_df(spark, record(**columns), rows)

    joined_df = asof_join(
        make_indexed_df(event_times, asked=TIME, event=LONG),
        make_indexed_df(reading_times, read=TIME, call=LONG),
        event_time="asked",
        reading_time="read",
        tie_break="call",
        max_age=max_age,
        events_per_piece=events_per_piece,
        readings_per_slot=readings_per_slot,
    )
    assert_same_rows(
        joined_df,
        [(ts, n, *get_latest_reading(ts)) for n, ts in enumerate(event_times)],
    )
