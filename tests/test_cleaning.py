"""Tests for the cleaning rules and the three summaries against hand-computed results."""

from datetime import date

import pytest

from curbside.operators import summaries
from curbside.operators.trips import clean_booked_trips, clean_yellow_trips
from curbside.plans import datasets, reports
from curbside.schemas import BOOKED_TRIP, METER_RECORD
from tests.comparison import assert_same_rows
from tests.rows import (
    booked,
    make_df,
    make_meter_record,
    make_weather_file,
    write_snapshot,
)


def test_cleaning_rules_drop_zero_negative_and_null_values(spark):
    invalid_records = [
        make_meter_record(**{column: value})
        for column in ("passenger_count", "trip_distance", "total_amount")
        for value in (0, -1, None)
    ]
    invalid_records += [
        make_meter_record(None),
        make_meter_record(tpep_dropoff_datetime=None),
        make_meter_record(seconds=0),
        make_meter_record(seconds=-5),
    ]
    cleaned_df = clean_yellow_trips(
        make_df(spark, METER_RECORD, [*invalid_records, make_meter_record(vendor_id=9)])
    )
    assert [trip.vendor_id for trip in cleaned_df.collect()] == [9]


@pytest.mark.parametrize(
    ("pickup", "seconds", "counted"),
    [
        ("2025-01-05 10:00:00.8", 0.5, [1]),
        ("2025-01-05 10:00:00.2", 0.5, []),
        ("1969-12-31 23:59:59.5", 0.6, [1]),
        ("2025-03-09 01:30", 7200, [7200]),
        ("2024-11-03 00:30", 7200, [7200]),
    ],
)
def test_duration_uses_whole_wall_clock_seconds(spark, pickup, seconds, counted):
    cleaned_df = clean_yellow_trips(
        make_df(spark, METER_RECORD, [make_meter_record(pickup, seconds)])
    )
    assert [trip.duration_seconds for trip in cleaned_df.collect()] == counted


def test_meter_records_are_deduplicated_on_all_columns(spark):
    records = [
        make_meter_record(store_and_fwd_flag=flag)
        for flag in ("N", "N", "n", " N", "", None, None)
    ]
    assert clean_yellow_trips(make_df(spark, METER_RECORD, records)).count() == 5


def test_booked_trips_are_never_deduplicated(spark):
    assert (
        clean_booked_trips(make_df(spark, BOOKED_TRIP, [booked(1), booked(2)])).count()
        == 2
    )


def test_daily_fare_averages_total_amount_by_pickup_date(spark, tmp_path):
    records = [
        make_meter_record(
            "2025-01-05 23:55", 600, total_amount=1.00, trip_distance=1.0
        ),
        make_meter_record(
            "2025-01-05 08:00", 63, total_amount=1.01, trip_distance=2.01
        ),
    ]
    daily_df = datasets.yellow_daily(
        spark, write_snapshot(tmp_path, {"yellow_trips": records})
    )
    assert_same_rows(daily_df, [(date(2025, 1, 5), 1, 2, 1.51, 1.01, 2.01, 5.53)])


def test_booked_averages_ignore_nulls_and_include_zero_tips(spark):
    trips = [
        booked(n, fare_amount=None, tip_amount=tip)
        for n, tip in enumerate([0, 3, None])
    ]
    metrics = summaries.aggregate_booked_metrics(
        clean_booked_trips(make_df(spark, BOOKED_TRIP, trips))
    ).first()
    assert (metrics.total_trips, metrics.avg_fare, metrics.avg_tip) == (3, None, 1.5)


def test_weather_join_keeps_unmatched_days_and_fans_out_on_duplicate_dates(
    spark, tmp_path
):
    tables = {
        "booked_trips": [booked(1, "2025-01-05 10:00"), booked(2, "2025-01-06 10:00")],
        "weather_files": [
            make_weather_file("2025-01-05", "a.json", temperature_f=1.0),
            make_weather_file("2025-01-05", "b.json", temperature_f=2.0),
            make_weather_file("2025-01-07"),
        ],
    }
    joined_df = datasets.trips_with_weather(spark, write_snapshot(tmp_path, tables))
    assert_same_rows(
        joined_df.selectExpr("day(pickup_date)", "temperature_f"),
        [(5, 1.0), (5, 2.0), (6, None)],
    )


def test_month_comparison_combines_years_and_weights_days_equally(spark, tmp_path):
    busy_day_records = [
        make_meter_record(f"2024-07-01 10:0{minute}", total_amount=10.0)
        for minute in range(9)
    ]
    records = [
        *busy_day_records,
        make_meter_record("2025-07-01 10:00", total_amount=30.0),
    ]
    monthly_df = reports.month_comparison(
        spark, write_snapshot(tmp_path, {"yellow_trips": records})
    )
    assert_same_rows(monthly_df, [(7, 10, 120.0, 20.0)])


def test_reports_are_sorted_with_ties_broken_by_earliest_day_or_hour(spark, tmp_path):
    records = [make_meter_record(f"2025-01-0{n} 0{n}:00") for n in range(1, 9)] + [
        make_meter_record("2025-01-07 07:30")
    ]
    snapshot_dir = write_snapshot(tmp_path, {"yellow_trips": records})
    top_days = reports.top_days(spark, snapshot_dir)
    top_hours = reports.top_hours(spark, snapshot_dir)
    assert [row.pickup_date.day for row in top_days.collect()] == [7, 1, 2, 3, 4]
    assert [row.pickup_hour for row in top_hours.collect()] == [7, 1, 2, 3, 4]
