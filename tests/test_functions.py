"""Tests for datetime helpers, exact monetary aggregates, checksums and strict JSON parsing."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from curbside.functions import clock
from curbside.functions.checksums import checksum_agg
from curbside.functions.json_text import with_json_object
from curbside.functions.money import exact_sum_of, rounded_mean_of
from curbside.schemas import DOUBLE, INT, TEXT, TIME, record
from tests.awkward import MALFORMED_JSON
from tests.comparison import assert_same_rows
from tests.rows import to_datetime, make_df


def make_timestamps_df(spark, *values):
    return make_df(
        spark, record(time=TIME), [{"time": to_datetime(value)} for value in values]
    )


def parse_json_bodies(spark, *bodies):
    json_df = make_df(spark, record(body=TEXT), [{"body": body} for body in bodies])
    schema = record(real=DOUBLE, whole=INT, date=TEXT)
    return [
        row.fields
        for row in with_json_object(json_df, "body", schema, "fields").collect()
    ]


def test_business_date_rolls_over_at_1830(spark):
    run_times = [
        "2025-01-07 18:29:59.999999",
        "2025-01-07 18:30",
        "2025-01-08 18:29",
        "2025-01-01",
    ]
    expected = [
        date(2025, 1, 6),
        date(2025, 1, 7),
        date(2025, 1, 7),
        date(2024, 12, 31),
    ]
    result_df = make_timestamps_df(spark, *run_times).select(
        clock.business_date("time"), clock.is_on_business_date("time", date(2025, 1, 7))
    )
    assert result_df.collect() == [(day, day == date(2025, 1, 7)) for day in expected]
    assert [
        clock.get_business_date(to_datetime(run_time)) for run_time in run_times
    ] == expected


def test_timezone_aware_run_time_is_converted_to_utc():
    assert clock.get_business_date(to_datetime("2025-01-07T14:00-05:00")) == date(
        2025, 1, 7
    )


def test_truncate_to_hour_uses_wall_clock_time_in_dst_gap(spark):
    timestamps_df = make_timestamps_df(
        spark, "2025-03-09 02:30", "1969-12-31 23:59:59.5"
    )
    assert_same_rows(
        timestamps_df.select(clock.truncate_to_hour("time")),
        [(to_datetime("2025-03-09 02:00"),), (to_datetime("1969-12-31 23:00"),)],
    )


def test_is_on_dates_is_exact_when_gaps_exceed_max_ranges(spark):
    timestamps = [datetime(2025, 1, 1) + timedelta(days=n) for n in range(60)]
    target_dates = [
        timestamp.date() for timestamp in random.Random(1).sample(timestamps, 20)
    ]
    result_df = make_timestamps_df(spark, *timestamps).filter(
        clock.is_on_dates("time", target_dates, max_ranges=3)
    )
    assert sorted(row.time.date() for row in result_df.collect()) == sorted(
        target_dates
    )


def test_sums_and_means_match_decimal_arithmetic(spark):
    rng = random.Random(2)
    groups = [
        [
            Decimal(rng.randrange(-bound, bound)) / 100
            for _ in range(rng.choice([2, 2, 4, 7]))
        ]
        for bound in (5, 1000, 10**11)
        for _ in range(100)
    ]
    rows = [
        {"key": key, "x": float(x)} for key, group in enumerate(groups) for x in group
    ]
    amounts_df = make_df(spark, record(key=INT, x=DOUBLE), rows)

    def decimal_mean(group):
        return float((sum(group) / len(group)).quantize(Decimal("0.01"), ROUND_HALF_UP))

    assert_same_rows(
        amounts_df.groupBy("key").agg(exact_sum_of("x"), rounded_mean_of("x")),
        [
            (key, float(sum(group)), decimal_mean(group))
            for key, group in enumerate(groups)
        ],
    )


def test_extreme_amounts_do_not_overflow_or_lose_precision(spark):
    values = [(1, 1e17), (1, 1e17), (2, 1e17), (2, 0.03), (2, -1e17)]
    amounts_df = make_df(
        spark, record(key=INT, x=DOUBLE), [{"key": k, "x": x} for k, x in values]
    )
    result_df = amounts_df.groupBy("key").agg(exact_sum_of("x"), rounded_mean_of("x"))
    assert_same_rows(result_df, [(1, 2e17, 1e17), (2, 0.03, 0.01)])


def test_checksum_is_sensitive_to_null_position(spark):
    df = make_df(
        spark, record(key=INT, a=INT, b=INT), [{"key": 1, "a": 5}, {"key": 2, "b": 5}]
    )
    checksums_df = df.groupBy("key").agg(checksum_agg(["a", "b"]).alias("checksum"))
    assert checksums_df.agg(F.count_distinct("checksum")).first()[0] == 2


def test_json_parses_to_null_unless_body_is_single_valid_object(spark):
    assert set(
        parse_json_bodies(
            spark, None, *(body for body in MALFORMED_JSON if body != "{}")
        )
    ) == {None}


def test_mistyped_json_field_is_null_without_affecting_other_fields(spark):
    documents = [
        {"real": 5, "whole": 50.5, "date": "a"},
        {"real": "5", "whole": 7, "date": 8},
        {"real": True, "whole": 2**31, "Date": "a"},
        {"real": [1.0], "whole": {"a": 1}, "date": "❄"},
    ]
    assert parse_json_bodies(spark, *map(json.dumps, documents)) == [
        (5.0, None, "a"),
        (None, 7, None),
        (None, None, None),
        (None, None, "❄"),
    ]


def test_duplicate_json_keys_use_last_value(spark):
    bodies = [
        '{"real": 1, "sys": {"id": 1, "id": 1}}',
        '{"whole": 1, "date": "a", "whole": 2}',
    ]
    assert parse_json_bodies(spark, *bodies) == [(1.0, None, None), (None, 2, "a")]
