"""Tests for weather payloads, raw weather files and repair of the joined trip-weather table."""

import json
from datetime import date
from pathlib import Path

from curbside.operators.payloads import parse_payloads
from curbside.operators.weather_files import parse_weather_files
from curbside.plans import datasets
from curbside.plans.dashboard import dashboard_panels
from curbside.plans.weather import ingest_weather, repair_weather
from curbside.schemas import LANDED_PAYLOAD, WEATHER_FILE
from curbside.sources.payload_files import read_payload_files
from tests.comparison import assert_same_rows
from tests.rows import (
    to_datetime,
    booked,
    get_data_file_mtimes,
    make_df,
    make_payload,
    make_weather_file,
    write_snapshot,
)


def make_landed_payloads_df(spark, *payloads):
    return make_df(spark, LANDED_PAYLOAD, payloads)


def test_ingest_writes_one_json_file_per_day_with_expected_fields(spark, lake):
    payloads_df = make_landed_payloads_df(
        spark, make_payload(1, "2025-01-05 22:00:00.9", rain={"1h": 2})
    )
    (ingested_day,) = ingest_weather(lake, payloads_df, city="Testville").days
    partition_dir = f"{lake.weather.path}/year=2025/month=01/day=05"
    assert ingested_day == ("2025-01-05", "Clouds", 50.0, partition_dir)
    (name,) = get_data_file_mtimes(partition_dir)
    assert json.loads(Path(partition_dir, name).read_text()) == {
        "date": "2025-01-05",
        "timestamp": "2025-01-06 03:30:00",
        "city": "Testville",
        "temperature_f": 50.0,
        "feels_like_f": 48.5,
        "humidity_pct": 60,
        "weather_condition": "Clouds",
        "weather_description": "patchy cover",
        "wind_speed_mph": 5.5,
        "visibility_meters": 0,
        "rain_1h_mm": 2.0,
        "snow_1h_mm": 0.0,
    }


def test_rerun_overwrites_only_target_day(spark, lake):
    def make_payloads_df(temp):
        return make_landed_payloads_df(
            spark, *(make_payload(n, f"2025-01-0{n} 22:00", temp) for n in (5, 6))
        )

    ingest_weather(lake, make_payloads_df(1.0))
    ingest_weather(lake, make_payloads_df(2.0), day=date(2025, 1, 6))
    stored_df = lake.weather.read().select("date", "temperature_f")
    assert_same_rows(stored_df, [("2025-01-05", 1.0), ("2025-01-06", 2.0)])


def test_invalid_payload_is_quarantined_once_without_replacing_valid_data(spark, lake):
    invalid_payload = make_payload(2, "2025-01-05 23:00", weather=[])
    payloads_df = make_landed_payloads_df(
        spark,
        make_payload(1, "2025-01-05 22:00", 41.0),
        invalid_payload,
        invalid_payload,
    )
    for _ in range(2):
        report = ingest_weather(lake, payloads_df)
        assert (report.rejected, report.days[0].temperature_f) == (1, 41.0)
    reject_reason = "bad_weather_condition"
    assert_same_rows(
        lake.rejected_payloads.read(), [(*invalid_payload.values(), reject_reason)]
    )


def test_external_files_are_read_with_original_path_and_parse_status(lake):
    # The truncated and invalid-date files are synthetic test data.
    bodies = {
        "year=2025/month=01/day=05/a b+c.json": make_weather_file("2025-01-05")["body"],
        "year=2025/month=01/day=06/cut.json": make_weather_file("2025-01-06")["body"][
            :-9
        ],
        "undated.json": make_weather_file(None)["body"],
        "misdated.json": make_weather_file("2025-02-30")["body"],
    }
    for name, body in bodies.items():
        path = Path(lake.weather.path, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(body)
    statuses = lake.weather.read().select("file_path", "status")
    assert_same_rows(statuses, zip(bodies, ["ok", "malformed", "no_date", "bad_date"]))


def test_repair_backfills_missing_weather_and_leaves_other_days_unchanged(
    spark, lake, tmp_path
):
    files = [make_weather_file("2025-01-01")]
    trips = [booked(n, f"2025-01-0{n} 10:00") for n in (1, 2, 3)]
    snapshot = write_snapshot(tmp_path, {"booked_trips": trips, "weather_files": files})
    table = lake.trips_with_weather
    table.replace(datasets.trips_with_weather(spark, snapshot))
    first_day, second_day, third_day = sorted(table.read().collect())
    original_mtimes = get_data_file_mtimes(f"{table.path}/pickup_date=2025-01-01")

    payloads_df = make_landed_payloads_df(
        spark, make_payload(1, "2025-01-01 22:00"), make_payload(2, "2025-01-03 18:29")
    )
    repair_weather(
        lake, parse_weather_files(make_df(spark, WEATHER_FILE, files)), payloads_df
    )

    repaired_day = (
        *second_day[:7],
        50.0,
        48.5,
        60,
        "Clouds",
        "patchy cover",
        5.5,
        0.0,
        0.0,
    )
    assert_same_rows(table.read(), [first_day, repaired_day, third_day])
    assert (
        get_data_file_mtimes(f"{table.path}/pickup_date=2025-01-01") == original_mtimes
    )


def test_visibility_parses_whole_numbers_and_defaults_invalid_values_to_zero(spark):
    raw_values = [10000, 10000.0, 0.5, "far", 1e12]
    payloads_df = make_landed_payloads_df(
        spark,
        *(make_payload(1, "2025-01-05", visibility=value) for value in raw_values),
    )
    parsed_values = [
        row.visibility_meters for row in parse_payloads(payloads_df).collect()
    ]
    assert parsed_values == [10000, 10000, 0, 0, 0]


def test_import_is_idempotent_and_preserves_long_and_non_ascii_paths(spark, lake):
    paths = [
        f"year=2025/month=01/day=05/{'погода' * 5}.json",
        "deep/" * 80 + "a b%2F.json",
    ]
    files_df = make_df(
        spark, WEATHER_FILE, [make_weather_file("2025-01-05", path) for path in paths]
    )
    for _ in range(2):
        lake.weather.import_files(files_df)
    assert_same_rows(
        lake.weather.read().select("file_path", "status"), zip(paths, ["ok"] * 2)
    )


def test_fetched_at_prefers_filename_then_body_over_file_mtime(spark, tmp_path):
    body = make_payload(
        0, None, dt=int(to_datetime("2025-01-03 01:02:03Z").timestamp())
    )["body"]
    for name in (
        "a_2025-03-09T02-30-00",
        "20250102220000",
        "2025-13-01T00-00-00",
        "answer",
    ):
        Path(tmp_path, f"{name}.json").write_text(body)
    expected_times = [
        "2025-03-09 02:30",
        "2025-01-02 22:00",
        *["2025-01-03 01:02:03"] * 2,
    ]
    actual_df = read_payload_files(spark, str(tmp_path)).select("fetched_at")
    assert_same_rows(actual_df, [(to_datetime(time),) for time in expected_times])


def test_dashboard_uses_single_weather_file_for_duplicate_date(spark, tmp_path):
    files = [
        make_weather_file(
            "2025-01-05", "a.json", temperature_f=10.0, weather_condition="Snow"
        ),
        make_weather_file(
            "2025-01-05", "b.json", temperature_f=50.0, weather_condition="Clear"
        ),
    ]
    snapshot = write_snapshot(
        tmp_path, {"booked_trips": [booked(1)], "weather_files": files}
    )
    points = dashboard_panels(spark, snapshot).filter(
        "series IN ('temperature_f', 'days')"
    )
    assert_same_rows(
        points.select("label", "value"), [("2025-01-05", 10.0), ("snow", 1.0)]
    )
