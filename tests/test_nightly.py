"""Tests for the batch ETL job and the nightly pipeline that orchestrates it."""

import logging
import os
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from curbside.errors import StepFailed, StepIncomplete
from curbside.plans import etl
from curbside.plans.etl import run_etl
from curbside.plans.importing import import_snapshot
from curbside.plans.nightly import NightJournal, run_nightly_pipeline
from curbside.sources.lake import Lake
from tests.comparison import assert_same_rows
from tests.interruptions import stopping
from tests.rows import to_datetime, get_data_file_mtimes, corrupt_files

RUN_TIME = to_datetime("2025-01-05 22:00")
YELLOW_TABLES = ["yellow_taxi_daily", "yellow_taxi_hourly"]


@pytest.fixture
def filled(lake, two_days) -> Lake:
    import_snapshot(lake, two_days)
    return lake


def statuses(outcomes):
    return [outcome.status for outcome in outcomes.values()]


def assert_nightly_run_complete(lake):
    daily_df = lake.catalog.read(lake.trips_with_weather)
    result_df = daily_df.selectExpr("day(pickup_date)", "total_trips", "temperature_f")
    assert_same_rows(result_df, [(4, 1, 40.5), (5, 3, 50.0)])
    assert lake.operational.read().count() == 5


def test_etl_reports_stage_counts_and_leaves_raw_files_unchanged(filled, caplog):
    raw_mtimes = get_data_file_mtimes(filled.path("raw"))
    with caplog.at_level(logging.INFO, "curbside"):
        report = run_etl(filled, preview=True)
    assert report.written == [*YELLOW_TABLES, "rds_trips_with_weather"]
    assert report.stage_counts == {
        "yellow_raw": 4,
        "booked_raw": 3,
        "booked_daily": 2,
        "weather_raw": 2,
        "weather_clean": 1,
        "joined": 2,
    }
    assert (
        "schema of booked_raw" in caplog.text and "first rows of joined" in caplog.text
    )
    assert get_data_file_mtimes(filled.path("raw")) == raw_mtimes


@pytest.mark.parametrize("source", ["booked", "weather"])
def test_missing_optional_source_skips_only_joined_table(spark, filled, source, caplog):
    lake_without_source = Lake(
        spark, filled.root, **{f"{source}_path": filled.path("absent")}
    )
    report = run_etl(lake_without_source)
    assert report.written == YELLOW_TABLES and list(report.source_errors) == [source]
    assert "PATH_NOT_FOUND" in caplog.text
    assert filled.daily.read().count() == 2 and not filled.trips_with_weather.exists()


def test_corrupt_booked_file_leaves_joined_table_unchanged(filled):
    run_etl(filled)
    joined_mtimes = get_data_file_mtimes(filled.trips_with_weather.path)
    corrupt_files(filled.booked.path)
    report = run_etl(filled)
    assert (
        report.written == YELLOW_TABLES
        and "FAILED_READ_FILE" in report.source_errors["booked"]
    )
    assert get_data_file_mtimes(filled.trips_with_weather.path) == joined_mtimes


def test_etl_fails_on_unexpected_error_or_missing_meter_records(spark, filled):
    with stopping(etl, "booked_stages"):
        run_etl(filled)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_etl(Lake(spark, filled.root, yellow_path=filled.path("absent")))


def test_pipeline_stops_on_failure_and_resumes_from_failed_step(spark, filled):
    lake_without_payloads = Lake(spark, filled.root, filled.catalog.database)
    lake_without_payloads.landed_payloads = filled.table(
        "absent", filled.landed_payloads.schema
    )
    with pytest.raises(StepFailed, match="weather"):
        run_nightly_pipeline(lake_without_payloads, RUN_TIME)
    first_outcomes = NightJournal(filled, RUN_TIME).outcomes()
    assert statuses(first_outcomes) == [
        "succeeded",
        "succeeded",
        "failed",
        "not_run",
        "not_run",
    ]
    assert (
        "Traceback" in first_outcomes["weather"].detail
        and "PATH_NOT_FOUND" in first_outcomes["weather"].detail
    )
    assert not filled.daily.exists()

    retry_outcomes = run_nightly_pipeline(filled, RUN_TIME)
    assert (
        statuses(retry_outcomes) == ["succeeded"] * 5
        and retry_outcomes["append"] == first_outcomes["append"]
    )
    assert_nightly_run_complete(filled)


def test_lake_supports_relative_root_with_special_characters(spark, two_days, tmp_path):
    lake = Lake(spark, os.path.relpath(tmp_path / "the city's lake+é"), "odd_root")
    import_snapshot(lake, two_days)
    run_nightly_pipeline(lake, RUN_TIME)
    lake.register_tables()
    assert_nightly_run_complete(lake)
    weather_row = lake.weather.read().filter("date = '2025-01-05'").first()
    assert weather_row.file_path.startswith("year=2025/month=01/day=05/")


def test_interruption_between_append_and_journal_write_creates_no_duplicates(filled):
    with stopping(NightJournal, "record"):
        run_nightly_pipeline(filled, RUN_TIME)
    assert run_nightly_pipeline(filled, RUN_TIME)["append"].detail == "0 trips inserted"
    assert_nightly_run_complete(filled)


def test_run_that_skips_joined_table_is_marked_incomplete_and_can_resume(filled):
    partition_dir = f"{filled.booked.path}/year=2025/month=01/day=04"
    (data_file,) = (
        Path(partition_dir, name) for name in get_data_file_mtimes(partition_dir)
    )
    original_bytes = data_file.read_bytes()
    corrupt_files(partition_dir)
    with pytest.raises(StepIncomplete, match="FAILED_READ_FILE"):
        run_nightly_pipeline(filled, RUN_TIME)
    first_outcomes = NightJournal(filled, RUN_TIME).outcomes()
    assert statuses(first_outcomes) == ["succeeded"] * 3 + ["incomplete", "succeeded"]
    assert filled.catalog.read(filled.daily).count() == 2

    data_file.write_bytes(original_bytes)
    with stopping(Lake, "register_tables"):
        run_nightly_pipeline(filled, RUN_TIME)
    assert statuses(run_nightly_pipeline(filled, RUN_TIME)) == ["succeeded"] * 5
    assert_nightly_run_complete(filled)
