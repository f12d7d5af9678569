"""CLI tests covering typical day-to-day operator workflows."""

import os
import uuid

import pytest

from curbside.cli import main
from curbside.queries import QUERIES
from tests.rows import (
    DRIFTED_METER_RECORD,
    to_datetime,
    make_meter_record,
    make_payload,
    collect_trip_ids,
    write_file,
)

RUN_TIME_ARGS = ("--run-time", "2025-01-05T22:00")


@pytest.fixture
def curbside(spark, lake, capsys):
    """Yield a function that runs a CLI command against the test lake and returns its stdout."""

    def run_command(command, *args, exit_code=0):
        argv = [command, lake.root, *args, "--database", lake.catalog.database]
        assert main(argv, spark) == exit_code
        return capsys.readouterr().out

    yield run_command
    spark.catalog.setCurrentDatabase("default")


def test_nightly_run_succeeds_and_populates_reports(curbside, two_days):
    curbside("init", two_days)
    assert curbside("nightly", *RUN_TIME_ARGS).count("succeeded") == 5
    assert curbside("status").count("succeeded") == 5
    assert "2025-01-05" in curbside("report", "top-days")
    assert "daily_revenue" in curbside("report", "dashboard")
    assert "|3 " in curbside("sql", "SELECT sum(total_trips) FROM yellow_taxi_daily")


def test_failed_nightly_run_returns_nonzero_exit_code(curbside):
    curbside("nightly", *RUN_TIME_ARGS, exit_code=1)
    output = curbside("status")
    assert "PATH_NOT_FOUND" in output and output.count("not_run") == 4


def test_individual_steps_and_maintenance_commands(curbside, lake, two_days, tmp_path):
    curbside("init", two_days)
    assert "2 trips inserted" in curbside("append")
    assert "day=05" in curbside("repair-days")
    assert "row_count=3" in curbside("extract", *RUN_TIME_ARGS)
    assert "undated" in curbside("backfill")
    assert "day=" not in curbside("extract-new", *RUN_TIME_ARGS)
    assert "year=2025/month=01" in curbside("compact")
    assert "'booked_raw': 5" in curbside("etl")
    assert "Clouds" in curbside("repair-weather")
    assert "1 days stored" in curbside("weather", "--day", "2025-01-05")
    assert curbside("catalog").count(lake.catalog.database) == 3
    assert "1 trips changed" in curbside("apply-changes")
    assert "0 trips changed" in curbside("apply-changes")
    assert "has stopped" in curbside("stream", "weather")
    assert "Clouds" in curbside("sql", "SELECT weather_condition FROM current_weather")
    write_file(
        tmp_path / "late.parquet",
        DRIFTED_METER_RECORD,
        [make_meter_record("2025-01-03")],
    )
    assert "insert" in curbside("merge-delivery", str(tmp_path / "late.parquet"))


def test_nightly_run_with_jdbc_source(curbside, lake, two_days):
    curbside("init", two_days)
    curbside(
        "nightly",
        *RUN_TIME_ARGS,
        "--jdbc-url",
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
    )
    assert collect_trip_ids(lake.booked.read().filter("day = '05'")) == [1, 2]


def test_land_weather_is_idempotent_and_uses_file_mtime(curbside, lake, tmp_path):
    response_path = tmp_path / "answer.json"
    body = make_payload(0, None)["body"].replace(",", ",\n")
    response_path.write_text(body)
    os.utime(response_path, (0, to_datetime("2025-01-05 22:00Z").timestamp()))
    for _ in range(2):
        curbside("land-weather", str(tmp_path))
    landed_df = lake.landed_payloads.read().drop("fetch_id")
    assert landed_df.collect() == [(to_datetime("2025-01-05 22:00"), body)]


def test_saves_query_output_as_parquet(spark, two_days, tmp_path):
    assert (
        main(["--output", f"{tmp_path}/days", "query", "yellow_daily", two_days], spark)
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/days").count() == 2


def test_lists_all_queries_with_descriptions(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES) and all(
        text.endswith(".") for text in descriptions.values()
    )
