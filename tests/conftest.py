"""Shared fixtures: the Spark session, an empty lake, and input snapshots for query tests."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from curbside.session import build_session
from curbside.sources.lake import Lake
from tests.awkward import generate_edge_case_tables
from tests.rows import (
    make_batched_trip,
    booked,
    make_cancellation,
    make_meter_record,
    make_payload,
    make_weather_file,
    write_snapshot,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Create a session in a time zone with DST. Results must not depend on the session zone."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    java_options = [
        "-XX:+UseParallelGC",
        "-XX:TieredStopAtLevel=1",
        "-XX:ReservedCodeCacheSize=512m",
        f"-Dderby.stream.error.file={tmp_dir / 'derby.log'}",
    ]
    session = build_session(
        8,
        {
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.driver.extraJavaOptions": " ".join(java_options),
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def lake(spark) -> Lake:
    return Lake.scratch(spark)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def two_days(tmp_path_factory) -> str:
    """Write a snapshot of January 4-5, 2025, as of just before the January 5 nightly run."""
    tables = {
        "yellow_trips": [
            make_meter_record("2025-01-04"),
            make_meter_record(),
            make_meter_record(),
            make_meter_record("2025-01-05 11:00"),
        ],
        "booked_trips": [booked(11, "2025-01-04"), booked(12), booked(13, None)],
        "booking_batches": [make_batched_trip(1), make_batched_trip(1)],
        "booked_changes": [make_cancellation(1, 11)],
        "weather_files": [make_weather_file("2025-01-04"), make_weather_file(None)],
        "weather_payloads": [make_payload(1, "2025-01-05 22:00")],
    }
    return write_snapshot(tmp_path_factory.mktemp("two-days"), tables)


@pytest.fixture(scope="session")
def small() -> str:
    return _sample_path("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return _sample_path("sf0.01")


@pytest.fixture(params=["awkward", "empty", "small"])
def snapshot(request) -> str:
    return request.getfixturevalue(request.param)


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the snapshot {name}", False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
