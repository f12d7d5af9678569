"""Tests for compacting daily partitions into monthly partitions."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from curbside.errors import ReconciliationError
from curbside.plans.compaction import COMPACTED_MONTHS_SQL, booked_lake_compaction
from curbside.schemas import BOOKED_TRIP
from curbside.sources.month_archive import MonthArchive
from curbside.sources.trip_folders import TripFolders
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.interruptions import stopping
from tests.rows import (
    booked,
    get_data_file_mtimes,
    make_df,
    corrupt_files,
    collect_trip_ids,
)

DAYS = ["2025-01-05", "2025-01-05", "2025-01-06", "2025-01-31", "2025-02-01"]


@pytest.fixture
def folders(spark, lake) -> TripFolders:
    lake.booked.replace_days(
        make_df(spark, BOOKED_TRIP, [booked(*trip) for trip in enumerate(DAYS)])
    )
    return lake.booked


def test_compaction_preserves_dated_trips_without_increasing_file_count(
    spark, snapshot
):
    report = booked_lake_compaction(spark, snapshot)
    assert_matches_sql(
        report.drop("files_before", "files_after"), snapshot, COMPACTED_MONTHS_SQL
    )
    assert report.filter("files_after NOT BETWEEN 1 AND files_before").isEmpty()


def test_reads_skip_daily_files_after_compaction(folders):
    original_rows = folders.read().collect()
    report = folders.archive.compact().select("folder", "files_before", "files_after")
    assert_same_rows(
        report, [("year=2025/month=01", 3, 1), ("year=2025/month=02", 1, 1)]
    )
    corrupt_files(folders.path)
    assert_same_rows(folders.read(), original_rows)
    assert collect_trip_ids(folders.read_days(date(2025, 1, 6), date(2025, 2, 1))) == [
        2,
        3,
        4,
    ]


def test_splits_large_month_into_multiple_files(spark, lake):
    trips = [booked(trip_id, f"2025-01-{trip_id % 9 + 1:02}") for trip_id in range(90)]
    lake.booked.replace_days(make_df(spark, BOOKED_TRIP, trips))
    assert lake.booked.archive.compact(target_file_bytes=1).first().files_after > 1
    assert collect_trip_ids(lake.booked.read()) == list(range(90))


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(folders):
    with stopping(MonthArchive, "_write", after=True):
        folders.archive.compact()
    assert collect_trip_ids(folders.read()) == [0, 1, 2, 3, 4]
    folders.archive.compact()
    assert collect_trip_ids(folders.read()) == [0, 1, 2, 3, 4]


def test_failed_reconciliation_does_not_replace_daily_partitions(folders, monkeypatch):
    original_rows = folders.read().collect()
    original_write = folders.archive._write
    monkeypatch.setattr(
        folders.archive,
        "_write",
        lambda trips, *args: original_write(trips.replace(1.5, 2.5), *args),
    )
    with pytest.raises(ReconciliationError):
        folders.archive.compact()
    assert_same_rows(folders.read(), original_rows)


def test_reextracted_day_overrides_archive_and_only_its_month_is_recompacted(
    spark, folders
):
    folders.archive.compact()
    folders.replace_days(make_df(spark, BOOKED_TRIP, [booked(9, "2025-01-05")]))
    assert collect_trip_ids(folders.read()) == [2, 3, 4, 9]
    assert [month.folder for month in folders.archive.compact().collect()] == [
        "year=2025/month=01"
    ]
    assert folders.archive.compact().isEmpty()
    assert collect_trip_ids(folders.read()) == [2, 3, 4, 9]


@pytest.mark.parametrize("expired", [False, True])
def test_compacted_day_accepts_late_trips_and_ignores_duplicates(
    spark, folders, expired
):
    folders.archive.compact()
    for relative_path in get_data_file_mtimes(folders.path) if expired else ():
        Path(folders.path, relative_path).unlink()
    incoming_df = make_df(
        spark, BOOKED_TRIP, [booked(9, "2025-01-05"), booked(1, "2025-01-05")]
    )
    for _ in range(2):
        folders.add_missing(incoming_df, among=F.lit(True))
        assert collect_trip_ids(folders.read()) == [0, 1, 2, 3, 4, 9]
        folders.archive.compact()
        assert collect_trip_ids(folders.read()) == [0, 1, 2, 3, 4, 9]


def test_read_days_prunes_other_month_partitions(spark, folders):
    folders.archive.compact()
    folders.add(
        make_df(spark, BOOKED_TRIP, [booked(8, "2025-01-05"), booked(9, "2025-02-01")])
    )
    day_df = folders.read_days(date(2025, 2, 1), date(2025, 2, 1))
    assert collect_trip_ids(day_df) == [4, 9]
    assert all("month=02" in path for path in day_df.inputFiles())
