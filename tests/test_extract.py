"""Tests for extracting booked trips into daily partitions."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from curbside.errors import ReconciliationError
from curbside.plans import run_history
from curbside.plans.extract import (
    backfill,
    extract_day,
    read_hourly_metrics,
    repair_days,
)
from curbside.plans.run_history import IncrementalExtract, replay_extracts
from curbside.schemas import BOOKED_TRIP, NIGHTLY_RUN
from curbside.sources.trip_folders import TripFolders
from tests.comparison import assert_same_rows, with_row_counter
from tests.interruptions import stopping
from tests.rows import (
    to_datetime,
    booked,
    get_data_file_mtimes,
    make_df,
    run,
    corrupt_files,
    collect_trip_ids,
)

TRIPS = [
    booked(1, "2025-01-04 23:59:59.999999"),
    booked(2, "2025-01-05 00:00"),
    booked(3, "2025-01-05 23:59:59.999999", total_amount=-1.0),
    booked(4, "2025-01-06 00:00"),
    booked(5, None),
]
LATE_ARRIVING_TRIP = booked(6, "2025-01-05 12:00", created_at="2025-01-20")
JAN_5_PARTITION = "year=2025/month=01/day=05"


@pytest.fixture
def trips(spark):
    return make_df(spark, BOOKED_TRIP, TRIPS)


def test_extract_writes_zero_padded_partition_with_microsecond_timestamps(lake, trips):
    report = extract_day(lake, trips, to_datetime("2025-01-05 22:00"))
    assert (report.business_date, report.row_count) == (date(2025, 1, 5), 2)
    assert report.path == f"{lake.booked.path}/{JAN_5_PARTITION}"
    (file_name,) = get_data_file_mtimes(report.path)
    arrow_table = pq.ParquetFile(f"{report.path}/{file_name}").read()
    assert arrow_table.schema.field("pickup_datetime").type == pa.timestamp("us")
    assert arrow_table.sort_by("trip_id").to_pylist() == TRIPS[1:3]


def test_rerun_overwrites_only_target_partition(spark, lake, trips):
    unaffected_partition = extract_day(
        lake, trips, to_datetime("2025-01-04 22:00")
    ).path
    extract_day(lake, trips, to_datetime("2025-01-05 22:00"))
    mtimes_before = get_data_file_mtimes(unaffected_partition)
    extract_day(
        lake,
        make_df(spark, BOOKED_TRIP, [LATE_ARRIVING_TRIP]),
        to_datetime("2025-01-06 09:00"),
    )
    assert collect_trip_ids(lake.booked.read()) == [1, 6]
    assert get_data_file_mtimes(unaffected_partition) == mtimes_before


def test_extract_writes_nothing_for_empty_day(lake, trips):
    report = extract_day(lake, trips, to_datetime("2025-02-01 22:00"))
    assert (report.row_count, report.path) == (0, None)
    assert not lake.booked.days.exists()


def test_reads_int64_files_alongside_extracted_partitions(lake, trips):
    partition_dir = Path(lake.booked.path, "year=2025/month=01/day=04")
    partition_dir.mkdir(parents=True)
    pq.write_table(pa.Table.from_pylist(TRIPS[:1]), partition_dir / "exported.parquet")
    extract_day(lake, trips, to_datetime("2025-01-05 22:00"))
    assert_same_rows(
        lake.booked.read().select(*BOOKED_TRIP.names), trips.filter("trip_id <= 3")
    )


def test_backfill_is_idempotent_and_stores_undated_trips_separately(lake, trips):
    first_result = backfill(lake, trips).collect()
    assert_same_rows(backfill(lake, trips), first_result)
    assert collect_trip_ids(lake.booked.days.read()) == [1, 2, 3, 4]
    assert collect_trip_ids(lake.booked.undated.read()) == [5]


def test_backfill_fails_reconciliation_on_missing_rows(lake, trips, monkeypatch):
    original_store = lake.booked.store
    monkeypatch.setattr(
        lake.booked, "store", lambda df: original_store(df.filter("trip_id != 3"))
    )
    with pytest.raises(ReconciliationError, match=JAN_5_PARTITION):
        backfill(lake, trips)


def test_date_range_read_prunes_other_partitions(lake, trips):
    lake.booked.store(trips)
    for day in ("04", "06"):
        corrupt_files(f"{lake.booked.path}/year=2025/month=01/day={day}")
    day = date(2025, 1, 5)
    assert_same_rows(read_hourly_metrics(lake, day, day), [(day, 0, 1, 8.0, 1.5, 10.0)])


def test_repair_rewrites_only_partitions_with_late_or_corrected_trips(
    spark, lake, trips
):
    lake.booked.store(trips)
    unaffected_partition = f"{lake.booked.path}/year=2025/month=01/day=04"
    mtimes_before = get_data_file_mtimes(unaffected_partition)
    corrected_trip = TRIPS[3] | {"tip_amount": None}
    source_df = make_df(
        spark, BOOKED_TRIP, [*TRIPS[:3], corrected_trip, TRIPS[4], LATE_ARRIVING_TRIP]
    )
    repaired_df = repair_days(lake, source_df)
    assert_same_rows(
        repaired_df, [(JAN_5_PARTITION, 2, 3), ("year=2025/month=01/day=06", 1, 1)]
    )
    assert_same_rows(lake.booked.read().select(*BOOKED_TRIP.names), source_df)
    assert get_data_file_mtimes(unaffected_partition) == mtimes_before
    assert repair_days(lake, source_df).isEmpty()


def test_replay_writes_each_partition_as_of_its_latest_run(spark, lake):
    trip_after_first_run = booked(7, "2025-01-05 23:00", created_at="2025-01-06 09:00")
    trips_df = make_df(
        spark, BOOKED_TRIP, [*TRIPS, LATE_ARRIVING_TRIP, trip_after_first_run]
    )
    runs_df = make_df(
        spark, NIGHTLY_RUN, [run(1, "2025-01-05 22:00"), run(2, "2025-01-06 09:00")]
    )
    replayed_df = replay_extracts(lake, trips_df, runs_df).select(
        "run_id", "trips_extracted", "is_current"
    )
    assert_same_rows(replayed_df, [(1, 2, False), (2, 3, True)])
    assert collect_trip_ids(lake.booked.read()) == [2, 3, 7]


def test_incremental_extract_loads_late_trips_exactly_once_after_interruption(
    spark, lake
):
    trips_df = make_df(spark, BOOKED_TRIP, [*TRIPS, LATE_ARRIVING_TRIP])
    IncrementalExtract(lake).run(trips_df, to_datetime("2025-01-06 22:00"))
    assert collect_trip_ids(lake.booked.read()) == [1, 2, 3, 4, 5]

    with stopping(run_history, "_additions"):
        IncrementalExtract(lake).run(trips_df, to_datetime("2025-01-20"))
    assert IncrementalExtract(lake).position() == to_datetime("2025-01-06 22:00")

    additions_df = IncrementalExtract(lake).run(trips_df, to_datetime("2025-01-20"))
    assert_same_rows(additions_df, [(20250120000000, JAN_5_PARTITION, 1, 3)])
    assert collect_trip_ids(lake.booked.read()) == [1, 2, 3, 4, 5, 6]
    assert IncrementalExtract(lake).position() == to_datetime("2025-01-20")


@pytest.mark.parametrize("compacted", [False, True])
@pytest.mark.parametrize("job", [backfill, repair_days])
def test_backfill_and_repair_sync_populated_lake_with_source(
    spark, lake, trips, job, compacted
):
    lake.booked.store(trips)
    if compacted:
        lake.booked.archive.compact()
    moved_trip = booked(1, "2025-01-05 12:00")
    newly_dated_trip = booked(5, "2025-02-01")
    for source_df in (
        make_df(spark, BOOKED_TRIP, [moved_trip, *TRIPS[1:3], newly_dated_trip]),
        trips,
    ):
        job(lake, source_df)
        assert_same_rows(lake.booked.read().select(*BOOKED_TRIP.names), source_df)
    assert repair_days(lake, trips).isEmpty()


def test_backfill_fails_reconciliation_on_stale_rows(lake, trips, monkeypatch):
    backfill(lake, trips)
    monkeypatch.setattr(lake.booked.archive, "supersede", lambda dates: None)
    with pytest.raises(ReconciliationError, match="day=04 holds 1 rows, the source 0"):
        backfill(lake, trips.filter("trip_id != 1"))


def test_backfill_overwrites_corrupt_partition_files(lake, trips):
    lake.booked.store(trips)
    corrupt_files(lake.booked.path)
    backfill(lake, trips)
    assert collect_trip_ids(lake.booked.read()) == [1, 2, 3, 4, 5]


def test_backfill_scans_source_once(lake, trips):
    source_df, rows_read = with_row_counter(trips)
    backfill(lake, source_df).collect()
    assert rows_read.value == len(TRIPS)


def test_incremental_history_matches_partition_row_counts_in_populated_lake(
    spark, lake, trips
):
    lake.booked.store(trips)
    source_df = make_df(
        spark,
        BOOKED_TRIP,
        [*TRIPS, LATE_ARRIVING_TRIP, booked(7, created_at="2025-01-21")],
    )
    with stopping(TripFolders, "add", after=True):
        IncrementalExtract(lake).run(source_df, to_datetime("2025-01-20"))
    IncrementalExtract(lake).run(source_df, to_datetime("2025-01-21"))
    expected = [
        (20250120000000, JAN_5_PARTITION, 1, 3),
        (20250121000000, JAN_5_PARTITION, 1, 4),
    ]
    assert_same_rows(IncrementalExtract(lake).history(), expected)
    assert collect_trip_ids(lake.booked.read()) == [1, 2, 3, 4, 5, 6, 7]
