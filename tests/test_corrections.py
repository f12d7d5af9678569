"""Tests for applying the CDC log to the lake replica of the operational table."""

import pytest

from curbside.operators.changes import CHANGED_TRIPS_SQL
from curbside.plans.corrections import IDS_PER_RANGE, TripReplica
from curbside.schemas import BOOKED_CHANGE, BOOKED_TRIP
from curbside.sources.snapshots import load
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.rows import (
    to_datetime,
    booked,
    make_cancellation,
    make_change,
    get_data_file_mtimes,
    make_df,
    corrupt_files,
)


@pytest.fixture
def copy(spark, lake) -> TripReplica:
    replica = TripReplica(lake)
    replica.replace(
        make_df(spark, BOOKED_TRIP, [booked(n, f"2025-01-0{n}") for n in (1, 2, 3)])
    )
    return replica


def test_updates_and_deletes_rewrite_only_affected_partitions(spark, copy):
    unaffected_partition = f"{copy.table.path}/pickup_date=2025-01-03"
    mtimes_before = get_data_file_mtimes(unaffected_partition)
    changes = [make_change(1, booked(1, "2025-01-09")), make_cancellation(2, 2)]
    assert copy.apply(make_df(spark, BOOKED_CHANGE, changes)) == 2
    pickups_df = copy.read().select("trip_id", "pickup_datetime")
    assert_same_rows(
        pickups_df, [(1, to_datetime("2025-01-09")), (3, to_datetime("2025-01-03"))]
    )
    assert get_data_file_mtimes(unaffected_partition) == mtimes_before


def test_reapplying_change_log_writes_nothing(spark, copy):
    changes_df = make_df(
        spark, BOOKED_CHANGE, [make_change(1, booked(1, None)), make_cancellation(2, 8)]
    )
    copy.apply(changes_df)
    mtimes_before = get_data_file_mtimes(copy.table.path)
    assert copy.apply(changes_df) == 0
    assert get_data_file_mtimes(copy.table.path) == mtimes_before


def test_change_batches_can_be_applied_out_of_order(spark, lake, awkward):
    replica = TripReplica(lake)
    changes_df = load(spark, awkward, "booked_changes")
    replica.replace(load(spark, awkward, "booked_trips"))
    for batch in (2, 0, 1):
        replica.apply(changes_df.filter(f"pmod(change_id, 3) = {batch}"))
    assert_matches_sql(replica.read(), awkward, CHANGED_TRIPS_SQL)


def test_apply_prunes_partitions_by_trip_id_range(spark, lake):
    replica = TripReplica(lake)
    recent_id = 5 * IDS_PER_RANGE
    replica.replace(
        make_df(spark, BOOKED_TRIP, [booked(1, "2020-01-01"), booked(recent_id)])
    )
    corrupt_files(f"{replica.table.path}/pickup_date=2020-01-01")
    assert (
        replica.apply(make_df(spark, BOOKED_CHANGE, [make_cancellation(1, recent_id)]))
        == 1
    )
