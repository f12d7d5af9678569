"""Tests comparing cab reuse with a reference maximum bipartite matching."""

import random
from collections import defaultdict
from datetime import timedelta

from curbside.analytics.fleet import zone_cab_reuse
from curbside.operators.trips import VALID_YELLOW_SQL
from tests.comparison import assert_same_rows, check_snapshots_concurrently, duckdb_rows
from tests.rows import to_datetime, make_meter_record, write_snapshot


def maximum_matching_size(pickup_times, dropoff_times):
    pickup_by_cab = {}

    def try_augment(pickup_time, visited):
        for cab, dropoff_time in enumerate(dropoff_times):
            if 0 <= pickup_time - dropoff_time <= 900 and cab not in visited:
                visited.add(cab)
                if cab not in pickup_by_cab or try_augment(pickup_by_cab[cab], visited):
                    pickup_by_cab[cab] = pickup_time
                    return True
        return False

    return sum(try_augment(pickup_time, set()) for pickup_time in pickup_times)


def expected_daily_matches(snapshot):
    columns = "pickup_location_id, pickup_date, dropoff_location_id, seconds"
    sql = f"SELECT {columns}, floor(epoch(tpep_pickup_datetime)) FROM ({VALID_YELLOW_SQL})"
    pickups = defaultdict(list)
    dropoffs = defaultdict(list)
    for origin, day, destination, seconds, pickup_time in duckdb_rows(snapshot, sql):
        pickups[origin, day].append(pickup_time)
        dropoffs[destination].append(pickup_time + seconds)
    for (zone, day), pickup_times in pickups.items():
        if zone is not None:
            reuse_count = maximum_matching_size(pickup_times, dropoffs[zone])
            yield zone, day, len(pickup_times), reuse_count, len(
                pickup_times
            ) - reuse_count


def test_cab_reuse_equals_maximum_matching_size(spark, awkward, empty, small, tmp_path):
    rng = random.Random(6)
    start_time = to_datetime("2025-01-05 22:30")
    trips_around_midnight = [
        make_meter_record(
            start_time
            + timedelta(seconds=150 * rng.randrange(70) + rng.choice([0, 0.9, 1])),
            150 * rng.randint(1, 9),
            vendor_id=n,
            pickup_location_id=rng.choice([1, 2, 3, None]),
            dropoff_location_id=rng.choice([1, 1, 2, 3, None]),
        )
        for n in range(200)
    ]
    dense_snapshot = write_snapshot(tmp_path, {"yellow_trips": trips_around_midnight})

    def assert_matches_reference(snapshot):
        assert_same_rows(
            zone_cab_reuse(spark, snapshot), expected_daily_matches(snapshot)
        )

    check_snapshots_concurrently(
        spark, [dense_snapshot, awkward, empty, small], assert_matches_reference
    )
