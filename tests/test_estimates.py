"""Tests comparing sketch estimates and stratified samples with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from curbside.analytics import estimates
from curbside.analytics.sample import stratified_trip_sample
from curbside.operators.sampling import draw_stratified_sample
from curbside.operators.trips import (
    ROUTED_YELLOW_SQL,
    VALID_BOOKED_SQL,
    VALID_YELLOW_SQL,
)
from tests.comparison import assert_same_rows, duckdb_rows

ROUTE_COLUMNS = "pickup_location_id, dropoff_location_id"


@pytest.fixture(params=["awkward", "empty", "medium"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    values = defaultdict(list)
    sql = (
        f"SELECT month, total_amount, trip_distance, seconds FROM ({VALID_YELLOW_SQL})"
    )
    for month, *measure_values in duckdb_rows(tables, sql):
        for measure, value in zip(estimates.MEASURES, measure_values):
            values[month, measure].append(value)
    rows = estimates.approx_trip_quantiles(spark, tables).collect()
    assert_same_rows(
        [row[:3] for row in rows], [(*key, p) for key in values for p in (50, 90, 99)]
    )
    for row in rows:
        sorted_values = sorted(values[row.month, row.measure])
        min_rank = bisect_left(sorted_values, row.estimate) + 1
        max_rank = bisect_right(sorted_values, row.estimate)
        tolerance = len(sorted_values) / 1000 + 1
        assert row.total_trips == len(sorted_values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(sorted_values) * row.percentile / 100
            <= max_rank + tolerance
        )


def test_approx_distinct_routes_are_within_five_percent_at_every_grain(spark, tables):
    exact_routes = defaultdict(set)
    sql = f"SELECT pickup_date::TEXT, {ROUTE_COLUMNS} FROM ({ROUTED_YELLOW_SQL})"
    for day, *route in duckdb_rows(tables, sql):
        for period in (("day", day), ("month", day[:7]), ("all", "all")):
            exact_routes[period].add(tuple(route))
    rows = estimates.approx_distinct_routes(spark, tables).collect()
    assert_same_rows([row[:2] for row in rows], exact_routes)
    for grain, period, estimate in rows:
        assert (
            abs(estimate - len(exact_routes[grain, period]))
            <= 0.05 * len(exact_routes[grain, period]) + 2
        )


def assert_frequent_routes(rows, counts):
    total = counts.total()
    reported = {row[:2]: row for row in rows}
    assert {route for route, count in counts.items() if count >= 0.002 * total} <= set(
        reported
    )
    for route, row in reported.items():
        assert counts[route] >= 0.001 * total and row.all_rows == total
        assert abs(row.estimated_rows - counts[route]) <= 0.001 * total


def test_frequent_routes_include_all_heavy_hitters_and_exclude_rare_routes(
    spark, tables
):
    routes = duckdb_rows(tables, f"SELECT {ROUTE_COLUMNS} FROM yellow_trips")
    counts = Counter(route for route in routes if None not in route)
    assert_frequent_routes(
        estimates.approx_frequent_routes(spark, tables).collect(), counts
    )


def test_frequent_routes_meet_error_bounds_when_sketch_capacity_is_exceeded(spark):
    total = 600_000
    zone_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 300 = 1 THEN -2 ELSE id END"
    routes_df = (
        spark.range(total).selectExpr(zone_expr, "1L").toDF(*ROUTE_COLUMNS.split(", "))
    )
    counts = Counter(
        (-1 if n % 3 == 0 else -2 if n % 300 == 1 else n, 1) for n in range(total)
    )
    assert_frequent_routes(estimates.find_frequent_routes(routes_df).collect(), counts)


def test_stratified_sample_draws_one_percent_per_zone(spark, tables):
    columns = "trip_id, pickup_location_id, pickup_datetime, total_amount"
    trips = set(duckdb_rows(tables, f"SELECT {columns} FROM ({VALID_BOOKED_SQL})"))
    stratum_sizes = Counter(trip[1] for trip in trips)
    sample_sizes = {zone: math.ceil(size / 100) for zone, size in stratum_sizes.items()}
    sample = stratified_trip_sample(spark, tables).collect()
    assert len({row[:4] for row in sample} & trips) == len(sample)
    assert Counter(row.pickup_location_id for row in sample) == sample_sizes
    assert all(
        row.weight == stratum_sizes[row[1]] / sample_sizes[row[1]] for row in sample
    )


def test_stratified_sample_is_uniform_and_independent_of_order_and_partitioning(spark):
    df = spark.range(60_000).selectExpr("id", "nullif(id % 2, 0) AS stratum")
    sample = draw_stratified_sample(df, "stratum", "id", 100).collect()
    assert_same_rows(
        draw_stratified_sample(df.repartition(7), "stratum", "id", 100, range_bits=3),
        sample,
    )
    positions = sorted(row.id / 60_000 for row in sample)
    assert max(
        abs(position - n / 600) for n, position in enumerate(positions)
    ) < 2 / math.sqrt(600)
