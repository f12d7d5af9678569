"""Tests comparing iterative algorithms with Python reference implementations."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import pairwise, product
from statistics import mean, median_low, pvariance

import numpy as np
import pytest

from curbside.analytics.network import (
    zone_catchments,
    zone_flow_rank,
    zone_travel_times,
)
from curbside.analytics.routes import route_duration_clipping
from curbside.operators.trips import ROUTED_YELLOW_SQL
from tests.comparison import assert_same_rows, check_snapshots_concurrently, duckdb_rows
from tests.rows import make_meter_record, write_snapshot


def make_route_trips(source, target, *durations):
    return [
        make_meter_record(
            seconds=seconds,
            vendor_id=n,
            pickup_location_id=source,
            dropoff_location_id=target,
        )
        for n, seconds in enumerate(durations)
    ]


@pytest.fixture(scope="module")
def tangled(tmp_path_factory) -> str:
    """Write a snapshot with a long path to a sink, a cycle, tied shortest paths and outliers."""
    path = [14, 3, 12, 5, 10, 7, 8, 9, 6, 11, 4]
    edges = [*pairwise(path), *pairwise([20, 21, 22, 23, 24, 20])]
    records = [
        record for edge in edges for record in make_route_trips(*edge, 50, 60, 70, 900)
    ]
    records += (
        make_route_trips(14, 12, 120, 120, 120)
        + make_route_trips(3, 10, 500, 500, 500)
        + make_route_trips(14, 4, 1, 1)
    )
    records += make_route_trips(30, 30, *[100] * 9, 200)
    records += make_route_trips(31, 31, *[100] * 30, *(200 * 6**n for n in range(7)))
    for zone, base_seconds in enumerate([1_000, 10_000_000, 200_000_000_000], 32):
        records += make_route_trips(zone, zone, *[base_seconds] * 100, base_seconds + 1)
    return write_snapshot(tmp_path_factory.mktemp("tangled"), {"yellow_trips": records})


def query_routed_trips(city):
    columns = "month, pickup_location_id, dropoff_location_id, seconds"
    return duckdb_rows(city, f"SELECT {columns} FROM ({ROUTED_YELLOW_SQL})")


def durations_by_route(city):
    durations = defaultdict(list)
    for _, source, target, seconds in query_routed_trips(city):
        durations[source, target].append(seconds)
    return durations


def solved_balance_equations(city):
    routes = durations_by_route(city)
    zones = sorted({zone for route in routes for zone in route})
    n = len(zones)
    counts = np.array(
        [len(routes.get(pair, ())) for pair in product(zones, zones)]
    ).reshape(n, n)
    transition_matrix = np.array(
        [row / row.sum() if row.any() else np.ones(n) / n for row in counts]
    )
    scores = np.linalg.solve(np.eye(n) - 0.85 * transition_matrix.T, np.ones(n))
    return zip(zones, counts.sum(1), counts.sum(0), scores / scores.sum())


def shortest_chains(city):
    edge_weights = {
        (source, target): median_low(durations)
        for (source, target), durations in durations_by_route(city).items()
        if source != target and len(durations) >= 3
    }
    min_costs = {route: (seconds, 1) for route, seconds in edge_weights.items()}
    for via, source, target in product(
        {zone for route in edge_weights for zone in route}, repeat=3
    ):
        if (
            source != target
            and (source, via) in min_costs
            and (via, target) in min_costs
        ):
            candidate_cost = tuple(
                map(sum, zip(min_costs[source, via], min_costs[via, target]))
            )
            min_costs[source, target] = min(
                candidate_cost, min_costs.get((source, target), (math.inf,))
            )
    return [
        (*route, *cost, edge_weights.get(route)) for route, cost in min_costs.items()
    ]


def connected_groups(city):
    flows = Counter(trip[:3] for trip in query_routed_trips(city) if trip[1] != trip[2])
    top_targets = {}
    for month, source, target in sorted(
        flows, key=lambda flow: (-flows[flow], flow[2])
    ):
        top_targets.setdefault((month, source), target)
    components = {
        (month, zone): {zone} for month, *endpoints in flows for zone in endpoints
    }
    for (month, source), target in top_targets.items():
        merged = components[month, source] | components[month, target]
        components.update({(month, zone): merged for zone in merged})
    return [
        (*node, top_targets.get(node), min(component), len(component))
        for node, component in components.items()
    ]


def clipped_in_fractions(city):
    def sigma_clip(values, passes=0):
        mean_value = mean(values)
        max_squared_deviation = 9 * pvariance(values)
        inliers = [
            value
            for value in values
            if (value - mean_value) ** 2 <= max_squared_deviation
        ]
        return (
            (len(inliers), passes, float(mean_value))
            if inliers == values
            else sigma_clip(inliers, passes + 1)
        )

    return [
        (*route, len(durations), *sigma_clip(list(map(Fraction, durations))))
        for route, durations in durations_by_route(city).items()
    ]


@pytest.mark.parametrize(
    ("query", "solution", "tolerance"),
    [
        (zone_flow_rank, solved_balance_equations, 1e-9),
        (zone_travel_times, shortest_chains, 0),
        (zone_catchments, connected_groups, 0),
        (route_duration_clipping, clipped_in_fractions, 0),
    ],
)
def test_iterative_query_matches_reference_solution(
    spark, tangled, awkward, empty, small, query, solution, tolerance
):
    def assert_matches_reference(city):
        assert_same_rows(query(spark, city), solution(city), tolerance)

    check_snapshots_concurrently(
        spark, [tangled, awkward, empty, small], assert_matches_reference
    )
