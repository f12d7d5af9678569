"""Tests for model holdout accuracy, data leakage and edge-case handling."""

import json
import math
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path
from statistics import mean, median

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from curbside.models import (
    anomalies,
    demand,
    duration,
    tipping,
    training,
    zone_clusters,
)
from curbside.operators.kmeans import assign_to_centres, fit_centres
from curbside.operators.trips import (
    VALID_BOOKED_SQL,
    VALID_YELLOW_SQL,
    clean_booked_trips,
    clean_yellow_trips,
)
from curbside.operators.weather_files import deduplicate_weather_by_day
from curbside.schemas import DOUBLE, INT, record
from curbside.sources.snapshots import load, table_path
from tests.awkward import generate_edge_case_tables
from tests.comparison import (
    assert_same_rows,
    check_snapshots_concurrently,
    duckdb_rows,
    with_row_counter,
)
from tests.rows import booked, make_df, make_meter_record, write_snapshot

HOLDOUT_FILTER = "pickup_date >= '2025-06-01'"
POINT = record(key=INT, vector=ArrayType(DOUBLE))


def query_booked_rows(snapshot, columns, condition):
    return duckdb_rows(
        snapshot, f"SELECT {columns} FROM ({VALID_BOOKED_SQL}) WHERE {condition}"
    )


def predicted_durations(spark, snapshot):
    rows = duration.trip_duration_model(spark, snapshot).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        query_booked_rows(snapshot, "trip_id, seconds / 60", HOLDOUT_FILTER),
    )
    assert all(0 < row.predicted_mins < math.inf for row in rows)
    return rows


def predicted_tips(spark, snapshot):
    rows = tipping.tip_likelihood_model(spark, snapshot).collect()
    scoring_filter = f"{HOLDOUT_FILTER} AND payment_type = 1 AND tip_amount IS NOT NULL"
    expected = query_booked_rows(snapshot, "trip_id, tip_amount > 0", scoring_filter)
    assert_same_rows([row[:2] for row in rows], expected)
    assert all(0 <= row.tip_probability <= 1 for row in rows)
    return rows


def query_hourly_counts(snapshot):
    sql = f"SELECT pickup_date, pickup_hour, count(*) FROM ({VALID_YELLOW_SQL}) GROUP BY ALL"
    return {
        (day, hour): trip_count for day, hour, trip_count in duckdb_rows(snapshot, sql)
    }


def predicted_demand(spark, snapshot):
    rows = demand.hourly_demand_forecast(spark, snapshot).collect()
    counts = query_hourly_counts(snapshot)
    july_hours = product((date(2025, 7, day) for day in range(1, 32)), range(24))
    assert_same_rows(
        [row[:3] for row in rows], [(*hour, counts.get(hour, 0)) for hour in july_hours]
    )
    assert all(0 <= row.predicted_trips < math.inf for row in rows)
    return rows


@pytest.fixture(scope="module")
def without_history(tmp_path_factory) -> str:
    tables = generate_edge_case_tables()
    cutoff = datetime(2025, 7, 1)
    pickup_columns = {
        "booked_trips": "pickup_datetime",
        "yellow_trips": "tpep_pickup_datetime",
    }
    for name, pickup_column in pickup_columns.items():
        tables[name] = [
            row for row in tables[name] if (row[pickup_column] or cutoff) >= cutoff
        ]
    return write_snapshot(tmp_path_factory.mktemp("without-history"), tables)


@pytest.mark.parametrize(
    "predicted", [predicted_durations, predicted_tips, predicted_demand]
)
def test_every_holdout_row_gets_valid_prediction(
    spark, awkward, without_history, empty, predicted
):
    check_snapshots_concurrently(
        spark,
        [awkward, without_history, empty],
        lambda snapshot: predicted(spark, snapshot),
    )


def test_duration_model_beats_median_baseline(spark, medium):
    rows = predicted_durations(spark, medium)
    ((baseline_mins,),) = query_booked_rows(
        medium, "median(seconds) / 60", f"NOT {HOLDOUT_FILTER}"
    )
    median_abs_error = median(abs(row.predicted_mins - row.actual_mins) for row in rows)
    assert median_abs_error <= 0.6 * median(
        abs(baseline_mins - row.actual_mins) for row in rows
    )


def test_tip_probabilities_meet_auc_and_calibration_thresholds(spark, medium):
    _, tipped, probability = map(np.array, zip(*predicted_tips(spark, medium)))
    assert (probability[tipped, None] > probability[~tipped]).mean() >= 0.6
    assert abs(probability.mean() - tipped.mean()) <= 0.05


@pytest.fixture(scope="module")
def flooded(medium, tmp_path_factory) -> str:
    """Copy the medium snapshot, adding a spike that puts a third of all trips in one hour."""
    table_names = ("yellow_trips", "weather_files")
    tables = {
        name: pq.read_table(table_path(medium, name)).to_pylist()
        for name in table_names
    }
    spike_vendor_ids = range(len(tables["yellow_trips"]) // 2)
    tables["yellow_trips"] += [
        make_meter_record("2025-06-11 08:00", vendor_id=n) for n in spike_vendor_ids
    ]
    return write_snapshot(tmp_path_factory.mktemp("flooded"), tables)


@pytest.mark.parametrize("history", ["medium", "flooded"])
def test_forecast_beats_seasonal_naive_baseline(spark, request, history):
    snapshot = request.getfixturevalue(history)
    rows = predicted_demand(spark, snapshot)
    counts = query_hourly_counts(snapshot)
    last_week = {
        day.weekday(): day for day in (date(2025, 6, n) for n in range(24, 31))
    }
    baseline = [
        counts.get((last_week[day.weekday()], hour), 0) for day, hour, *_ in rows
    ]
    mean_abs_error = mean(abs(row.predicted_trips - row.actual_trips) for row in rows)
    assert mean_abs_error <= mean(
        abs(prediction - row.actual_trips) for prediction, row in zip(baseline, rows)
    )


def test_saved_models_have_no_target_leakage(spark, awkward, tmp_path):
    raw_df = load(spark, awkward, "booked_trips")
    trips_df = clean_booked_trips(raw_df)
    weather_df = deduplicate_weather_by_day(load(spark, awkward, "weather_files"))
    amount_overrides = {"tip_amount": F.lit(77.0), "total_amount": F.lit(99.0)}
    dropoff_override = {
        "dropoff_datetime": F.expr("pickup_datetime + INTERVAL 9 HOURS")
    }

    duration.train(trips_df, weather_df, f"{tmp_path}/duration")
    altered_df = clean_booked_trips(
        trips_df.withColumns(amount_overrides | dropoff_override).drop("fare_amount")
    )
    before_df, after_df = (
        duration.predict(df, weather_df, f"{tmp_path}/duration")
        for df in (trips_df, altered_df)
    )
    assert_same_rows(before_df.drop("actual_mins"), after_df.drop("actual_mins"))

    tipping.train(tipping.filter_card_trips(trips_df), f"{tmp_path}/tips")
    altered_df = clean_booked_trips(trips_df.withColumns(amount_overrides))
    before_df, after_df = (
        tipping.predict(df, f"{tmp_path}/tips") for df in (trips_df, altered_df)
    )
    assert_same_rows(before_df.drop("tipped"), after_df.drop("tipped"))


def test_forecast_has_no_leakage_from_holdout_month(spark, awkward, tmp_path):
    tables = generate_edge_case_tables()
    tables["yellow_trips"] += [
        make_meter_record("2025-07-01 00:00", vendor_id=n) for n in range(500)
    ]
    spike_snapshot = write_snapshot(tmp_path, tables)
    before_df, after_df = (
        demand.hourly_demand_forecast(spark, snapshot)
        for snapshot in (awkward, spike_snapshot)
    )
    assert_same_rows(
        before_df.drop("actual_trips"), after_df.drop("actual_trips"), tolerance=1e-6
    )


def test_forecast_uses_multi_year_history_but_ignores_outlier_dates(spark, tmp_path):
    def forecast_mean_3am_demand(extra_trips):
        recent_trips = [
            make_meter_record(f"2025-06-{day} 12:00") for day in range(10, 30)
        ]
        snapshot = write_snapshot(
            tmp_path, {"yellow_trips": recent_trips + extra_trips}
        )
        forecast_df = demand.hourly_demand_forecast(spark, snapshot).filter(
            "pickup_hour = 3"
        )
        return forecast_df.agg(F.avg("predicted_trips")).first()[0]

    baseline = forecast_mean_3am_demand([])
    assert (
        forecast_mean_3am_demand(
            [make_meter_record(f"2022-06-{day} 03:00") for day in range(10, 30)]
        )
        > 3 * baseline
    )
    assert forecast_mean_3am_demand(
        [make_meter_record("2001-01-01 03:00")]
    ) == pytest.approx(baseline)


def test_duration_model_learns_per_zone_effects_without_capping_predictions(
    spark, tmp_path
):
    hours_by_zone = {1: 5, 308: 10}
    trips = [
        booked(
            1000 * zone + n,
            "2025-01-06 10:00",
            3600 * hours_by_zone[zone],
            pickup_location_id=zone,
        )
        for zone, n in product(hours_by_zone, range(200))
    ]
    trips += [
        booked(zone, "2025-06-02 10:00", pickup_location_id=zone)
        for zone in (1, 308, 615)
    ]
    predictions_df = duration.trip_duration_model(
        spark, write_snapshot(tmp_path, {"booked_trips": trips})
    )
    predicted_mins = dict(predictions_df.select("trip_id", "predicted_mins").collect())
    assert predicted_mins == pytest.approx(
        {1: 300, 308: 600, 615: math.sqrt(300 * 600)}, rel=0.05
    )


def test_quality_metrics_are_written_to_model_directory(spark, tmp_path):
    training.report_quality(spark, str(tmp_path), {"trips": 3})
    assert json.loads(Path(tmp_path, "quality.json").read_text()) == {"trips": 3}


def test_zones_are_assigned_to_nearest_stored_centre(spark, lake, medium):
    hourly_count_exprs = ", ".join(
        f"count(*) FILTER (pickup_hour = {hour})" for hour in range(24)
    )
    sql = f"SELECT pickup_location_id, [{hourly_count_exprs}] FROM ({VALID_YELLOW_SQL}) GROUP BY 1"
    counts = {
        zone: n
        for zone, n in duckdb_rows(medium, sql)
        if zone is not None and sum(n) >= 50
    }
    trips_df = clean_yellow_trips(load(spark, medium, "yellow_trips"))
    zones, totals, clusters, distances = zip(
        *zone_clusters.cluster_zones(lake, trips_df).collect()
    )
    assert dict(zip(zones, totals)) == {zone: sum(n) for zone, n in counts.items()}

    profiles = np.array([counts[zone] for zone in zones]) / np.array(totals)[:, None]
    centres = np.array([profiles[np.equal(clusters, n)].mean(axis=0) for n in range(4)])
    stored_centres = sorted(zone_clusters.centres_table(lake).read().collect())
    assert np.allclose([row.profile for row in stored_centres], centres)
    assert np.allclose(
        distances, np.linalg.norm(profiles[:, None] - centres, axis=2).min(axis=1)
    )


def test_kmeans_is_near_optimal_and_independent_of_partitioning(spark):
    vectors = np.random.default_rng(4).random((7, 3))
    points_df = make_df(
        spark, POINT, [{"key": n, "vector": list(v)} for n, v in enumerate(vectors)]
    )

    def compute_inertia(labels):
        clusters = (vectors[np.equal(labels, label)] for label in set(labels))
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    centres = fit_centres(points_df, "key", "vector", 4)
    assignments = sorted(assign_to_centres(points_df, "vector", centres).collect())
    min_inertia = min(map(compute_inertia, product(range(4), repeat=len(vectors))))
    assert (
        compute_inertia([row.cluster_id for row in assignments]) <= 1.25 * min_inertia
    )
    assert np.allclose(
        fit_centres(points_df.repartition(5), "key", "vector", 4), centres
    )


@pytest.mark.parametrize("vectors", [[], [[1.0]], [[1.0], [1.0], [2.0]]])
def test_kmeans_returns_no_more_centres_than_distinct_points(spark, vectors):
    points_df = make_df(
        spark, POINT, [{"key": n, "vector": v} for n, v in enumerate(vectors)]
    )
    centres = fit_centres(points_df, "key", "vector", 4)
    assert list(map(tuple, centres)) == sorted(set(map(tuple, vectors)))


def test_every_valid_trip_gets_finite_anomaly_score(spark, snapshot):
    scores = [
        row.anomaly_score
        for row in anomalies.trip_anomaly_scores(spark, snapshot).collect()
    ]
    assert [(len(scores),)] == duckdb_rows(
        snapshot, f"SELECT count(*) FROM ({VALID_YELLOW_SQL})"
    )
    assert all(0 <= score < math.inf for score in scores)


def test_only_injected_anomalies_are_flagged(spark, tmp_path):
    start = datetime(2025, 1, 5)
    normal_trips = [
        make_meter_record(start + timedelta(minutes=n), 500 + n) for n in range(200)
    ]
    anomalous_trips = [
        make_meter_record(seconds=90_000, vendor_id=2),
        make_meter_record(fare_amount=80.0, total_amount=82.0, vendor_id=3),
        make_meter_record(total_amount=100.0, vendor_id=4),
    ]
    snapshot = write_snapshot(
        tmp_path, {"yellow_trips": normal_trips + anomalous_trips}
    )
    flagged_df = anomalies.trip_anomaly_scores(spark, snapshot).filter("is_anomaly")
    assert_same_rows(
        flagged_df.select("vendor_id", "main_signal"),
        [(2, "speed"), (3, "fare_per_mile"), (4, "unexplained_total")],
    )


def test_anomaly_scoring_scans_source_once(spark, awkward, monkeypatch):
    source_df, rows_read = with_row_counter(load(spark, awkward, "yellow_trips"))
    monkeypatch.setattr(anomalies, "load", lambda *_: source_df)
    anomalies.trip_anomaly_scores(spark, awkward).collect()
    assert rows_read.value == len(generate_edge_case_tables()["yellow_trips"])
