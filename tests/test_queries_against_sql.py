"""Compare every query that can be expressed in SQL with its reference SQL run in DuckDB."""

import pytest

from curbside.analytics import (
    fares,
    fleet,
    readings,
    routes,
    trends,
    weather_effects,
    zones,
)
from curbside.operators import changes, weather_files
from curbside.plans import (
    corrections,
    crawling,
    dashboard,
    datasets,
    deliveries,
    etl,
    extract,
    reports,
    run_history,
    summary_tables,
    trip_facts,
    trip_history,
    weather,
)
from curbside.quality import (
    booked_trips,
    coverage,
    meter_records,
    profile,
    recovery,
    repeats,
    value_drift,
    weather_calls,
)
from curbside.streaming import daily_totals, ingest, weather_demand, zone_demand
from tests.comparison import assert_matches_sql, check_snapshots_concurrently

SQL_BY_QUERY = {
    etl.lake_etl_job: etl.SUMMARY_CONTROL_TOTALS_SQL,
    etl.etl_stage_counts: etl.STAGE_COUNTS_SQL,
    datasets.distinct_meter_records: datasets.DISTINCT_METER_RECORDS_SQL,
    datasets.yellow_clean_trips: datasets.YELLOW_CLEAN_TRIPS_SQL,
    datasets.booked_clean_trips: datasets.BOOKED_CLEAN_TRIPS_SQL,
    datasets.clean_weather: weather_files.DATED_WEATHER_SQL,
    datasets.yellow_daily: datasets.YELLOW_DAILY_SQL,
    datasets.yellow_hourly: datasets.YELLOW_HOURLY_SQL,
    datasets.booked_daily: datasets.BOOKED_DAILY_SQL,
    datasets.trips_with_weather: datasets.TRIPS_WITH_WEATHER_SQL,
    summary_tables.yellow_daily_table: datasets.YELLOW_DAILY_SQL,
    summary_tables.yellow_hourly_table: datasets.YELLOW_HOURLY_SQL,
    summary_tables.booked_weather_table: datasets.TRIPS_WITH_WEATHER_SQL,
    summary_tables.gold_catalog_refresh: summary_tables.PARTITION_INVENTORY_SQL,
    crawling.processed_catalog_crawl: crawling.CRAWLED_COLUMNS_SQL,
    trip_facts.trip_fact_table: trip_facts.TRIP_FACTS_SQL,
    reports.top_days: reports.TOP_DAYS_SQL,
    reports.month_comparison: reports.MONTH_COMPARISON_SQL,
    reports.top_hours: reports.TOP_HOURS_SQL,
    dashboard.dashboard_panels: dashboard.PANEL_POINTS_SQL,
    extract.booked_day_extract: extract.EXTRACTED_DAY_SQL,
    extract.booked_lake_backfill: extract.BACKFILLED_FOLDERS_SQL,
    extract.booked_hourly_range: extract.HOURLY_RANGE_SQL,
    run_history.business_dates: run_history.BUSINESS_DATES_SQL,
    run_history.booked_extract_replay: run_history.REPLAYED_RUNS_SQL,
    run_history.booked_lake_repair: run_history.REPAIRED_FOLDERS_SQL,
    extract.booked_lake_resync: extract.DIFFERING_FOLDERS_SQL,
    run_history.booked_incremental_extract: run_history.INCREMENTAL_ADDITIONS_SQL,
    corrections.booked_changes_upsert: changes.CHANGED_TRIPS_SQL,
    corrections.booked_daily_restatement: corrections.RESTATED_DAYS_SQL,
    trip_history.booked_trip_history: trip_history.TRIP_VERSIONS_SQL,
    weather.weather_ingest: weather.INGESTED_WEATHER_SQL,
    weather.weather_payload_flatten: weather.FLAT_PAYLOADS_SQL,
    weather.weather_files_read: weather_files.PARSED_FILES_SQL,
    weather.booked_weather_repair: weather.REPAIRED_DAYS_SQL,
    deliveries.yellow_schema_drift_read: deliveries.DELIVERY_CONTROL_TOTALS_SQL,
    repeats.yellow_delivery_preview: repeats.DELIVERY_PREVIEW_SQL,
    value_drift.yellow_value_drift: value_drift.VALUE_DRIFT_SQL,
    deliveries.yellow_daily_merge: deliveries.MERGED_DAILY_SQL,
    deliveries.yellow_hourly_upsert: deliveries.UPSERTED_HOURS_SQL,
    meter_records.yellow_reject_quarantine: meter_records.REJECTED_RECORDS_SQL,
    recovery.yellow_reject_recovery: recovery.RECOVERED_TRIPS_SQL,
    meter_records.yellow_vendor_quality: meter_records.VENDOR_QUALITY_SQL,
    meter_records.yellow_reversal_netting: meter_records.NET_REVENUE_SQL,
    repeats.yellow_near_copies: repeats.NEAR_DUPLICATES_SQL,
    profile.yellow_column_profile: profile.COLUMN_PROFILE_SQL,
    booked_trips.booked_double_inserts: booked_trips.DUPLICATE_INSERTS_SQL,
    booked_trips.booked_rule_violations: booked_trips.RULE_VIOLATIONS_SQL,
    booked_trips.booked_fare_outliers: booked_trips.FARE_OUTLIERS_SQL,
    coverage.booked_lake_reconciliation: coverage.EXTRACT_RECONCILIATION_SQL,
    coverage.booked_entry_lag: coverage.ENTRY_LAG_SQL,
    coverage.weather_coverage_gaps: coverage.WEATHER_GAPS_SQL,
    weather_calls.weather_call_failures: weather_calls.FAILED_CALLS_SQL,
    coverage.daily_volume_alerts: coverage.VOLUME_ALERTS_SQL,
    weather_effects.demand_by_weather_condition: weather_effects.DEMAND_BY_CONDITION_SQL,
    weather_effects.weather_demand_correlation: weather_effects.CORRELATIONS_SQL,
    weather_effects.zone_rain_lift: weather_effects.RAIN_LIFT_SQL,
    readings.trip_weather_asof: readings.TRIPS_WITH_LATEST_READING_SQL,
    readings.weather_daily_readings: readings.DAILY_READINGS_SQL,
    trends.monthly_weighted_trend: trends.MONTHLY_TREND_SQL,
    trends.daily_moving_trend: trends.DAILY_TREND_SQL,
    trends.weekday_hour_heatmap: trends.HOUR_OF_WEEK_SQL,
    trends.source_daily_comparison: trends.SOURCE_COMPARISON_SQL,
    fares.payment_tip_mix: fares.PAYMENT_MIX_SQL,
    fares.fare_rate_fit: fares.MONTHLY_FARE_REGRESSION_SQL,
    zones.revenue_rollup: zones.REVENUE_BY_AREA_SQL,
    zones.zone_peak_hours: zones.PEAK_HOURS_SQL,
    zones.zone_net_flow: zones.NET_FLOW_SQL,
    routes.top_routes_by_month: routes.BUSIEST_ROUTES_SQL,
    routes.route_duration_percentiles: routes.RIDE_TIME_PERCENTILES_SQL,
    fleet.peak_concurrent_trips: fleet.DAILY_PEAK_LOAD_SQL,
    fleet.shareable_trips: fleet.POOLING_POTENTIAL_SQL,
    ingest.stream_yellow_hourly: datasets.YELLOW_HOURLY_SQL,
    ingest.stream_booked_to_lake: extract.TRIPS_BY_DAY_FOLDER_SQL,
    ingest.stream_weather_ingest: ingest.CURRENT_WEATHER_SQL,
    weather_demand.stream_booked_weather_daily: weather_demand.DAILY_DEMAND_SQL,
    weather_demand.stream_trip_weather_join: weather_demand.HOURLY_DEMAND_SQL,
    daily_totals.stream_booked_changes: daily_totals.CORRECTED_DAILY_TOTALS_SQL,
    zone_demand.stream_zone_sliding_demand: zone_demand.SLIDING_DEMAND_SQL,
    zone_demand.stream_zone_busy_spells: zone_demand.ZONE_SESSIONS_SQL,
}

# These queries return unrounded means or ratios, whose last digits depend on the order of
# floating-point summation. All other queries must match exactly.
UNROUNDED_QUERIES = {
    dashboard.dashboard_panels,
    fares.fare_rate_fit,
    fares.payment_tip_mix,
    readings.weather_daily_readings,
    trends.monthly_weighted_trend,
    trends.source_daily_comparison,
    trends.weekday_hour_heatmap,
    value_drift.yellow_value_drift,
    weather_demand.stream_booked_weather_daily,
    weather_demand.stream_trip_weather_join,
    weather_effects.demand_by_weather_condition,
    weather_effects.weather_demand_correlation,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, awkward, empty, small, query):
    tolerance = 1e-9 if query in UNROUNDED_QUERIES else 0.0

    def check_snapshot(snapshot):
        assert_matches_sql(
            query(spark, snapshot), snapshot, SQL_BY_QUERY[query], tolerance
        )

    check_snapshots_concurrently(spark, [awkward, empty, small], check_snapshot)
