"""Registry of jobs that can be run by name on a snapshot directory, which they never modify."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from curbside.analytics import (
    estimates,
    fares,
    fleet,
    network,
    readings,
    routes,
    sample,
    trends,
    weather_effects,
    zones,
)
from curbside.models import anomalies, demand, duration, tipping, zone_clusters
from curbside.plans import (
    compaction,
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

Query = Callable[[SparkSession, str], DataFrame]

_REGISTERED_QUERIES: list[Query] = [
    # The main batch job
    etl.lake_etl_job,
    etl.etl_stage_counts,
    # Cleaned and summarized datasets
    datasets.distinct_meter_records,
    datasets.yellow_clean_trips,
    datasets.booked_clean_trips,
    datasets.clean_weather,
    datasets.yellow_daily,
    datasets.yellow_hourly,
    datasets.booked_daily,
    datasets.trips_with_weather,
    # Materialized summary tables and reports
    summary_tables.yellow_daily_table,
    summary_tables.yellow_hourly_table,
    summary_tables.booked_weather_table,
    summary_tables.gold_catalog_refresh,
    crawling.processed_catalog_crawl,
    trip_facts.trip_fact_table,
    reports.top_days,
    reports.month_comparison,
    reports.top_hours,
    dashboard.dashboard_panels,
    # Booked trip ingestion
    extract.booking_batch_append,
    extract.booked_day_extract,
    extract.booked_lake_backfill,
    extract.booked_hourly_range,
    run_history.business_dates,
    run_history.booked_extract_replay,
    run_history.booked_lake_repair,
    extract.booked_lake_resync,
    run_history.booked_incremental_extract,
    compaction.booked_lake_compaction,
    corrections.booked_changes_upsert,
    corrections.booked_daily_restatement,
    trip_history.booked_trip_history,
    # Weather ingestion
    weather.weather_ingest,
    weather.weather_payload_flatten,
    weather.weather_files_read,
    weather.booked_weather_repair,
    # Incremental deliveries of meter records
    deliveries.yellow_schema_drift_read,
    repeats.yellow_delivery_preview,
    value_drift.yellow_value_drift,
    deliveries.yellow_daily_merge,
    deliveries.yellow_hourly_upsert,
    # Data quality
    meter_records.yellow_reject_quarantine,
    recovery.yellow_reject_recovery,
    meter_records.yellow_vendor_quality,
    meter_records.yellow_reversal_netting,
    repeats.yellow_near_copies,
    profile.yellow_column_profile,
    booked_trips.booked_double_inserts,
    booked_trips.booked_rule_violations,
    booked_trips.booked_fare_outliers,
    coverage.booked_lake_reconciliation,
    coverage.booked_entry_lag,
    coverage.weather_coverage_gaps,
    weather_calls.weather_call_failures,
    coverage.daily_volume_alerts,
    # Analytics
    weather_effects.demand_by_weather_condition,
    weather_effects.weather_demand_correlation,
    weather_effects.zone_rain_lift,
    readings.trip_weather_asof,
    readings.weather_daily_readings,
    trends.monthly_weighted_trend,
    trends.daily_moving_trend,
    trends.weekday_hour_heatmap,
    trends.source_daily_comparison,
    fares.payment_tip_mix,
    fares.fare_rate_fit,
    zones.revenue_rollup,
    zones.zone_peak_hours,
    zones.zone_net_flow,
    routes.top_routes_by_month,
    routes.route_duration_percentiles,
    routes.route_duration_clipping,
    fleet.peak_concurrent_trips,
    fleet.shareable_trips,
    fleet.zone_cab_reuse,
    network.zone_flow_rank,
    network.zone_travel_times,
    network.zone_catchments,
    estimates.approx_trip_quantiles,
    estimates.approx_distinct_routes,
    estimates.approx_frequent_routes,
    sample.stratified_trip_sample,
    # Streaming
    ingest.stream_yellow_hourly,
    ingest.stream_booked_to_lake,
    ingest.stream_weather_ingest,
    weather_demand.stream_booked_weather_daily,
    weather_demand.stream_trip_weather_join,
    daily_totals.stream_booked_changes,
    zone_demand.stream_zone_sliding_demand,
    zone_demand.stream_zone_busy_spells,
    # Models
    duration.trip_duration_model,
    demand.hourly_demand_forecast,
    tipping.tip_likelihood_model,
    zone_clusters.zone_profile_clusters,
    anomalies.trip_anomaly_scores,
]

QUERIES = {query.__name__: query for query in _REGISTERED_QUERIES}
