"""Build the data for the seven dashboard panels as one small table for BI tools to query."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.clock import format_month
from curbside.functions.money import exact_sum_of
from curbside.operators.weather_files import (
    WEATHER_BY_DAY_SQL,
    condition_label,
    deduplicate_weather_by_day,
)
from curbside.plans import datasets
from curbside.plans.reports import busiest_days
from curbside.plans.summary_tables import build_summary_lake
from curbside.schemas import DOUBLE, TEXT, record
from curbside.sources.lake import Lake
from curbside.sources.snapshots import load
from curbside.workspace import checkpoint_dataframe

PANEL_POINT = record(panel=TEXT, label=TEXT, series=TEXT, value=DOUBLE)


def refresh_dashboard(lake: Lake, weather_files_df: DataFrame) -> DataFrame:
    """Recompute all panels from the registered summary tables, then write and register them.

    Each row is one data point: ``label`` is its axis label and ``series`` identifies its line or
    bar. Dates duplicated in the joined table by multiple weather files are deduplicated, using
    the same weather file as the analyses.
    """
    daily_df = lake.catalog.read(lake.daily)
    hourly_df = lake.catalog.read(lake.hourly)
    total_trips = F.sum("total_trips").alias("total_trips")
    fare_per_trip = (exact_sum_of("total_revenue") / F.sum("total_trips")).alias(
        "fare_per_trip"
    )
    by_month_df = daily_df.groupBy(format_month("pickup_date").alias("month")).agg(
        total_trips, fare_per_trip
    )
    by_hour_df = hourly_df.groupBy("pickup_hour").agg(total_trips, fare_per_trip)
    booked_daily_df = checkpoint_dataframe(
        lake.catalog.read(lake.trips_with_weather)
        .groupBy("pickup_date")
        .agg(F.max("total_trips").alias("booked_trips"))
        .join(deduplicate_weather_by_day(weather_files_df), "pickup_date", "left")
    )
    by_condition_df = booked_daily_df.groupBy(condition_label().alias("condition")).agg(
        F.count("*").alias("days"), F.avg("booked_trips").alias("trips_per_day")
    )
    date_label = F.col("pickup_date")
    hour_label = F.format_string("%02d:00", "pickup_hour")
    panel_dfs = [
        _build_panel("daily_trips", daily_df, date_label, "total_trips"),
        _build_panel(
            "daily_revenue", daily_df, date_label, "total_revenue", "avg_fare"
        ),
        _build_panel("busiest_days", busiest_days(lake), date_label, "total_trips"),
        _build_panel(
            "months", by_month_df, F.col("month"), "total_trips", "fare_per_trip"
        ),
        _build_panel(
            "hours_of_day", by_hour_df, hour_label, "total_trips", "fare_per_trip"
        ),
        _build_panel(
            "booked_and_temperature",
            booked_daily_df,
            date_label,
            "booked_trips",
            "temperature_f",
        ),
        _build_panel(
            "booked_by_condition",
            by_condition_df,
            F.col("condition"),
            "days",
            "trips_per_day",
        ),
    ]
    table = lake.summary("dashboard_panels", PANEL_POINT, "panel")
    table.replace(reduce(DataFrame.unionByName, panel_dfs))
    lake.catalog.register(table)
    return lake.catalog.read(table)


def dashboard_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a snapshot's summary tables and return the data points for all seven panels."""
    weather_files_df = load(spark, data_dir, "weather_files")
    return refresh_dashboard(build_summary_lake(spark, data_dir), weather_files_df)


def _build_panel(name: str, df: DataFrame, label: Column, *series: str) -> DataFrame:
    value_cols = [F.col(column).cast("double") for column in series]
    wide_df = df.select(
        F.lit(name).alias("panel"), label.cast("string").alias("label"), *value_cols
    )
    return wide_df.unpivot(["panel", "label"], list(series), "series", "value")


PANEL_POINTS_SQL = f"""
WITH daily AS ({datasets.YELLOW_DAILY_SQL}),
months AS (
    SELECT strftime(pickup_date, '%Y-%m') AS label, sum(total_trips) AS trips,
           sum(total_revenue) AS revenue
    FROM daily GROUP BY 1
), hours AS (
    SELECT printf('%02d:00', pickup_hour) AS label, sum(total_trips) AS trips,
           sum(total_revenue) AS revenue
    FROM ({datasets.YELLOW_HOURLY_SQL}) GROUP BY 1
), booked AS (
    SELECT pickup_date::TEXT AS label, total_trips AS trips, temperature_f AS temperature,
           coalesce(nullif(lower(trim(weather_condition, ' ')), ''), 'unknown') AS condition
    FROM ({datasets.BOOKED_DAILY_SQL}) LEFT JOIN ({WEATHER_BY_DAY_SQL}) USING (pickup_date)
)
SELECT 'daily_trips' AS panel, pickup_date::TEXT AS label, 'total_trips' AS series,
       total_trips::DOUBLE AS value FROM daily
UNION ALL SELECT 'daily_revenue', pickup_date::TEXT, 'total_revenue', total_revenue FROM daily
UNION ALL SELECT 'daily_revenue', pickup_date::TEXT, 'avg_fare', avg_fare FROM daily
UNION ALL (SELECT 'busiest_days', pickup_date::TEXT, 'total_trips', total_trips FROM daily
           ORDER BY total_trips DESC, pickup_date LIMIT 5)
UNION ALL SELECT 'months', label, 'total_trips', trips FROM months
UNION ALL SELECT 'months', label, 'fare_per_trip', revenue / trips FROM months
UNION ALL SELECT 'hours_of_day', label, 'total_trips', trips FROM hours
UNION ALL SELECT 'hours_of_day', label, 'fare_per_trip', revenue / trips FROM hours
UNION ALL SELECT 'booked_and_temperature', label, 'booked_trips', trips FROM booked
UNION ALL SELECT 'booked_and_temperature', label, 'temperature_f', temperature FROM booked
UNION ALL SELECT 'booked_by_condition', condition, 'days', count(*) FROM booked GROUP BY 2
UNION ALL SELECT 'booked_by_condition', condition, 'trips_per_day', avg(trips) FROM booked
          GROUP BY 2
"""
