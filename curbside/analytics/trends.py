"""Demand and revenue trends by month, day and hour of the week."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.clock import format_month
from curbside.functions.money import to_dollars
from curbside.operators.summaries import aggregate_hourly_totals, aggregate_totals
from curbside.operators.trips import (
    VALID_BOOKED_SQL,
    VALID_YELLOW_SQL,
    clean_booked_trips,
    clean_yellow_trips,
)
from curbside.sources.snapshots import load


def compute_monthly_trend(trips: DataFrame) -> DataFrame:
    """Compute monthly trip count, revenue, average fare and revenue ratios to earlier months.

    Each month's totals are replicated 1 and 12 months ahead, so comparing against a month with no
    trips yields null instead of falling back to an earlier month.
    """
    lagged_totals = aggregate_totals(trips, "month_start").withColumn(
        "lag", F.explode(F.lit([0, 1, 12]))
    )
    revenue = _lagged("total_cents", 0).cast("double")
    return (
        lagged_totals.groupBy(F.add_months("month_start", "lag").alias("month"))
        .agg(
            _lagged("total_trips", 0).alias("total_trips"),
            to_dollars(revenue).alias("total_revenue"),
            (to_dollars(revenue) / _lagged("total_trips", 0)).alias("avg_fare"),
            F.try_divide(revenue, _lagged("total_cents", 1)).alias("vs_previous_month"),
            F.try_divide(revenue, _lagged("total_cents", 12)).alias("vs_previous_year"),
        )
        .filter(F.col("total_trips").isNotNull())
        .withColumn("month", format_month("month"))
    )


def compute_daily_trend(trips: DataFrame) -> DataFrame:
    """Compute daily trips with a 7-day moving average and lag, plus daily and month-to-date revenue."""
    lagged_totals = aggregate_totals(trips, "pickup_date").withColumn(
        "lag", F.explode(F.lit(list(range(8))))
    )
    trips_7d = F.sum(F.when(F.col("lag") < 7, F.col("total_trips")))
    month_to_date_window = Window.partitionBy(F.trunc("pickup_date", "month")).orderBy(
        "pickup_date"
    )
    return (
        lagged_totals.groupBy(F.date_add("pickup_date", "lag").alias("pickup_date"))
        .agg(
            _lagged("total_trips", 0).alias("total_trips"),
            _lagged("total_cents", 0).alias("total_cents"),
            (trips_7d / 7).alias("trips_7d_avg"),
            F.coalesce(_lagged("total_trips", 7), F.lit(0)).alias("trips_week_before"),
        )
        .filter(F.col("total_trips").isNotNull())
        .select(
            "pickup_date",
            "total_trips",
            to_dollars("total_cents").alias("total_revenue"),
            "trips_7d_avg",
            "trips_week_before",
            to_dollars(F.sum("total_cents").over(month_to_date_window)).alias(
                "revenue_month_to_date"
            ),
        )
    )


def aggregate_by_hour_of_week(trips: DataFrame) -> DataFrame:
    """Compute trip count and mean total and duration for all 168 hours of the week (Monday = 1)."""
    first_hour = F.min("pickup_hour").over(Window.partitionBy("pickup_date"))
    hourly_totals = aggregate_hourly_totals(trips).withColumns(
        {
            "weekday": F.weekday("pickup_date") + 1,
            "opens_date": F.col("pickup_hour") == first_hour,
        }
    )
    hour_grid = trips.sparkSession.range(7 * 24, numPartitions=1).selectExpr(
        "int(id div 24 + 1) AS weekday",
        "int(id % 24) AS pickup_hour",
        "0L AS total_trips",
    )
    weekday_hour_totals = (
        hourly_totals.unionByName(hour_grid, allowMissingColumns=True)
        .groupBy("weekday", "pickup_hour")
        .agg(
            F.sum("total_trips").alias("total_trips"),
            F.sum("total_cents").alias("total_cents"),
            F.sum("duration_seconds").alias("duration_seconds"),
            F.count_if("opens_date").alias("dates_opened"),
        )
    )
    dates_per_weekday = F.sum("dates_opened").over(Window.partitionBy("weekday"))
    return weekday_hour_totals.select(
        "weekday",
        "pickup_hour",
        "total_trips",
        F.try_divide("total_trips", dates_per_weekday).alias("trips_per_day"),
        F.try_divide(to_dollars("total_cents"), "total_trips").alias("avg_fare"),
        F.try_divide("duration_seconds", F.col("total_trips") * 60).alias(
            "avg_duration_mins"
        ),
    )


def compare_sources(yellow: DataFrame, booked: DataFrame) -> DataFrame:
    """Compare yellow cab and booked trip totals for each day with trips in either source."""

    def aggregate_daily(trips: DataFrame, source: str) -> DataFrame:
        return aggregate_totals(trips, "pickup_date").select(
            "pickup_date",
            F.col("total_trips").alias(f"{source}_count"),
            to_dollars("total_cents").alias(f"{source}_revenue"),
        )

    daily_totals = (
        aggregate_daily(yellow, "yellow")
        .join(aggregate_daily(booked, "booked"), "pickup_date", "full")
        .fillna(0)
    )
    total_count = F.col("yellow_count") + F.col("booked_count")
    return daily_totals.select(
        "pickup_date",
        "yellow_count",
        "booked_count",
        "yellow_revenue",
        "booked_revenue",
        F.try_divide("yellow_revenue", "yellow_count").alias("yellow_avg_total"),
        F.try_divide("booked_revenue", "booked_count").alias("booked_avg_total"),
        (F.col("booked_count") / total_count).alias("booked_share"),
    )


def monthly_weighted_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yellow cab trend by year and month, with trip-weighted average fares."""
    return compute_monthly_trend(
        clean_yellow_trips(load(spark, data_dir, "yellow_trips"))
    )


def daily_moving_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily trend in yellow cab trips and revenue."""
    return compute_daily_trend(
        clean_yellow_trips(load(spark, data_dir, "yellow_trips"))
    )


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yellow cab demand, fares and trip duration for every hour of the week."""
    return aggregate_by_hour_of_week(
        clean_yellow_trips(load(spark, data_dir, "yellow_trips"))
    )


def source_daily_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both trip sources by day using the same metric definitions."""
    return compare_sources(
        clean_yellow_trips(load(spark, data_dir, "yellow_trips")),
        clean_booked_trips(load(spark, data_dir, "booked_trips")),
    )


def _lagged(column: str, lag: int) -> Column:
    """Return an aggregate expression for ``column`` from ``lag`` periods earlier, null if absent."""
    return F.max(F.when(F.col("lag") == lag, F.col(column)))


MONTHLY_TREND_SQL = f"""
WITH months AS (
    SELECT month, min(year(pickup_date) * 12 + month(pickup_date)) AS number,
           count(*) AS total_trips, sum(cents) / 100 AS total_revenue
    FROM ({VALID_YELLOW_SQL}) GROUP BY month
)
SELECT this.month, this.total_trips, this.total_revenue,
       this.total_revenue / this.total_trips AS avg_fare,
       this.total_revenue / last_month.total_revenue AS vs_previous_month,
       this.total_revenue / last_year.total_revenue AS vs_previous_year
FROM months this
LEFT JOIN months last_month ON last_month.number = this.number - 1
LEFT JOIN months last_year ON last_year.number = this.number - 12
"""

DAILY_TREND_SQL = f"""
SELECT pickup_date, total_trips, cents / 100 AS total_revenue,
       sum(total_trips) OVER (ORDER BY pickup_date RANGE INTERVAL 6 DAY PRECEDING) / 7
           AS trips_7d_avg,
       coalesce(max(total_trips) OVER (
           ORDER BY pickup_date RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING
       ), 0) AS trips_week_before,
       sum(cents) OVER (PARTITION BY month ORDER BY pickup_date) / 100 AS revenue_month_to_date
FROM (
    SELECT pickup_date, month, count(*) AS total_trips, sum(cents) AS cents
    FROM ({VALID_YELLOW_SQL}) GROUP BY 1, 2
)
"""

HOUR_OF_WEEK_SQL = f"""
WITH trips AS (SELECT *, isodow(pickup_date)::INT AS weekday FROM ({VALID_YELLOW_SQL})),
dates AS (SELECT weekday, count(DISTINCT pickup_date) AS n FROM trips GROUP BY 1),
grid AS (SELECT (i // 24 + 1)::INT AS weekday, (i % 24)::INT AS pickup_hour FROM range(168) t(i))
SELECT weekday, pickup_hour, count(cents) AS total_trips, count(cents) / max(n) AS trips_per_day,
       avg(cents) / 100 AS avg_fare, avg(seconds) / 60 AS avg_duration_mins
FROM grid LEFT JOIN trips USING (weekday, pickup_hour) LEFT JOIN dates USING (weekday)
GROUP BY 1, 2
"""

SOURCE_COMPARISON_SQL = f"""
SELECT pickup_date, count(yellow) AS yellow_count, count(booked) AS booked_count,
       coalesce(sum(yellow), 0) / 100 AS yellow_revenue,
       coalesce(sum(booked), 0) / 100 AS booked_revenue,
       avg(yellow) / 100 AS yellow_avg_total, avg(booked) / 100 AS booked_avg_total,
       count(booked) / count(*) AS booked_share
FROM (
    SELECT pickup_date, cents AS yellow FROM ({VALID_YELLOW_SQL})
    UNION ALL BY NAME SELECT pickup_date, cents AS booked FROM ({VALID_BOOKED_SQL})
)
GROUP BY pickup_date
"""
