"""Standard reports that query the registered summary tables rather than trip-level data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.money import exact_sum_of, rounded_mean_of
from curbside.plans import datasets
from curbside.sources.lake import Lake


def busiest_days(lake: Lake, count: int = 5) -> DataFrame:
    """Return the top ``count`` days by trip count, breaking ties by earliest date."""
    return (
        lake.catalog.read(lake.daily)
        .select("pickup_date", "total_trips", "total_revenue")
        .orderBy(F.desc("total_trips"), "pickup_date")
        .limit(count)
    )


def compare_months(lake: Lake) -> DataFrame:
    """Aggregate daily metrics by calendar month across all years.

    ``avg_fare`` is the unweighted mean of the daily averages.
    """
    return (
        lake.catalog.read(lake.daily)
        .groupBy("pickup_month")
        .agg(
            F.sum("total_trips").alias("total_trips"),
            exact_sum_of("total_revenue").alias("total_revenue"),
            rounded_mean_of("avg_fare").alias("avg_fare"),
        )
        .orderBy("pickup_month")
    )


def busiest_hours(lake: Lake, count: int = 5) -> DataFrame:
    """Return the top ``count`` hours of the day by trip count.

    ``avg_fare`` is the unweighted mean of each date's average for that hour.
    """
    return (
        lake.catalog.read(lake.hourly)
        .groupBy("pickup_hour")
        .agg(
            F.sum("total_trips").alias("total_trips"),
            rounded_mean_of("avg_fare").alias("avg_fare"),
        )
        .orderBy(F.desc("total_trips"), "pickup_hour")
        .limit(count)
    )


def top_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and register a snapshot's daily table, and report its five busiest days."""
    return busiest_days(_lake_with_daily_table(spark, data_dir))


def month_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and register a snapshot's daily table, and compare its months."""
    return compare_months(_lake_with_daily_table(spark, data_dir))


def top_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and register a snapshot's hourly table, and report its five busiest hours."""
    lake = Lake.scratch(spark)
    lake.hourly.replace(datasets.yellow_hourly(spark, data_dir))
    lake.catalog.register(lake.hourly)
    return busiest_hours(lake)


def _lake_with_daily_table(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    lake.daily.replace(datasets.yellow_daily(spark, data_dir))
    lake.catalog.register(lake.daily)
    return lake


TOP_DAYS_SQL = f"""
SELECT pickup_date, total_trips, total_revenue FROM ({datasets.YELLOW_DAILY_SQL})
ORDER BY total_trips DESC, pickup_date LIMIT 5
"""

MONTH_COMPARISON_SQL = f"""
SELECT pickup_month, sum(total_trips)::BIGINT AS total_trips,
       sum(round(total_revenue * 100)) / 100 AS total_revenue,
       round(sum(round(avg_fare * 100)) / count(*)) / 100 AS avg_fare
FROM ({datasets.YELLOW_DAILY_SQL}) GROUP BY pickup_month ORDER BY pickup_month
"""

TOP_HOURS_SQL = f"""
SELECT pickup_hour, sum(total_trips)::BIGINT AS total_trips,
       round(sum(round(avg_fare * 100)) / count(*)) / 100 AS avg_fare
FROM ({datasets.YELLOW_HOURLY_SQL}) GROUP BY pickup_hour ORDER BY 2 DESC, pickup_hour LIMIT 5
"""
