"""Build, write and register the individual summary tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators.summaries import with_weather
from curbside.operators.weather_files import select_dated_weather
from curbside.plans import datasets
from curbside.plans.etl import rebuild_yellow_tables
from curbside.sources.catalog import Catalog
from curbside.sources.lake import Lake
from curbside.sources.snapshots import load
from curbside.sources.tables import StoredTable
from curbside.workspace import run_concurrently


def yellow_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily yellow taxi summary, partitioned by month, and read it back."""
    table = Lake.scratch(spark).daily
    table.replace(datasets.yellow_daily(spark, data_dir))
    return table.read()


def yellow_hourly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly yellow taxi summary, partitioned by date, and read it back."""
    table = Lake.scratch(spark).hourly
    table.replace(datasets.yellow_hourly(spark, data_dir))
    return table.read()


def booked_weather_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily booked metrics joined with weather, partitioned by date, and read them back."""
    lake = Lake.scratch(spark)
    lake.weather.import_files(load(spark, data_dir, "weather_files"))
    daily = datasets.booked_daily(spark, data_dir)
    lake.trips_with_weather.replace(
        with_weather(daily, select_dated_weather(lake.weather.read()))
    )
    return lake.trips_with_weather.read()


def write_summaries(lake: Lake, data_dir: str) -> None:
    """Write the three summary tables for a snapshot."""
    spark = lake.spark
    run_concurrently(
        spark,
        lambda: rebuild_yellow_tables(lake, load(spark, data_dir, "yellow_trips")),
        lambda: lake.trips_with_weather.replace(
            datasets.trips_with_weather(spark, data_dir)
        ),
    )


def build_summary_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake with a snapshot's three summary tables registered in the catalog."""
    lake = Lake.scratch(spark)
    write_summaries(lake, data_dir)
    lake.register_tables()
    return lake


def build_partition_inventory(catalog: Catalog, table: StoredTable) -> DataFrame:
    """Return row and trip counts for each registered partition, read through the catalog."""
    (partition_column,) = table.partition_by
    partition_spec = F.concat(
        F.lit(f"{partition_column}="), F.col(partition_column).cast("string")
    )
    partition_counts = (
        catalog.read(table)
        .groupBy(partition_spec.alias("partition_spec"))
        .agg(F.count("*").alias("row_count"), F.sum("total_trips").alias("total_trips"))
    )
    inventory = (
        catalog.partitions(table)
        .join(partition_counts, "partition_spec", "left")
        .fillna(0)
    )
    return inventory.select(F.lit(table.name).alias("table_name"), "*")


def gold_catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register the three summary tables, and list their partitions in the catalog."""
    lake = build_summary_lake(spark, data_dir)
    inventories = (
        build_partition_inventory(lake.catalog, table) for table in lake.summary_tables
    )
    return reduce(DataFrame.unionByName, inventories)


PARTITION_INVENTORY_SQL = f"""
SELECT table_name, partition_spec, count(*) AS row_count, sum(total_trips)::BIGINT AS total_trips
FROM (
    SELECT 'yellow_taxi_daily' AS table_name, 'pickup_month=' || pickup_month AS partition_spec,
           total_trips
    FROM ({datasets.YELLOW_DAILY_SQL})
    UNION ALL
    SELECT 'yellow_taxi_hourly', 'pickup_date=' || pickup_date, total_trips
    FROM ({datasets.YELLOW_HOURLY_SQL})
    UNION ALL
    SELECT 'rds_trips_with_weather', 'pickup_date=' || pickup_date, total_trips
    FROM ({datasets.TRIPS_WITH_WEATHER_SQL})
)
GROUP BY ALL
"""
