"""Crawl the ``processed`` directory to discover tables and infer their schemas."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.plans import datasets
from curbside.plans.summary_tables import write_summaries
from curbside.schemas import BOOLEAN, LONG, TEXT, record
from curbside.sources.lake import Lake
from curbside.sources.snapshots import load_with_inferred_schema
from curbside.sources.tables import empty_frame
from curbside.workspace import materialize

COLUMN_LISTING = record(
    table_name=TEXT,
    column_name=TEXT,
    data_type=TEXT,
    is_partition=BOOLEAN,
    partition_count=LONG,
    row_count=LONG,
    filled_rows=LONG,
)


def build_column_inventory(spark: SparkSession, table_names: list[str]) -> DataFrame:
    """Return catalog metadata and a non-null count for each column of the given tables."""
    inventory_dfs = (_describe_columns(spark, table_name) for table_name in table_names)
    return reduce(DataFrame.union, inventory_dfs, empty_frame(spark, COLUMN_LISTING))


def processed_catalog_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return column inventories crawled before and after adding a drifted delivery and a table."""
    lake = Lake.scratch(spark)

    def write_processed(table_name: str, subdir: str) -> None:
        load_with_inferred_schema(spark, data_dir, table_name).write.parquet(
            lake.path(f"processed/{subdir}")
        )

    def run_crawl(crawl_number: int) -> DataFrame:
        inventory_df = build_column_inventory(
            spark, lake.catalog.crawl(lake.path("processed"))
        )
        return materialize(inventory_df.select(F.lit(crawl_number).alias("crawl"), "*"))

    write_summaries(lake, data_dir)
    write_processed("yellow_trips", "meter_records/delivery=first")
    first_crawl_df = run_crawl(1)
    write_processed("yellow_arrivals", "meter_records/delivery=second")
    write_processed("zones", "zones")
    return first_crawl_df.union(run_crawl(2))


def _describe_columns(spark: SparkSession, table_name: str) -> DataFrame:
    columns = spark.catalog.listColumns(table_name)
    is_partitioned = any(column.isPartition for column in columns)
    partition_count = (
        spark.sql(f"SHOW PARTITIONS {table_name}").count() if is_partitioned else 0
    )
    short_name = spark.catalog.getTable(table_name).name
    column_stats = (
        F.struct(
            *map(
                F.lit,
                (
                    short_name,
                    column.name,
                    column.dataType,
                    column.isPartition,
                    partition_count,
                ),
            ),
            F.count("*"),
            F.count(f"`{column.name}`"),
        ).cast(COLUMN_LISTING)
        for column in columns
    )
    return (
        spark.table(table_name)
        .agg(F.array(*column_stats).alias("columns"))
        .select(F.inline("columns"))
    )


_COLUMNS_SQL = """
SELECT {crawl} AS crawl, '{name}' AS table_name, column_name,
       CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS data_type,
       column_name = '{key}' AS is_partition, partition_count, row_count, filled_rows
FROM (DESCRIBE {rows})
JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM ({rows})) ON * INTO NAME column_name VALUE filled_rows)
     USING (column_name),
     (SELECT {partitions} AS partition_count, count(*) AS row_count FROM ({rows}))
"""
_FIRST_DELIVERY_SQL = "SELECT *, 'first' AS delivery FROM yellow_trips"
_BOTH_DELIVERIES_SQL = f"""
{_FIRST_DELIVERY_SQL} UNION ALL BY NAME SELECT *, 'second' AS delivery FROM yellow_arrivals
"""
_SUMMARY_COLUMNS_SQL = [
    _COLUMNS_SQL.format(
        crawl=crawl, name=name, key=key, rows=query, partitions=f"count(DISTINCT {key})"
    )
    + "WHERE row_count > 0"
    for crawl in (1, 2)
    for name, key, query in (
        ("yellow_taxi_daily", "pickup_month", datasets.YELLOW_DAILY_SQL),
        ("yellow_taxi_hourly", "pickup_date", datasets.YELLOW_HOURLY_SQL),
        ("rds_trips_with_weather", "pickup_date", datasets.TRIPS_WITH_WEATHER_SQL),
    )
]
_LANDED_COLUMNS_SQL = [
    _COLUMNS_SQL.format(
        crawl=crawl, name=name, key="delivery", rows=query, partitions=partition_count
    )
    for crawl, name, query, partition_count in (
        (1, "meter_records", _FIRST_DELIVERY_SQL, 1),
        (2, "meter_records", _BOTH_DELIVERIES_SQL, 2),
        (2, "zones", "SELECT * FROM zones", 0),
    )
]

CRAWLED_COLUMNS_SQL = " UNION ALL ".join(_SUMMARY_COLUMNS_SQL + _LANDED_COLUMNS_SQL)
