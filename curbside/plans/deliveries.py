"""Incrementally load meter deliveries containing new dates, late-arriving rows and duplicates."""

import logging
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.clock import format_month
from curbside.functions.money import exact_sum_of
from curbside.operators import summaries
from curbside.operators.drift import check_schema_drift
from curbside.operators.trips import (
    MEASURED_TRIPS_SQL,
    YELLOW_TIMES,
    valid_pickup_dates,
    clean_yellow_trips,
)
from curbside.plans import datasets
from curbside.sources.lake import Lake
from curbside.sources.snapshots import load_with_inferred_schema, table_path
from curbside.workspace import checkpoint_dataframe, new_temp_path, run_concurrently

log = logging.getLogger(__name__)


def union_deliveries(deliveries: Mapping[str, DataFrame]) -> DataFrame:
    """Union deliveries by column name, tagging each row with its source ``delivery``.

    New columns are null for deliveries that lack them, and numeric types are widened. Schema drift
    is logged. A delivery is rejected if it is missing a column that the summaries require or has
    a type change other than widening.
    """
    for name, delivery_df in deliveries.items():
        drift = check_schema_drift(delivery_df.schema)
        drift.require_combinable()
        log.info("delivery %s: %s", name, drift)
    tagged_dfs = (
        df.withColumn("delivery", F.lit(name)) for name, df in deliveries.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def ingest_delivery(lake: Lake, delivery_df: DataFrame) -> DataFrame:
    """Append a delivery to the raw records and recompute hourly totals for the affected dates.

    Incrementing the totals would double count redelivered records. Duplicates share a pickup
    date, so rereading the raw records for the affected dates is enough to deduplicate them.
    """
    check_schema_drift(delivery_df.schema)
    affected_dates, _ = run_concurrently(
        lake.spark,
        lambda: valid_pickup_dates(delivery_df),
        lambda: lake.yellow.add_delivery(delivery_df),
    )
    return checkpoint_dataframe(
        summaries.aggregate_hourly_totals(
            clean_yellow_trips(lake.yellow.read(affected_dates))
        )
    )


def merge_daily(lake: Lake, hourly_totals_df: DataFrame) -> None:
    """Upsert recomputed dates into the daily table, preserving the rest of each month partition."""
    lake.daily.upsert(summaries.yellow_daily(hourly_totals_df), ["pickup_date"])


def upsert_hourly(lake: Lake, hourly_totals_df: DataFrame) -> DataFrame:
    """Overwrite hourly table partitions with new trips and return the inserted or updated hours."""
    join_keys = ["pickup_date", "pickup_hour"]
    recomputed_df = summaries.build_yellow_hourly(hourly_totals_df)
    existing_df = lake.hourly.read_partitions_of(recomputed_df)
    previous_df = existing_df.select(
        *join_keys, F.col("total_trips").alias("previous_trips")
    )
    joined_df = checkpoint_dataframe(
        recomputed_df.join(previous_df, join_keys, "left").fillna({"previous_trips": 0})
    )
    changed_df = joined_df.filter(F.col("total_trips") > F.col("previous_trips"))
    lake.hourly.replace_partitions(
        joined_df.join(changed_df, "pickup_date", "left_semi")
    )
    action = F.when(F.col("previous_trips") == 0, "insert").otherwise("update")
    return changed_df.withColumn("action", action)


def merge_delivery(lake: Lake, delivery_df: DataFrame) -> DataFrame:
    """Merge a delivery into both yellow tables and return the changed hours.

    The resulting tables match a full rebuild.
    """
    hourly_totals_df = ingest_delivery(lake, delivery_df)
    merge_daily(lake, hourly_totals_df)
    return upsert_hourly(lake, hourly_totals_df)


def yellow_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a snapshot's daily table, merge the new delivery, and return the updated table."""
    lake = Lake.scratch(spark, yellow_path=table_path(data_dir, "yellow_trips"))
    lake.daily.replace(datasets.yellow_daily(spark, data_dir))
    merge_daily(
        lake,
        ingest_delivery(
            lake, load_with_inferred_schema(spark, data_dir, "yellow_arrivals")
        ),
    )
    return lake.daily.read()


def yellow_hourly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a snapshot's hourly table, upsert the new delivery, and return the changed hours."""
    lake = Lake.scratch(spark, yellow_path=table_path(data_dir, "yellow_trips"))
    lake.hourly.replace(datasets.yellow_hourly(spark, data_dir))
    delivery_df = load_with_inferred_schema(spark, data_dir, "yellow_arrivals")
    return upsert_hourly(lake, ingest_delivery(lake, delivery_df))


def yellow_schema_drift_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both meter deliveries to one table and return control totals by delivery and month."""
    table_names = ("yellow_trips", "yellow_arrivals")
    deliveries = {
        name: load_with_inferred_schema(spark, data_dir, name) for name in table_names
    }
    combined_df = union_deliveries(deliveries)
    path = new_temp_path(spark, "meter-records")
    combined_df.write.partitionBy("delivery").parquet(path)
    month_start = F.trunc(F.col(YELLOW_TIMES.pickup).cast("date"), "month")
    passenger_count = F.col("passenger_count").cast("decimal(18,6)")
    return (
        spark.read.schema(combined_df.schema)
        .parquet(path)
        .groupBy("delivery", month_start.alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            F.count("passenger_count").alias("passenger_rows"),
            F.count("zone_fee").alias("zone_fee_rows"),
            F.sum(passenger_count).cast("double").alias("passengers"),
            exact_sum_of("zone_fee").alias("zone_fees"),
            exact_sum_of("total_amount").alias("total_amount"),
        )
        .withColumn("month", F.coalesce(format_month("month"), F.lit("unknown")))
    )


_BOTH_DELIVERIES_SQL = MEASURED_TRIPS_SQL.format(
    source="(SELECT * FROM yellow_trips UNION SELECT * EXCLUDE (zone_fee) FROM yellow_arrivals)",
    **YELLOW_TIMES._asdict(),
)
_VALID_COMBINED_SQL = f"SELECT * FROM ({_BOTH_DELIVERIES_SQL}) WHERE valid"

MERGED_DAILY_SQL = summaries.DAILY_SUMMARY_SQL.format(trips=_VALID_COMBINED_SQL)

UPSERTED_HOURS_SQL = f"""
SELECT new.*, coalesce(old.total_trips, 0) AS previous_trips,
       CASE WHEN old.total_trips IS NULL THEN 'insert' ELSE 'update' END AS action
FROM ({summaries.HOURLY_SUMMARY_SQL.format(trips=_VALID_COMBINED_SQL)}) new
LEFT JOIN ({datasets.YELLOW_HOURLY_SQL}) old USING (pickup_date, pickup_hour)
WHERE new.total_trips > coalesce(old.total_trips, 0)
"""

DELIVERY_CONTROL_TOTALS_SQL = """
SELECT delivery, coalesce(strftime(tpep_pickup_datetime, '%Y-%m'), 'unknown') AS month,
       count(*) AS row_count, count(passenger_count) AS passenger_rows,
       count(zone_fee) AS zone_fee_rows, sum(passenger_count) AS passengers,
       sum(round(zone_fee * 100)) / 100 AS zone_fees,
       sum(round(total_amount * 100)) / 100 AS total_amount
FROM (
    SELECT *, 'yellow_trips' AS delivery FROM yellow_trips
    UNION ALL BY NAME SELECT *, 'yellow_arrivals' AS delivery FROM yellow_arrivals
)
GROUP BY 1, 2
"""
