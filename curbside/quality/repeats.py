"""Detect near-duplicate meter records and duplicates across deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.clock import is_on_dates
from curbside.functions.money import to_cents, to_dollars, overflow_safe_sum
from curbside.operators.trips import (
    MEASURED_TRIPS_SQL,
    VALID_YELLOW_SQL,
    YELLOW_TIMES,
    violates_rule,
    is_valid,
    valid_pickup_dates,
)
from curbside.schemas import METER_RECORD
from curbside.sources.snapshots import load, load_with_inferred_schema


def count_near_duplicates(
    records: DataFrame, ignored_column: str = "store_and_fwd_flag"
) -> DataFrame:
    """Count valid trips that differ from another only in ``ignored_column``, per pickup date.

    A meter that buffered a record may resend it with a different flag. Cleaning keeps both,
    so every record after the first in such a group inflates the summary tables.
    """
    dedup_columns = [name for name in records.columns if name != ignored_column]
    duplicate_count = F.col("count") - 1
    return (
        records.filter(is_valid(YELLOW_TIMES))
        .distinct()
        .groupBy(*dedup_columns)
        .count()
        .groupBy(F.col(YELLOW_TIMES.pickup).cast("date").alias("pickup_date"))
        .agg(
            F.sum("count").alias("total_trips"),
            F.sum(duplicate_count).alias("surplus_trips"),
            to_dollars(
                overflow_safe_sum(duplicate_count * to_cents("total_amount"))
            ).alias("surplus_revenue"),
        )
        .filter(F.col("surplus_trips") > 0)
    )


def preview_delivery(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """Summarize a dry run of merging a delivery, per pickup date; nothing is written.

    Each row is classified as invalid, a duplicate of a stored or delivered row, or a new trip.
    Rows are compared on the stored columns, and only with stored records on the delivery's dates.
    """
    existing = stored.filter(
        is_on_dates(YELLOW_TIMES.pickup, valid_pickup_dates(delivery))
    )
    is_invalid = violates_rule(is_valid(YELLOW_TIMES))
    is_new = ~is_invalid & ~F.col("is_stored")
    new_cents = F.when(is_new, to_cents("total_amount")).otherwise(0)
    invalid_rows = F.sum(F.when(is_invalid, F.col("rows")).otherwise(0))
    return (
        existing.withColumn("delivered", F.lit(False))
        .unionByName(
            delivery.withColumn("delivered", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(*stored.columns)
        .agg(
            F.count_if("delivered").alias("rows"),
            (~F.bool_and("delivered")).alias("is_stored"),
        )
        .filter(F.col("rows") > 0)
        .groupBy(F.col(YELLOW_TIMES.pickup).cast("date").alias("pickup_date"))
        .agg(
            F.sum("rows").alias("delivered_rows"),
            invalid_rows.alias("invalid_rows"),
            (F.sum("rows") - invalid_rows - F.count_if(is_new)).alias("repeated_rows"),
            F.count_if(is_new).alias("new_trips"),
            to_dollars(overflow_safe_sum(new_cents)).alias("new_revenue"),
        )
    )


def yellow_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trips and revenue that the daily table double-counts because only a flag differs."""
    return count_near_duplicates(load(spark, data_dir, "yellow_trips"))


def yellow_delivery_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid, duplicate and new rows in the incoming delivery before it is merged."""
    delivery = load_with_inferred_schema(spark, data_dir, "yellow_arrivals")
    return preview_delivery(load(spark, data_dir, "yellow_trips"), delivery)


_DEDUP_COLUMNS = ", ".join(
    name for name in METER_RECORD.names if name != "store_and_fwd_flag"
)
_NEW_RECORDS_SQL = "(SELECT * EXCLUDE (zone_fee) FROM yellow_arrivals EXCEPT SELECT * FROM yellow_trips)"

NEAR_DUPLICATES_SQL = f"""
SELECT pickup_date, count(*) AS total_trips, count(*) FILTER (nth > 1) AS surplus_trips,
       sum(cents) FILTER (nth > 1) / 100 AS surplus_revenue
FROM (SELECT *, row_number() OVER (PARTITION BY {_DEDUP_COLUMNS}) AS nth FROM ({VALID_YELLOW_SQL}))
GROUP BY pickup_date HAVING surplus_trips > 0
"""

DELIVERY_PREVIEW_SQL = f"""
WITH delivered AS (
    SELECT pickup_date, count(*) AS delivered_rows, count(*) FILTER (NOT valid) AS invalid_rows
    FROM ({MEASURED_TRIPS_SQL.format(source="yellow_arrivals", **YELLOW_TIMES._asdict())})
    GROUP BY 1
), unseen AS (
    SELECT pickup_date AS day, count(*) AS trips, sum(cents) AS cents
    FROM ({MEASURED_TRIPS_SQL.format(source=_NEW_RECORDS_SQL, **YELLOW_TIMES._asdict())})
    WHERE valid GROUP BY 1
)
SELECT delivered.*, delivered_rows - invalid_rows - coalesce(trips, 0) AS repeated_rows,
       coalesce(trips, 0) AS new_trips, coalesce(cents, 0) / 100 AS new_revenue
FROM delivered LEFT JOIN unseen ON day = pickup_date
"""
