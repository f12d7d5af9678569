"""Compaction of daily booked trip partitions into monthly partitions."""

from pyspark.sql import DataFrame, SparkSession

from curbside.sources.lake import Lake
from curbside.sources.snapshots import load


def booked_lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a snapshot's booked trips by day, compact them by month, and return monthly stats."""
    booked_store = Lake.scratch(spark).booked
    booked_store.replace_days(load(spark, data_dir, "booked_trips"))
    return booked_store.archive.compact()


COMPACTED_MONTHS_SQL = """
SELECT strftime(pickup_datetime, 'year=%Y/month=%m') AS folder, count(*) AS row_count,
       count(DISTINCT pickup_datetime::DATE) AS days, min(trip_id) AS min_trip_id,
       max(trip_id) AS max_trip_id, sum(round(total_amount * 100)) / 100 AS total_amount
FROM booked_trips WHERE pickup_datetime IS NOT NULL GROUP BY folder
"""
