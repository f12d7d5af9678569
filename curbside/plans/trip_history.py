"""Version history (SCD Type 2) of booked trips, for auditing changes to published metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.schemas import BOOKED_TRIP
from curbside.sources.snapshots import load

CHANGES_PER_BLOCK = 10_000


def build_trip_versions(
    trips: DataFrame, change_log: DataFrame, changes_per_block: int = CHANGES_PER_BLOCK
) -> DataFrame:
    """Return each version with the changes that opened (``change_id``) and closed (``ended_by``) it.

    ``change_id`` is null for snapshot rows, and ``ended_by`` is null for current rows. A delete
    closes a version without opening a new one.

    To handle skew, a trip's changes are sorted within blocks of the log, and only the first change
    of each block is compared across blocks. This spreads the sort for a hot key over many tasks.
    """
    block = F.floor(F.col("change_id") / changes_per_block)
    change = F.struct("change_id", "changed_at")
    block_window = Window.partitionBy("trip_id", "block").orderBy("change_id")
    log_versions = (
        change_log.distinct()
        .withColumn("block", block)
        .withColumn("next_in_block", F.lead(change).over(block_window))
        .filter(~F.col("is_deleted"))
    )
    # The lag is null for a trip's first block, which matches the null block of its snapshot row.
    previous_block = F.lag("block").over(
        Window.partitionBy("changed_trip").orderBy("block")
    )
    first_change_per_block = (
        change_log.groupBy(F.col("trip_id").alias("changed_trip"), block.alias("block"))
        .agg(F.min(change).alias("opener"))
        .select("changed_trip", previous_block.alias("after_block"), "opener")
    )
    is_next_block = F.expr("trip_id = changed_trip AND block <=> after_block")
    next_change = F.coalesce("next_in_block", "opener")
    return (
        trips.unionByName(log_versions, allowMissingColumns=True)
        .join(first_change_per_block, is_next_block, "left")
        .select(
            *BOOKED_TRIP.names,
            "change_id",
            next_change["change_id"].alias("ended_by"),
            F.coalesce("changed_at", "created_at").alias("valid_from"),
            next_change["changed_at"].alias("valid_until"),
        )
    )


def booked_trip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every booked trip version with its validity period and opening and closing changes."""
    return build_trip_versions(
        load(spark, data_dir, "booked_trips"), load(spark, data_dir, "booked_changes")
    )


TRIP_VERSIONS_SQL = f"""
SELECT {", ".join(BOOKED_TRIP.names)}, change_id, lead(change_id) OVER in_order AS ended_by,
       coalesce(changed_at, created_at) AS valid_from, lead(changed_at) OVER in_order AS valid_until
FROM (SELECT * FROM booked_trips UNION BY NAME SELECT * FROM booked_changes)
WINDOW in_order AS (PARTITION BY trip_id ORDER BY change_id NULLS FIRST)
QUALIFY is_deleted IS NOT TRUE
"""
