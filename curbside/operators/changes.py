"""Change data capture (CDC) for booked trips: inserts, corrections and cancellations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.operators.trips import BOOKED_TIMES, MEASURED_TRIPS_SQL


def get_latest_changes(change_log: DataFrame) -> DataFrame:
    """Return the change record with the highest ``change_id`` for each trip.

    Uses an aggregate rather than a ranking window, so partial aggregation reduces a trip with many
    changes to one row per task before the shuffle.
    """
    change_record = F.struct(
        *(name for name in change_log.columns if name != "trip_id")
    )
    return (
        change_log.groupBy("trip_id")
        .agg(F.max_by(change_record, "change_id").alias("entry"))
        .select("trip_id", "entry.*")
    )


CHANGED_TRIPS_SQL = """
SELECT * FROM booked_trips ANTI JOIN booked_changes USING (trip_id)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at, is_deleted) FROM booked_changes
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY change_id DESC) = 1 AND NOT is_deleted
"""

VALID_CHANGED_TRIPS_SQL = f"""
SELECT *
FROM ({MEASURED_TRIPS_SQL.format(source=f"({CHANGED_TRIPS_SQL})", **BOOKED_TIMES._asdict())})
WHERE valid
"""
