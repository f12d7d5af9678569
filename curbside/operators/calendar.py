"""Gap-filled daily time series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.workspace import checkpoint_dataframe


def trips_per_calendar_day(trips: DataFrame) -> DataFrame:
    """Count booked trips, valid or not, per day, zero-filling gaps in the pickup date range."""
    daily_counts = checkpoint_dataframe(
        trips.filter(F.col("pickup_datetime").isNotNull())
        .groupBy(F.col("pickup_datetime").cast("date").alias("pickup_date"))
        .agg(F.count("*").alias("trips"))
    )
    date_range = daily_counts.agg(
        F.sequence(F.min("pickup_date"), F.max("pickup_date")).alias("dates")
    )
    date_spine = date_range.select(
        F.explode("dates").alias("pickup_date"), F.lit(0).alias("trips")
    )
    return (
        daily_counts.unionByName(date_spine)
        .groupBy("pickup_date")
        .agg(F.sum("trips").alias("trips"))
    )


TRIPS_PER_CALENDAR_DAY_SQL = """
SELECT day::DATE AS pickup_date, count(trip_id) AS trips
FROM (
    SELECT unnest(generate_series(min(pickup_datetime)::DATE, max(pickup_datetime)::DATE,
                                  INTERVAL 1 DAY)) AS day
    FROM booked_trips
)
LEFT JOIN booked_trips ON pickup_datetime::DATE = day::DATE
GROUP BY 1
"""
