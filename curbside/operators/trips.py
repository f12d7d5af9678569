"""Trip validation rules and the derived measures shared by all summaries."""

import operator
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.clock import to_epoch_seconds
from curbside.functions.money import to_cents


class TripTimeColumns(NamedTuple):
    """Names of a source's pickup and dropoff timestamp columns."""

    pickup: str
    dropoff: str


YELLOW_TIMES = TripTimeColumns("tpep_pickup_datetime", "tpep_dropoff_datetime")
BOOKED_TIMES = TripTimeColumns("pickup_datetime", "dropoff_datetime")
ROUTE_KEYS = ("pickup_location_id", "dropoff_location_id")


def duration_seconds(time_cols: TripTimeColumns) -> Column:
    """Return the trip duration, truncating both timestamps to whole seconds first."""
    return to_epoch_seconds(time_cols.dropoff) - to_epoch_seconds(time_cols.pickup)


def cleaning_rules(time_cols: TripTimeColumns) -> dict[str, Column]:
    """Return the validation rules keyed by rejection reason; a rule fails if false or null."""
    return {
        "passenger_count": F.col("passenger_count") > 0,
        "trip_distance": F.col("trip_distance") > 0,
        "total_amount": F.col("total_amount") > 0,
        "no_pickup": F.col(time_cols.pickup).isNotNull(),
        "duration": duration_seconds(time_cols) > 0,
    }


def is_valid(time_cols: TripTimeColumns) -> Column:
    """Check whether a row passes every cleaning rule."""
    return reduce(operator.and_, cleaning_rules(time_cols).values())


def violates_rule(rule: Column) -> Column:
    """Check whether ``rule`` is false or null. The result is never null."""
    return ~F.coalesce(rule, F.lit(False))


def has_route() -> Column:
    """Check whether both the pickup and dropoff zones are non-null."""
    return (
        F.col("pickup_location_id").isNotNull()
        & F.col("dropoff_location_id").isNotNull()
    )


def with_measures(trips_df: DataFrame, time_cols: TripTimeColumns) -> DataFrame:
    """Add the pickup date, hour and month, the duration, and the total in cents."""
    pickup_date = F.col(time_cols.pickup).cast("date")
    return trips_df.withColumns(
        {
            "pickup_date": pickup_date,
            "pickup_hour": F.hour(time_cols.pickup),
            "month_start": F.trunc(pickup_date, "month"),
            "duration_seconds": duration_seconds(time_cols),
            "total_cents": to_cents("total_amount"),
        }
    )


def clean_yellow_trips(records_df: DataFrame) -> DataFrame:
    """Filter to valid meter records, deduplicate them and add derived measures.

    Meter records have no id, so deduplication compares all columns. Filters are pushed down to
    the scan, duplicates are reduced map-side, and shuffling on the full row avoids skew.
    """
    return with_measures(
        records_df.filter(is_valid(YELLOW_TIMES)).distinct(), YELLOW_TIMES
    )


def valid_pickup_dates(records_df: DataFrame) -> list[date]:
    """Return the pickup dates whose summaries are affected by these meter records."""
    pickup_date = F.col(YELLOW_TIMES.pickup).cast("date")
    dates_df = records_df.filter(is_valid(YELLOW_TIMES)).select(pickup_date).distinct()
    return [day for (day,) in dates_df.collect()]


def clean_booked_trips(trips_df: DataFrame) -> DataFrame:
    """Filter to valid booked trips and add measures; unique ids make deduplication unnecessary."""
    return with_measures(trips_df.filter(is_valid(BOOKED_TIMES)), BOOKED_TIMES)


MEASURED_TRIPS_SQL = """
SELECT *,
       {pickup}::DATE AS pickup_date,
       hour({pickup})::INT AS pickup_hour,
       strftime({pickup}, '%Y-%m') AS month,
       date_diff('second', date_trunc('second', {pickup}), date_trunc('second', {dropoff}))
           AS seconds,
       round(total_amount * 100)::BIGINT AS cents,
       coalesce(passenger_count > 0 AND trip_distance > 0 AND total_amount > 0 AND seconds > 0,
                false) AS valid
FROM {source}
"""

DISTINCT_YELLOW_SQL = MEASURED_TRIPS_SQL.format(
    source="(SELECT DISTINCT * FROM yellow_trips)", **YELLOW_TIMES._asdict()
)
ALL_BOOKED_SQL = MEASURED_TRIPS_SQL.format(
    source="booked_trips", **BOOKED_TIMES._asdict()
)
VALID_YELLOW_SQL = f"SELECT * FROM ({DISTINCT_YELLOW_SQL}) WHERE valid"
VALID_BOOKED_SQL = f"SELECT * FROM ({ALL_BOOKED_SQL}) WHERE valid"
ROUTED_YELLOW_SQL = f"""
{VALID_YELLOW_SQL} AND pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
"""
