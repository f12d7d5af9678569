"""Date and timestamp arithmetic that is independent of the session time zone.

Trip timestamps are ``timestamp_ntz``. Spark's ``date_trunc`` and ``date_format`` would convert
them through the session time zone and shift those in a daylight-saving gap, so these functions
format only dates and otherwise work in epoch seconds.
"""

from collections.abc import Collection
from datetime import UTC, date, datetime, time, timedelta
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

# The business time zone, used for accounting, is UTC+05:30.
BUSINESS_CLOCK_SHIFT = timedelta(hours=5, minutes=30)
ONE_DAY = timedelta(days=1)
SECONDS_PER_DAY = 86_400
UNDATED = "undated"

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, treating a date as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_epoch_seconds(column: str) -> Column:
    """Floor a timestamp to epoch seconds, including pre-1970 values caused by clock resets."""
    timestamp = F.col(column).cast("timestamp_ntz")
    seconds_since_year_one = F.timestamp_diff(
        "SECOND", timestamp_ntz_literal(datetime.min), timestamp
    )
    pre_epoch_seconds = seconds_since_year_one - int(
        (_EPOCH - datetime.min).total_seconds()
    )
    return F.when(
        timestamp < timestamp_ntz_literal(_EPOCH), pre_epoch_seconds
    ).otherwise(F.unix_timestamp(timestamp))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to ``timestamp_ntz``."""
    return timestamp_ntz_literal(_EPOCH) + seconds * F.expr("INTERVAL 1 SECOND")


def time_bucket(column: str, bucket_seconds: int) -> Column:
    """Return a timestamp's bucket index, counting ``bucket_seconds`` intervals from the epoch."""
    return F.floor(to_epoch_seconds(column) / bucket_seconds)


def truncate_to_hour(column: str) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return from_epoch_seconds(time_bucket(column, 3600) * 3600)


def to_business_time(column: str) -> Column:
    """Convert a UTC timestamp to the business time zone."""
    return F.col(column) + F.make_dt_interval(secs=F.lit(BUSINESS_CLOCK_SHIFT.seconds))


def business_date(column: str) -> Column:
    """Return a UTC run or call time's business date: the previous day in the business time zone."""
    return F.date_sub(to_business_time(column).cast("date"), 1)


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert ``timestamp`` to a naive UTC datetime; naive input is assumed to be UTC."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def get_business_date(run_time: datetime) -> date:
    """Return the business date for ``run_time``; the scalar version of ``business_date``."""
    return (to_naive_utc(run_time) + BUSINESS_CLOCK_SHIFT).date() - ONE_DAY


def is_on_business_date(column: str, day: date) -> Column:
    """Match UTC timestamps with business date ``day``, using a range for predicate pushdown."""
    start_utc = datetime.combine(day + ONE_DAY, time.min) - BUSINESS_CLOCK_SHIFT
    return (F.col(column) >= timestamp_ntz_literal(start_utc)) & (
        F.col(column) < timestamp_ntz_literal(start_utc + ONE_DAY)
    )


def is_between_dates(column: str, start_date: date, end_date: date) -> Column:
    """Match timestamps from ``start_date`` through ``end_date``, inclusive."""
    return (F.col(column) >= timestamp_ntz_literal(start_date)) & (
        F.col(column) < timestamp_ntz_literal(end_date + ONE_DAY)
    )


def is_on_dates(column: str, dates: Collection[date], max_ranges: int = 16) -> Column:
    """Match timestamps that fall on one of ``dates``.

    A date list alone does not allow data skipping, so it is combined with a few timestamp range
    predicates that cover the dates and exclude the widest gaps between them.
    """
    range_filter = build_range_pushdown_filter(
        column, [(day, day + ONE_DAY) for day in dates], max_ranges
    )
    return range_filter & F.col(column).cast("date").isin(sorted(dates))


def build_range_pushdown_filter(
    column: str, intervals: Collection[tuple[date, date]], max_ranges: int
) -> Column:
    """Build a pushdown predicate that matches a superset of the disjoint ``intervals``.

    Interval ends are exclusive. The predicate excludes the widest gaps between intervals.
    """
    sorted_intervals = sorted(intervals)
    if not sorted_intervals:
        return F.lit(False)
    gaps = [
        (end, start)
        for (_, end), (start, _) in pairwise(sorted_intervals)
        if end < start
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    )
    starts = [sorted_intervals[0][0], *(start for _, start in widest_gaps)]
    ends = [*(end for end, _ in widest_gaps), sorted_intervals[-1][1]]
    range_filter = F.lit(False)
    for start, end in zip(starts, ends):
        range_filter |= (F.col(column) >= timestamp_ntz_literal(start)) & (
            F.col(column) < timestamp_ntz_literal(end)
        )
    return range_filter


def format_month(column: str) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.date_format(F.col(column).cast("date"), "yyyy-MM")


def day_partition_columns(column: str) -> dict[str, Column]:
    """Derive zero-padded ``year``, ``month`` and ``day`` partition columns from ``column``."""
    day = F.col(column).cast("date")
    patterns = {"year": "yyyy", "month": "MM", "day": "dd"}
    return {name: F.date_format(day, pattern) for name, pattern in patterns.items()}


def day_partition_path(column: str) -> Column:
    """Format a date or timestamp as ``year=YYYY/month=MM/day=DD``, or ``undated`` if null."""
    partition_path = F.date_format(
        F.col(column).cast("date"), "'year='yyyy'/month='MM'/day='dd"
    )
    return F.coalesce(partition_path, F.lit(UNDATED))


def day_folder_of(day: date) -> str:
    """Return the partition path for ``day``; the scalar version of ``day_partition_path``."""
    return f"year={day.year:04}/month={day.month:02}/day={day.day:02}"


def parse_iso_date(column: str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string as a date, returning null for any other input."""
    text = F.col(column)
    return F.when(text.rlike(r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))
