"""Exact sums and means of amounts with two decimal places.

Floating-point sums depend on row order, which affects rounding when a mean falls on half a cent.
Amounts are therefore summed as whole cents, which is exact, independent of partitioning, and
several times cheaper than summing decimals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLIT_BASE = 2**32
_WIDE_DECIMAL_TYPE = "decimal(38,0)"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def to_cents(amount: Column | str) -> Column:
    """Convert an amount or distance to whole hundredths, as a double so extreme values fit."""
    return F.rint(_to_column(amount) * 100)


def overflow_safe_sum(cents: Column | str) -> Column:
    """Aggregate ``to_cents`` values into an exact sum, returned as a wide decimal.

    Each value is split into high and low parts so that extreme values cannot overflow 64 bits.
    """
    high = F.rint(_to_column(cents) / _SPLIT_BASE)
    low = (_to_column(cents) - high * _SPLIT_BASE).cast("long")
    return F.sum(high).cast(_WIDE_DECIMAL_TYPE) * _SPLIT_BASE + F.sum(low)


def sum_as_cents(amount: Column | str) -> Column:
    """Aggregate an amount or distance column into a sum in whole hundredths."""
    return overflow_safe_sum(to_cents(amount))


def to_dollars(cents: Column | str) -> Column:
    """Convert cents to dollars as the nearest double."""
    return _to_column(cents).cast("double") / 100


def rounded_mean(total_cents: Column | str, count: Column | str) -> Column:
    """Compute a mean from a sum in hundredths, rounded half away from zero to two decimal places.

    Returns null when there are no values to average.
    """
    total = _to_column(total_cents)
    divisor = _to_column(count)
    numerator = total.cast(_WIDE_DECIMAL_TYPE) * 2 + F.when(
        total < 0, -divisor
    ).otherwise(divisor)
    return F.when(
        divisor > 0, to_dollars((numerator - numerator % (divisor * 2)) / (divisor * 2))
    )


def rounded_mean_of(column: str) -> Column:
    """Aggregate a two-decimal column into its exact mean rounded to two places, ignoring nulls."""
    return rounded_mean(sum_as_cents(column), F.count(column))


def exact_sum_of(column: str) -> Column:
    """Aggregate a two-decimal column into its exact sum, or null if there are no values."""
    return to_dollars(sum_as_cents(column))
