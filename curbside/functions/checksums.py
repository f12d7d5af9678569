"""Checksums for comparing two datasets without a join."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def checksum_agg(columns: Sequence[str]) -> Column:
    """Aggregate ``columns`` into a checksum that is independent of row order.

    Spark's hash skips nulls, so a null flag for each column is also hashed.
    """
    null_flags = (F.col(name).isNull() for name in columns)
    return F.sum(F.xxhash64(*columns, *null_flags).cast("decimal(28,0)"))
