"""Outlier-resistant means computed by iterative sigma clipping."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.workspace import checkpoint_dataframe

PASSES_PER_JOB = 4


def sigma_clipped_means(
    df: DataFrame, keys: Sequence[str], value_col: str, sigmas: int = 3
) -> DataFrame:
    """Compute the sigma-clipped ``mean`` of an integer column for each group.

    Also returns the ``total`` and ``kept`` row counts and the number of ``passes`` that removed
    rows. Each pass drops values more than ``sigmas`` population standard deviations from the mean
    of the remaining values, until none are dropped.

    Passes run on a histogram of ``value_col``, so their cost depends on the number of distinct
    values rather than rows. Several passes share one shuffle, and converged groups are excluded
    from later jobs.
    """
    group_window = Window.partitionBy(*keys)
    active_df = (
        df.groupBy(*keys, F.col(value_col).alias("x"))
        .count()
        .withColumns({"total": F.sum("count").over(group_window), "passes": F.lit(0)})
        .withColumn("kept", F.col("total"))
    )
    converged_dfs = []
    while True:
        for _ in range(PASSES_PER_JOB):
            active_df = _clip_once(active_df, keys, sigmas)
        state_df = checkpoint_dataframe(
            active_df.withColumn(
                "is_settled", F.sum("count").over(group_window) == F.col("kept")
            )
        )
        converged_dfs.append(state_df.filter("is_settled"))
        active_df = state_df.filter("NOT is_settled")
        if active_df.isEmpty():
            break
    return (
        reduce(DataFrame.unionByName, converged_dfs)
        .groupBy(*keys, "total", "kept", "passes")
        .agg(
            F.expr(f"double(sum({_cast_to_decimal('count')} * x)) / kept").alias("mean")
        )
    )


def _clip_once(histogram_df: DataFrame, keys: Sequence[str], sigmas: int) -> DataFrame:
    """Run one clipping pass. ``kept`` and ``passes`` only reflect it after the next pass."""
    group_window = Window.partitionBy(*keys)
    count_sql = _cast_to_decimal("count")
    stats_df = (
        histogram_df.withColumns(
            {
                "n": F.sum("count").over(group_window),
                "s": F.sum(F.expr(f"{count_sql} * x")).over(group_window),
            }
        )
        .withColumns({"d": F.expr("x - s div n"), "r": F.expr("s % n")})
        .withColumn("q", F.sum(F.expr(f"{count_sql} * d * d")).over(group_window))
    )
    return stats_df.filter(_is_within_sigmas(sigmas)).select(
        *keys,
        "x",
        "count",
        "total",
        (F.col("passes") + (F.col("n") < F.col("kept")).cast("int")).alias("passes"),
        F.col("n").alias("kept"),
    )


def _is_within_sigmas(sigmas: int) -> Column:
    """Test |x - mean| <= sigmas * stddev in integer arithmetic, so boundary values are kept.

    Each value is expressed as an offset d from the integer part of the mean. For n offsets with
    sum r and sum of squares q, the test is (1 + sigmas^2) r^2 / n <= sigmas^2 q - n d^2 + 2 d r.
    The right side is an integer, so the left can be rounded up. Every term fits in 38 digits,
    even for a trillion durations of thousands of years.
    """
    d = _cast_to_decimal("d")
    r = _cast_to_decimal("r")
    lhs_sql = f"({1 + sigmas**2} * {r} * r + n - 1) div n"
    return F.expr(f"{lhs_sql} <= {sigmas**2} * q - {d} * d * n + 2 * {d} * r")


def _cast_to_decimal(column: str) -> str:
    return f"CAST({column} AS DECIMAL(38, 0))"
