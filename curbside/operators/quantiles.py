"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    weight: str | None = None,
) -> DataFrame:
    """Compute each group's size ``n`` and the named nearest-rank percentiles.

    Each percentile is the value at rank ceil(n * percent / 100). Rows are first aggregated into a
    histogram, so only distinct values are sorted. ``value_col`` should be discrete, such as whole
    seconds or cents, so that a skewed group costs no more than any other. ``weight`` names an
    optional frequency column giving the number of rows each input row represents.
    """
    ordered_window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    histogram_df = (
        df.groupBy(*keys, value_col)
        .agg(F.sum(weight or F.lit(1)).alias("count"))
        .withColumns(
            {
                "n": F.sum("count").over(full_window),
                "reached": F.sum("count").over(running_window),
            }
        )
    )
    percentile_exprs = [
        F.min(
            F.when(F.col("reached") * 100 >= F.col("n") * percent, F.col(value_col))
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return histogram_df.groupBy(*keys).agg(F.max("n").alias("n"), *percentile_exprs)
