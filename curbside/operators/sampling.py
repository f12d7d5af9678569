"""Stratified sampling with exact sample sizes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.workspace import materialize


def draw_stratified_sample(
    df: DataFrame,
    stratum_col: str,
    unique_key: str,
    downsample_factor: int,
    seed: int = 0,
    range_bits: int = 12,
) -> DataFrame:
    """Sample exactly ceil(n / ``downsample_factor``) of each stratum's n rows, adding ``weight``.

    Selects the rows with the smallest key hashes, so the sample is independent of input order
    and partitioning. To avoid sorting a whole stratum, row counts per hash range determine which
    ranges contribute to the sample and how many rows each supplies. Only those ranges are
    ranked, each independently.
    """
    key_hash = F.xxhash64(F.col(unique_key), F.lit(seed))
    hashed_df = df.withColumn("lot_range", F.shiftright(key_hash, 64 - range_bits))
    stratum_window = Window.partitionBy(stratum_col).orderBy("lot_range")
    stratum_size = F.sum("count").over(
        stratum_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    preceding_count = F.sum("count").over(stratum_window) - F.col("count")
    sample_size = _ceil_div(stratum_size, downsample_factor)
    selected_ranges_df = materialize(
        hashed_df.groupBy(stratum_col, "lot_range")
        .count()
        .select(
            F.col(stratum_col).alias("wanted_stratum"),
            F.col("lot_range").alias("wanted_range"),
            (sample_size - preceding_count).alias("places"),
            (stratum_size / sample_size).alias("weight"),
        )
        .filter(F.col("places") > 0)
    )
    join_condition = F.col(stratum_col).eqNullSafe(F.col("wanted_stratum")) & (
        F.col("lot_range") == F.col("wanted_range")
    )
    rank_in_range = F.row_number().over(
        Window.partitionBy(stratum_col, "lot_range").orderBy(key_hash, unique_key)
    )
    return (
        hashed_df.join(selected_ranges_df, join_condition)
        .withColumn("place", rank_in_range)
        .filter(F.col("place") <= F.col("places"))
        .select(*df.columns, "weight")
    )


def _ceil_div(count: Column, divisor: int) -> Column:
    return F.call_function("div", count + (divisor - 1), F.lit(divisor))
