"""Key salting that distributes hot keys across tasks without adding overhead for small keys.

For writes, ``repartition_with_salt`` detects the hot keys and salts only those.

For joins, each row on the large side gets a salt. The small side, an aggregate of the same rows,
records which salts occur for each key and replicates its row for exactly those salts.

In both cases, adaptive query execution (AQE) splits any partitions that are still too large.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SALTS = 64

# A key is hot if it accounts for more than 1 / HOT_KEY_ONE_IN of all rows.
HOT_KEY_ONE_IN = 8
ROWS_PER_TASK = 1_000_000
# A hot key gets at least MIN_PIECES salts, unless that leaves under MIN_PIECE_ROWS rows per salt.
MIN_PIECES, MIN_PIECE_ROWS = 12, 2_000


def repartition_with_salt(
    df: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Repartition by ``keys``, salting hot keys to distribute them across tasks.

    Detecting hot keys costs one count by key. The salt includes the input partition id, so even
    duplicate rows are distributed.
    """
    key_hash = F.xxhash64(*keys)
    key_counts_df = df.select(key_hash.alias("key")).rollup("key").count()
    top_key_counts = dict(
        key_counts_df.orderBy(F.desc("count"), "key").take(HOT_KEY_ONE_IN)
    )
    total_rows = top_key_counts.pop(None, 0)
    salts_per_key = F.lit(1)
    for hash_value, row_count in top_key_counts.items():
        if row_count * HOT_KEY_ONE_IN > total_rows:
            salt_count = max(
                1,
                row_count // rows_per_task,
                min(MIN_PIECES, row_count // MIN_PIECE_ROWS),
            )
            salts_per_key = F.when(key_hash == hash_value, salt_count).otherwise(
                salts_per_key
            )
    row_hash = F.xxhash64(*df.columns, F.spark_partition_id())
    salted_df = df.withColumn("_salt", F.pmod(row_hash, salts_per_key))
    if total_rows > HOT_KEY_ONE_IN * rows_per_task:
        return salted_df.hint("rebalance", *keys, "_salt").drop("_salt")
    # AQE could coalesce an input this small into one task that opens every file sequentially.
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return salted_df.repartition(num_partitions, *keys, "_salt").drop("_salt")


def hash_salt(*columns: str) -> Column:
    """Return a deterministic salt in [0, ``NUM_SALTS``) from columns that distinguish rows."""
    return F.pmod(F.hash(*columns), F.lit(NUM_SALTS))


def salt_bitmask_agg(salt_col: str) -> Column:
    """Aggregate the salts present in a group into a bitmask."""
    return F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.col(salt_col))
    )


def explode_salts(bitmask_col: str) -> Column:
    """Explode a bitmask from ``salt_bitmask_agg`` into one row per salt."""
    salts = F.sequence(F.lit(0), F.lit(NUM_SALTS - 1))
    return F.explode(F.filter(salts, lambda salt: F.getbit(bitmask_col, salt) == 1))
