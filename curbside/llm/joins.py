"""Skew-resistant joins and aggregations for data with hot keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.operators.salting import explode_salts, hash_salt, salt_bitmask_agg
from curbside.workspace import materialize

# Keys are at most a few dozen bytes each, so this limit keeps a broadcast under about 30 MB.
MAX_BROADCAST_KEYS = 250_000


def with_unique_id(rows: DataFrame, name: str) -> DataFrame:
    """Add a unique id column and materialize the result so the ids are stable across retries."""
    return materialize(rows.withColumn(name, F.monotonically_increasing_id()))


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count a materialized table of keys and add a broadcast hint if it is small enough.

    A broadcast join avoids shuffling the texts on the other side; larger tables need a shuffle.
    """
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def with_group_totals(
    rows: DataFrame, key: str, spread: str, having: Column | None = None, **aggs: Column
) -> DataFrame:
    """Add per-``key`` aggregates to each row, keeping only groups that satisfy ``having``.

    Unlike a window, this never sends a whole group to one task: it uses map-side partial
    aggregation, and the join back is salted by the ``spread`` column. Null keys are dropped.
    """
    salted_df = rows.withColumn("_salt", hash_salt(spread))
    agg_exprs = [expr.alias(name) for name, expr in aggs.items()]
    agg_df = salted_df.groupBy(key).agg(
        salt_bitmask_agg("_salt").alias("_salts"), *agg_exprs
    )
    if having is not None:
        agg_df = agg_df.filter(having)
    salted_agg_df = agg_df.select(key, explode_salts("_salts").alias("_salt"), *aggs)
    return salted_df.join(salted_agg_df, [key, "_salt"]).drop("_salt")


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, spread: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed on ``key``, to ``lookup_df``, which has one row per key.

    ``rows`` is salted by the ``spread`` column. Each lookup row is replicated only for the salts
    that occur with its key, so the replicas never outnumber the input rows.
    """
    salted_df = rows.withColumn("_salt", hash_salt(spread))
    key_salts_df = salted_df.groupBy(key).agg(salt_bitmask_agg("_salt").alias("_salts"))
    salted_lookup_df = (
        lookup_df.join(key_salts_df, key)
        .withColumn("_salt", explode_salts("_salts"))
        .drop("_salts")
    )
    return salted_df.join(salted_lookup_df, [key, "_salt"], how).drop("_salt")


def block_count(size: Column, block_size: int) -> Column:
    """Return the number of blocks of ``block_size`` needed to hold ``size`` items."""
    return F.ceil(size / block_size).cast("int")


def hash_to_block(column: str, num_blocks_col: str) -> Column:
    """Hash ``column`` to a block index, reading the number of blocks from ``num_blocks_col``."""
    return F.pmod(F.xxhash64(column), F.col(num_blocks_col)).cast("int")
