"""Column-level profiling of a table before it is loaded."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from curbside.schemas import METER_RECORD
from curbside.sources.snapshots import load

# Columns are unpivoted into one value column per type family to avoid losing precision.
_FAMILY_TYPES = {
    "whole": "long",
    "real": "double",
    "time": "timestamp_ntz",
    "text": "string",
}


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute the row count, null count, exact distinct count and min/max of each column.

    A single scan counts each (column, value) pair, so only distinct values are shuffled, and
    they are distributed evenly even when a column is skewed.
    """
    unpivoted = df.select(
        F.inline(F.array(*(_value_struct(*item) for item in enumerate(df.schema))))
    )
    value_counts = unpivoted.groupBy("position", *_FAMILY_TYPES).count()
    zero_counts = df.sparkSession.range(len(df.columns), numPartitions=1).select(
        F.col("id").cast("int").alias("position"), F.lit(0).alias("count")
    )
    is_null = F.expr(" AND ".join(f"`{family}` IS NULL" for family in _FAMILY_TYPES))
    numeric_value = F.coalesce(F.col("whole").cast("double"), "real")
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            F.lit(df.columns)[F.col("position")].alias("column_name"),
            F.sum("count").alias("row_count"),
            F.sum(F.when(is_null, F.col("count"))).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
            F.min("time").alias("min_time"),
            F.max("time").alias("max_time"),
        )
        .drop("position")
    )


def yellow_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw meter records, including duplicates and invalid trips."""
    return profile_columns(load(spark, data_dir, "yellow_trips"))


def _type_family(field: StructField) -> str:
    if isinstance(field.dataType, IntegralType):
        return "whole"
    if isinstance(field.dataType, FractionalType):
        return "real"
    return (
        "time"
        if isinstance(field.dataType, TimestampNTZType | TimestampType)
        else "text"
    )


def _value_struct(position: int, field: StructField) -> Column:
    values = (
        (F.col(field.name) if family == _type_family(field) else F.lit(None))
        .cast(data_type)
        .alias(family)
        for family, data_type in _FAMILY_TYPES.items()
    )
    return F.struct(F.lit(position).alias("position"), *values)


_ONE_COLUMN_SQL = """
SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
       count(DISTINCT {name}) AS distinct_count,
       min({number})::DOUBLE AS min_value, max({number})::DOUBLE AS max_value,
       min({time}::TIMESTAMP) AS min_time, max({time}::TIMESTAMP) AS max_time
FROM yellow_trips
"""

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _ONE_COLUMN_SQL.format(
        name=field.name,
        number=field.name if _type_family(field) in ("whole", "real") else "NULL",
        time=field.name if _type_family(field) == "time" else "NULL",
    )
    for field in METER_RECORD
)
