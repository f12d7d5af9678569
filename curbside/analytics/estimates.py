"""Approximate aggregations using sketches whose size is independent of the trip count."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from curbside.functions.clock import format_month
from curbside.operators.trips import (
    ROUTE_KEYS,
    YELLOW_TIMES,
    has_route,
    is_valid,
    clean_yellow_trips,
    with_measures,
)
from curbside.schemas import DATE, TEXT, record
from curbside.sources.lake import Lake
from curbside.sources.snapshots import load

MEASURES = ("total_amount", "trip_distance", "duration_seconds")
PERCENTILES = [50, 90, 99]
ROUTE_SKETCH = record(pickup_date=DATE, sketch=BinaryType(), month=TEXT)

# Limits the quantile rank error to 1/5000 of the trip count.
QUANTILE_SKETCH_ACCURACY = 5_000
# 2^13 registers: about 4 KB per day, with a standard error near 1%.
HLL_LG_CONFIG_K = 13
# Shard the frequent-route sketches so that no single task has to merge them all.
ROUTE_SHARDS = 16


def estimate_monthly_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of each measure per month."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    monthly_quantiles = trips.groupBy("month_start").agg(
        F.count("*").alias("total_trips"),
        *(
            F.percentile_approx(
                F.col(name).cast("double"), probabilities, QUANTILE_SKETCH_ACCURACY
            ).alias(name)
            for name in MEASURES
        ),
    )
    return (
        monthly_quantiles.unpivot(
            ["month_start", "total_trips"], list(MEASURES), "measure", "estimates"
        )
        .select("*", F.posexplode("estimates").alias("position", "estimate"))
        .select(
            format_month("month_start").alias("month"),
            "measure",
            F.lit(PERCENTILES)[F.col("position")].alias("percentile"),
            "total_trips",
            "estimate",
        )
    )


def build_daily_route_sketches(raw_trips: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of each day's routes.

    Duplicates do not affect a sketch, so deduplication is skipped and no trip rows are shuffled.
    """
    trips = with_measures(
        raw_trips.filter(is_valid(YELLOW_TIMES) & has_route()), YELLOW_TIMES
    )
    return (
        trips.groupBy("pickup_date")
        .agg(F.hll_sketch_agg(F.xxhash64(*ROUTE_KEYS), HLL_LG_CONFIG_K).alias("sketch"))
        .withColumn("month", format_month("pickup_date"))
    )


def estimate_distinct_routes(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct route count per day, per month and overall."""
    route_counts = sketches.rollup("month", "pickup_date").agg(
        F.lit(["day", "month", "all"])[F.bit_count(F.grouping_id())].alias("grain"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("routes"),
    )
    period = F.coalesce(F.col("pickup_date").cast("string"), "month", F.lit("all"))
    return route_counts.select("grain", period.alias("period"), "routes")


def find_frequent_routes(raw_trips: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all routes with at least ``min_share`` of the records, and none below half that share.

    A sketch with m counters has an error of at most 3.5 / m of its input count. Sketches are sized
    for an error below ``0.25 * min_share``, and the reporting threshold is ``0.75 * min_share``.
    """
    num_counters = round(16 / min_share)
    route_key = F.concat_ws(">", *ROUTE_KEYS)
    top_k = F.call_function(
        "approx_top_k", route_key, F.lit(round(2 / min_share)), F.lit(num_counters)
    )
    shards = (
        raw_trips.filter(has_route())
        .groupBy(F.pmod(F.xxhash64(*ROUTE_KEYS), F.lit(ROUTE_SHARDS)))
        .agg(top_k.alias("top"), F.count("*").alias("rows"))
    )
    merged = shards.agg(
        F.flatten(F.collect_list("top")).alias("top"), F.sum("rows").alias("all_rows")
    )
    return (
        merged.select(F.inline("top"), "all_rows")
        .filter(F.col("count") >= F.col("all_rows") * min_share * 0.75)
        .select(
            *map(_parse_route_endpoint, range(2)),
            F.col("count").alias("estimated_rows"),
            "all_rows",
        )
    )


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of total amount, distance and duration for yellow cab trips."""
    return estimate_monthly_quantiles(
        clean_yellow_trips(load(spark, data_dir, "yellow_trips"))
    )


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily route sketches and use them to estimate distinct route counts."""
    table = Lake.scratch(spark).summary("daily_route_sketches", ROUTE_SKETCH, "month")
    table.replace(build_daily_route_sketches(load(spark, data_dir, "yellow_trips")))
    return estimate_distinct_routes(table.read())


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent routes in the raw yellow cab records."""
    return find_frequent_routes(load(spark, data_dir, "yellow_trips"))


def _parse_route_endpoint(position: int) -> Column:
    return F.split("item", ">")[position].cast("long").alias(ROUTE_KEYS[position])
