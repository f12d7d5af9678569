"""Anomaly detection for meter records that pass the cleaning rules.

Each trip is compared with its peer group: trips with the same rate type and a similar distance.
Baselines use medians and percentile-based spreads, which are robust to outliers.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.models.training import clamp
from curbside.operators.quantiles import exact_percentiles
from curbside.operators.trips import clean_yellow_trips
from curbside.schemas import DOUBLE, INT, METER_RECORD, TEXT, record
from curbside.sources.lake import Lake
from curbside.sources.snapshots import load
from curbside.workspace import materialize

NORMAL_RANGE_SCHEMA = record(peer_group=INT, signal=TEXT, median=DOUBLE, spread=DOUBLE)

FLAT_RATE_CODE = 2
GLOBAL_PEER_GROUP = -1
MIN_PEERS = 30
# Features are quantized to steps of 1/GRID, and spreads have a lower bound of MIN_SPREAD.
GRID = 200
MIN_SPREAD = 0.1
# The interdecile range (p90 - p10) of a normal distribution, in standard deviations.
DECILE_RANGE = 2.563


def compute_peer_baselines(trips: DataFrame, min_peers: int = MIN_PEERS) -> DataFrame:
    """Compute the median and spread of each feature, per peer group and globally.

    Groups with fewer than ``min_peers`` trips are omitted and fall back to the global baseline.
    """
    features = _anomaly_features()
    quantized = [
        F.rint(value * GRID).cast("long").alias(name)
        for name, value in features.items()
    ]
    groups = F.explode(F.array(_peer_group(), F.lit(GLOBAL_PEER_GROUP))).alias(
        "peer_group"
    )
    values = trips.select(groups, *quantized).unpivot(
        "peer_group", list(features), "signal", "value"
    )
    percentiles = {"low": 10, "middle": 50, "high": 90}
    spread = (F.col("high") - F.col("low")) / (GRID * DECILE_RANGE)
    return (
        exact_percentiles(
            values.dropna(), ["peer_group", "signal"], "value", percentiles
        )
        .filter((F.col("n") >= min_peers) | (F.col("peer_group") == GLOBAL_PEER_GROUP))
        .select(
            "peer_group",
            "signal",
            (F.col("middle") / GRID).alias("median"),
            F.greatest(spread, F.lit(MIN_SPREAD)).alias("spread"),
        )
    )


def score(trips: DataFrame, baselines: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Add each trip's largest absolute robust z-score, that feature's name and an anomaly flag."""
    ranges = F.map_from_entries(
        F.collect_list(F.struct("signal", F.struct("median", "spread")))
    )
    by_group = baselines.groupBy("peer_group").agg(ranges.alias("ranges"))
    global_baseline = (
        by_group.filter(F.col("peer_group") == GLOBAL_PEER_GROUP)
        .select("ranges")
        .scalar()
    )
    baseline = F.coalesce("ranges", global_baseline)
    z_scores = [
        F.struct(
            (F.abs(value - baseline[name]["median"]) / baseline[name]["spread"]).alias(
                "anomaly_score"
            ),
            F.lit(name).alias("main_signal"),
        )
        for name, value in _anomaly_features().items()
    ]
    return (
        trips.withColumn("peer_group", _peer_group())
        .join(by_group, "peer_group", "left")
        .withColumn("oddest", F.greatest(*z_scores))
        .select(*trips.columns, "oddest.*")
        .withColumn("is_anomaly", F.col("anomaly_score") > threshold)
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and save the baselines, then score every valid street-hailed trip against them."""
    trips = materialize(clean_yellow_trips(load(spark, data_dir, "yellow_trips")))
    baseline_table = Lake.scratch(spark).table(
        "models/normal_meter_records", NORMAL_RANGE_SCHEMA
    )
    baseline_table.replace(compute_peer_baselines(trips))
    scored = score(trips, baseline_table.read())
    return scored.select(
        *METER_RECORD.names, "anomaly_score", "main_signal", "is_anomaly"
    )


def _peer_group() -> Column:
    """Bucket trips by rate type and log distance: two buckets per doubling, 0.25 to 16 miles."""
    bucket = F.floor(F.log2(clamp(F.col("trip_distance"), 0.25, 16) * 4) * 2).cast(
        "int"
    )
    return bucket * 2 + F.col("rate_code").eqNullSafe(FLAT_RATE_CODE).cast("int")


def _anomaly_features() -> dict[str, Column]:
    """Return log-scaled features, so a tenfold error deviates equally on short and long trips."""
    miles = F.col("trip_distance")
    total = F.col("total_amount")
    itemized = F.expr(
        "fare_amount + extra + tip_amount + tolls_amount + surcharge_amount"
    )
    return {
        "speed": F.log(miles / F.col("duration_seconds")),
        "fare_per_mile": F.asinh(F.col("fare_amount") / miles),
        "tip_share": F.asinh(F.try_divide("tip_amount", "fare_amount")),
        "unexplained_total": F.asinh(total - itemized),
    }
