"""K-means clustering of pickup zones by hourly demand profile."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from curbside.operators.kmeans import array_literal, assign_to_centres, fit_centres
from curbside.operators.trips import clean_yellow_trips
from curbside.schemas import DOUBLE, INT, record
from curbside.sources.lake import Lake
from curbside.sources.snapshots import load
from curbside.sources.tables import StoredTable
from curbside.workspace import checkpoint_dataframe

CLUSTER_CENTRE = record(cluster_id=INT, profile=ArrayType(DOUBLE))


def centres_table(lake: Lake) -> StoredTable:
    """Return the table of cluster centres (mean profiles) written by ``cluster_zones``."""
    return lake.table("models/zone_cluster_centres", CLUSTER_CENTRE)


def build_hourly_profiles(trips: DataFrame, min_trips: int = 50) -> DataFrame:
    """Compute the share of trips in each of the 24 hours, per zone with at least ``min_trips``."""
    shares_sql = "transform(sequence(0, 23), h -> coalesce(try_element_at(hours, h), 0) / total_trips)"
    return (
        trips.filter(F.col("pickup_location_id").isNotNull())
        .groupBy("pickup_location_id", "pickup_hour")
        .count()
        .groupBy("pickup_location_id")
        .agg(
            F.sum("count").alias("total_trips"),
            F.map_from_entries(F.collect_list(F.struct("pickup_hour", "count"))).alias(
                "hours"
            ),
        )
        .filter(F.col("total_trips") >= min_trips)
        .select(
            "pickup_location_id", "total_trips", F.expr(shares_sql).alias("profile")
        )
    )


def cluster_zones(lake: Lake, trips: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Fit and save the cluster centres; return each zone's cluster and distance to its centre."""
    profiles = checkpoint_dataframe(build_hourly_profiles(trips))
    centres = fit_centres(profiles, "pickup_location_id", "profile", n_clusters)
    exploded_centres = F.posexplode(array_literal(centres, 2)).alias(
        *CLUSTER_CENTRE.names
    )
    centres_table(lake).replace(
        lake.spark.range(1, numPartitions=1).select(exploded_centres)
    )
    return assign_to_centres(profiles, "profile", centres).drop("profile")


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by their hourly street-hail demand profile."""
    return cluster_zones(
        Lake.scratch(spark), clean_yellow_trips(load(spark, data_dir, "yellow_trips"))
    )
