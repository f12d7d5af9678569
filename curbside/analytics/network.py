"""Graph analytics with zones as nodes and the trips between them as edges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.clock import format_month
from curbside.operators.graph import (
    connected_components,
    shortest_paths,
    compute_pagerank,
)
from curbside.operators.quantiles import exact_percentiles
from curbside.operators.trips import ROUTE_KEYS, has_route, clean_yellow_trips
from curbside.sources.snapshots import load
from curbside.workspace import checkpoint_dataframe, materialize


def compute_zone_pagerank(trips: DataFrame, damping_factor: float = 0.85) -> DataFrame:
    """Compute each zone's departures, arrivals and PageRank, weighting edges by trip count."""
    route_counts = trips.filter(has_route()).groupBy(*ROUTE_KEYS).count()
    edges = checkpoint_dataframe(route_counts.toDF("source", "target", "weight"))
    traffic = (
        edges.selectExpr("source AS node", "weight AS departures", "0L AS arrivals")
        .union(edges.selectExpr("target", "0L", "weight"))
        .groupBy("node")
        .agg(
            F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
        )
    )
    ranked = traffic.join(compute_pagerank(edges, damping_factor), "node")
    return ranked.withColumnRenamed("node", "location_id")


def compute_shortest_travel_times(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute all-pairs shortest paths between zones, weighting routes by median trip duration.

    Routes with fewer than ``min_trips`` trips are excluded because their medians are unreliable.
    """
    medians = exact_percentiles(
        _filter_interzone_trips(trips), ROUTE_KEYS, "duration_seconds", {"length": 50}
    )
    edges = materialize(
        medians.filter(F.col("n") >= min_trips)
        .drop("n")
        .toDF("source", "target", "length")
    )
    direct_times = edges.withColumnRenamed("length", "direct_seconds")
    return (
        shortest_paths(edges)
        .join(direct_times, ["source", "target"], "left")
        .toDF(
            "from_location_id",
            "to_location_id",
            "best_seconds",
            "legs",
            "direct_seconds",
        )
    )


def find_catchments(trips: DataFrame) -> DataFrame:
    """Find monthly connected components of the graph linking each zone to its top destination."""
    flows = _filter_interzone_trips(trips).groupBy("month_start", *ROUTE_KEYS).count()
    endpoints = F.expr("""inline(array(
            struct(pickup_location_id AS node, dropoff_location_id AS destination, count AS trips),
            struct(dropoff_location_id AS node, NULL AS destination, 0L AS trips)
        ))""")
    top_destination = F.min(F.struct(-F.col("trips"), "destination"))["destination"]
    zones = checkpoint_dataframe(
        flows.select("month_start", endpoints)
        .groupBy("month_start", "node")
        .agg(top_destination.alias("main_destination"))
    )
    successors = zones.withColumn("successor", F.coalesce("main_destination", "node"))
    components = connected_components(successors, ["month_start"])
    catchments = components.groupBy("month_start", "component").agg(
        F.min("node").alias("catchment_id"), F.count("*").alias("catchment_size")
    )
    return (
        zones.join(components, ["month_start", "node"])
        .join(catchments, ["month_start", "component"])
        .select(
            format_month("month_start").alias("month"),
            F.col("node").alias("location_id"),
            "main_destination",
            "catchment_id",
            "catchment_size",
        )
    )


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's PageRank in the yellow cab trip graph."""
    return compute_zone_pagerank(
        clean_yellow_trips(load(spark, data_dir, "yellow_trips"))
    )


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone-to-zone travel time matrix, including pairs without direct trips."""
    return compute_shortest_travel_times(
        clean_yellow_trips(load(spark, data_dir, "yellow_trips"))
    )


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into monthly catchment areas by their largest outgoing flows."""
    return find_catchments(clean_yellow_trips(load(spark, data_dir, "yellow_trips")))


def _filter_interzone_trips(trips: DataFrame) -> DataFrame:
    return trips.filter(F.col("pickup_location_id") != F.col("dropoff_location_id"))
