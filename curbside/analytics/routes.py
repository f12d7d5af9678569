"""Yellow cab trip analytics by route, defined as an ordered (pickup zone, dropoff zone) pair."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.clock import format_month
from curbside.functions.money import to_dollars
from curbside.operators.clipping import sigma_clipped_means
from curbside.operators.quantiles import exact_percentiles
from curbside.operators.summaries import aggregate_totals
from curbside.operators.trips import (
    ROUTE_KEYS,
    ROUTED_YELLOW_SQL,
    has_route,
    clean_yellow_trips,
)
from curbside.sources.snapshots import load


def get_busiest_routes(
    trips: DataFrame, zones: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each month's top routes by trip count, with zone names; smaller ids break ties."""
    rank_window = Window.partitionBy("month_start").orderBy(
        F.desc("total_trips"), *ROUTE_KEYS
    )
    routes = (
        aggregate_totals(trips.filter(has_route()), "month_start", *ROUTE_KEYS)
        .withColumn("route_rank", F.row_number().over(rank_window))
        .filter(F.col("route_rank") <= top_n)
    )
    for endpoint in ("pickup", "dropoff"):
        zone_names = zones.select("location_id", "zone_name").toDF(
            f"{endpoint}_location_id", f"{endpoint}_zone"
        )
        routes = routes.join(zone_names, f"{endpoint}_location_id", "left")
    return routes.select(
        format_month("month_start").alias("month"),
        "route_rank",
        *ROUTE_KEYS,
        "pickup_zone",
        "dropoff_zone",
        "total_trips",
        to_dollars("total_cents").alias("total_revenue"),
    )


def compute_ride_time_percentiles(trips: DataFrame) -> DataFrame:
    """Compute each route's exact median, 90th and 99th percentile trip duration in seconds."""
    percentiles = {"p50_seconds": 50, "p90_seconds": 90, "p99_seconds": 99}
    routes = exact_percentiles(
        trips.filter(has_route()), ROUTE_KEYS, "duration_seconds", percentiles
    )
    return routes.withColumnRenamed("n", "total_trips")


def compute_sigma_clipped_ride_times(trips: DataFrame) -> DataFrame:
    """Compute each route's mean trip duration after iterative three-sigma clipping."""
    routes = sigma_clipped_means(
        trips.filter(has_route()), ROUTE_KEYS, "duration_seconds"
    )
    return routes.toDF(
        *ROUTE_KEYS, "total_trips", "kept_trips", "rounds", "mean_seconds"
    )


def top_routes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's ten busiest routes with their zone names and revenue."""
    trips = clean_yellow_trips(load(spark, data_dir, "yellow_trips"))
    return get_busiest_routes(trips, load(spark, data_dir, "zones"))


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and tail percentiles of trip duration per route."""
    return compute_ride_time_percentiles(
        clean_yellow_trips(load(spark, data_dir, "yellow_trips"))
    )


def route_duration_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean trip duration per route, excluding outliers such as those from stuck meters."""
    return compute_sigma_clipped_ride_times(
        clean_yellow_trips(load(spark, data_dir, "yellow_trips"))
    )


BUSIEST_ROUTES_SQL = f"""
SELECT month, row_number() OVER (
           PARTITION BY month ORDER BY count(*) DESC, pickup_location_id, dropoff_location_id
       )::INT AS route_rank,
       pickup_location_id, dropoff_location_id,
       (SELECT zone_name FROM zones WHERE location_id = pickup_location_id) AS pickup_zone,
       (SELECT zone_name FROM zones WHERE location_id = dropoff_location_id) AS dropoff_zone,
       count(*) AS total_trips, sum(cents) / 100 AS total_revenue
FROM ({ROUTED_YELLOW_SQL}) GROUP BY month, pickup_location_id, dropoff_location_id
QUALIFY route_rank <= 10
"""

RIDE_TIME_PERCENTILES_SQL = f"""
SELECT pickup_location_id, dropoff_location_id, n AS total_trips,
       sorted[(50 * n + 99) // 100] AS p50_seconds, sorted[(90 * n + 99) // 100] AS p90_seconds,
       sorted[(99 * n + 99) // 100] AS p99_seconds
FROM (
    SELECT pickup_location_id, dropoff_location_id, count(*) AS n,
           list(seconds ORDER BY seconds) AS sorted
    FROM ({ROUTED_YELLOW_SQL}) GROUP BY 1, 2
)
"""
