"""Street-hail trip analytics by zone. Trips are pre-aggregated to avoid skew from busy zones."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.clock import truncate_to_hour, format_month
from curbside.functions.money import to_dollars
from curbside.operators.summaries import aggregate_totals
from curbside.operators.trips import VALID_YELLOW_SQL, YELLOW_TIMES, clean_yellow_trips
from curbside.sources.snapshots import load

# Rollup level names, indexed by the number of grouping columns that are rolled up.
ROLLUP_LEVELS = ["zone", "borough", "month", "all"]


def rollup_revenue_by_area(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up trips and revenue by month, borough and pickup zone, with subtotals per level."""
    borough_lookup_df = zones.select(
        F.col("location_id").alias("pickup_location_id"), "borough"
    )
    rollup_df = (
        aggregate_totals(trips, "month_start", "pickup_location_id")
        .join(borough_lookup_df, "pickup_location_id", "left")
        .fillna({"borough": "unknown"})
        .withColumn("month", format_month("month_start"))
        .rollup("month", "borough", "pickup_location_id")
        .agg(
            F.lit(ROLLUP_LEVELS)[F.bit_count(F.grouping_id())].alias("level"),
            F.sum("total_trips").alias("total_trips"),
            to_dollars(F.sum("total_cents")).alias("total_revenue"),
        )
    )
    return rollup_df.select(
        "level",
        "month",
        "borough",
        "pickup_location_id",
        "total_trips",
        "total_revenue",
    )


def find_peak_hours(trips: DataFrame) -> DataFrame:
    """Return daily trips, revenue, active hours and earliest peak hour per pickup zone."""
    trips_with_zone = trips.filter(F.col("pickup_location_id").isNotNull())
    peak_sort_key = F.col("total_trips") * 24 - F.col("pickup_hour")
    return (
        aggregate_totals(
            trips_with_zone, "pickup_location_id", "pickup_date", "pickup_hour"
        )
        .groupBy("pickup_location_id", "pickup_date")
        .agg(
            F.sum("total_trips").alias("total_trips"),
            to_dollars(F.sum("total_cents")).alias("total_revenue"),
            F.count("*").cast("int").alias("active_hours"),
            F.max_by("pickup_hour", peak_sort_key).alias("peak_hour"),
            F.max("total_trips").alias("peak_trips"),
        )
    )


def compute_net_flow(trips: DataFrame) -> DataFrame:
    """Compute hourly arrivals minus departures per zone, with a running total for each day."""

    def build_event(zone_col: str, timestamp_col: str, is_arrival: bool):
        return F.struct(
            F.col(zone_col).alias("location_id"),
            truncate_to_hour(timestamp_col).alias("hour_start"),
            F.lit(is_arrival).alias("arrives"),
        )

    events = F.array(
        build_event("pickup_location_id", YELLOW_TIMES.pickup, is_arrival=False),
        build_event("dropoff_location_id", YELLOW_TIMES.dropoff, is_arrival=True),
    )
    zone_day_window = Window.partitionBy(
        "location_id", F.col("hour_start").cast("date")
    )
    return (
        trips.select(F.inline(events))
        .filter(F.col("location_id").isNotNull())
        .groupBy("location_id", "hour_start")
        .agg(
            F.count_if(~F.col("arrives")).alias("departures"),
            F.count_if("arrives").alias("arrivals"),
        )
        .withColumn("net_flow", F.col("arrivals") - F.col("departures"))
        .withColumn(
            "day_balance", F.sum("net_flow").over(zone_day_window.orderBy("hour_start"))
        )
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up street-hail revenue by month, borough and zone, including a grand total."""
    trips = clean_yellow_trips(load(spark, data_dir, "yellow_trips"))
    return rollup_revenue_by_area(trips, load(spark, data_dir, "zones"))


def zone_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak hour for each pickup zone and date."""
    return find_peak_hours(clean_yellow_trips(load(spark, data_dir, "yellow_trips")))


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly net flow per zone to identify cab surpluses and shortages."""
    return compute_net_flow(clean_yellow_trips(load(spark, data_dir, "yellow_trips")))


REVENUE_BY_AREA_SQL = f"""
WITH trips AS (
    SELECT month, coalesce(borough, 'unknown') AS borough, pickup_location_id, cents
    FROM ({VALID_YELLOW_SQL}) LEFT JOIN zones ON location_id = pickup_location_id
)
SELECT 'zone' AS level, month, borough, pickup_location_id, count(*) AS total_trips,
       sum(cents) / 100 AS total_revenue
FROM trips GROUP BY 2, 3, 4
UNION ALL SELECT 'borough', month, borough, NULL, count(*), sum(cents) / 100 FROM trips
          GROUP BY 2, 3
UNION ALL SELECT 'month', month, NULL, NULL, count(*), sum(cents) / 100 FROM trips GROUP BY 2
UNION ALL SELECT 'all', NULL, NULL, NULL, count(*), sum(cents) / 100 FROM trips HAVING count(*) > 0
"""

PEAK_HOURS_SQL = f"""
SELECT pickup_location_id, pickup_date, sum(trips)::BIGINT AS total_trips,
       sum(cents) / 100 AS total_revenue, count(*)::INT AS active_hours,
       first(pickup_hour ORDER BY trips DESC, pickup_hour) AS peak_hour, max(trips) AS peak_trips
FROM (
    SELECT pickup_location_id, pickup_date, pickup_hour, count(*) AS trips, sum(cents) AS cents
    FROM ({VALID_YELLOW_SQL}) WHERE pickup_location_id IS NOT NULL GROUP BY ALL
)
GROUP BY 1, 2
"""

NET_FLOW_SQL = f"""
WITH trips AS ({VALID_YELLOW_SQL}),
ends AS (
    SELECT pickup_location_id AS location_id,
           date_trunc('hour', tpep_pickup_datetime) AS hour_start, -1 AS change
    FROM trips
    UNION ALL SELECT dropoff_location_id, date_trunc('hour', tpep_dropoff_datetime), 1 FROM trips
)
SELECT location_id, hour_start, count(*) FILTER (change < 0) AS departures,
       count(*) FILTER (change > 0) AS arrivals, sum(change)::BIGINT AS net_flow,
       (sum(sum(change)) OVER (PARTITION BY location_id, hour_start::DATE ORDER BY hour_start))
           ::BIGINT AS day_balance
FROM ends WHERE location_id IS NOT NULL GROUP BY 1, 2
"""
