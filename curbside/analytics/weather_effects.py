"""Weather impact on trip demand. Trips are aggregated by day before any join."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.money import to_dollars
from curbside.operators.summaries import aggregate_totals
from curbside.operators.trips import (
    VALID_BOOKED_SQL,
    VALID_YELLOW_SQL,
    clean_booked_trips,
    clean_yellow_trips,
)
from curbside.operators.weather_files import (
    WEATHER_BY_DAY_SQL,
    condition_label,
    deduplicate_weather_by_day,
)
from curbside.sources.snapshots import load
from curbside.workspace import checkpoint_dataframe

TRIP_MEASURES = ("total_trips", "total_revenue", "avg_duration_mins")
WEATHER_MEASURES = (
    "temperature_f",
    "humidity_pct",
    "wind_speed_mph",
    "rain_1h_mm",
    "snow_1h_mm",
)


def aggregate_demand_by_condition(
    trips: DataFrame, weather: DataFrame, band_width_f: int = 20
) -> DataFrame:
    """Aggregate days, trips, revenue and duration by weather condition and temperature band."""
    temperature_band = (
        F.floor(F.col("temperature_f") / band_width_f) * band_width_f
    ).alias("band_f")
    total_trips = F.sum("total_trips")
    return (
        aggregate_totals(trips, "pickup_date")
        .join(weather, "pickup_date", "left")
        .groupBy(condition_label().alias("condition"), temperature_band)
        .agg(
            F.count("*").alias("days"),
            total_trips.alias("total_trips"),
            (total_trips / F.count("*")).alias("trips_per_day"),
            (to_dollars(F.sum("total_cents")) / total_trips).alias("revenue_per_trip"),
            (F.sum("duration_seconds") / (total_trips * 60)).alias("avg_duration_mins"),
        )
    )


def compute_correlations(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute the Pearson correlation for each pair of daily trip and weather measures."""
    daily_df = (
        aggregate_totals(trips, "pickup_date")
        .withColumns(
            {
                "total_revenue": to_dollars("total_cents"),
                "avg_duration_mins": F.col("duration_seconds")
                / (F.col("total_trips") * 60),
            }
        )
        .join(weather, "pickup_date")
    )

    def build_correlation_struct(trip_measure: str, weather_measure: str):
        y = F.col(weather_measure)
        x = F.when(y.isNotNull(), F.col(trip_measure))
        both_have_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        return F.struct(
            F.lit(trip_measure).alias("trip_measure"),
            F.lit(weather_measure).alias("weather_measure"),
            F.count(y).alias("days"),
            F.when(both_have_variance, coefficient).alias("correlation"),
        )

    correlations = F.array(
        *(
            build_correlation_struct(x, y)
            for x in TRIP_MEASURES
            for y in WEATHER_MEASURES
        )
    )
    return daily_df.agg(correlations.alias("pairs")).select(F.inline("pairs"))


def compute_rain_lift(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute the ratio of trips per wet day to trips per dry day for each pickup zone."""
    has_precipitation = F.coalesce(
        (F.col("rain_1h_mm") > 0) | (F.col("snow_1h_mm") > 0), F.lit(False)
    )
    zone_daily_df = checkpoint_dataframe(
        trips.groupBy("pickup_location_id", "pickup_date")
        .count()
        .join(
            weather.select("pickup_date", has_precipitation.alias("wet")), "pickup_date"
        )
    )
    is_wet = F.col("wet")
    wet_days, dry_days = (
        zone_daily_df.select("pickup_date", "wet")
        .distinct()
        .agg(F.count_if(is_wet), F.count_if(~is_wet))
    ).first()
    return (
        zone_daily_df.filter(F.col("pickup_location_id").isNotNull())
        .groupBy("pickup_location_id")
        .agg(
            F.sum(F.when(is_wet, F.col("count")).otherwise(0)).alias("wet_trips"),
            F.sum(F.when(~is_wet, F.col("count")).otherwise(0)).alias("dry_trips"),
        )
        .withColumn("wet_per_day", F.try_divide("wet_trips", F.lit(wet_days)))
        .withColumn("dry_per_day", F.try_divide("dry_trips", F.lit(dry_days)))
        .withColumn("lift", F.try_divide("wet_per_day", "dry_per_day"))
    )


def demand_by_weather_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare booked demand across weather conditions and 20-degree temperature bands."""
    trips = clean_booked_trips(load(spark, data_dir, "booked_trips"))
    return aggregate_demand_by_condition(
        trips, deduplicate_weather_by_day(load(spark, data_dir, "weather_files"))
    )


def weather_demand_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate daily booked trips, revenue and trip duration with each weather measure."""
    trips = clean_booked_trips(load(spark, data_dir, "booked_trips"))
    return compute_correlations(
        trips, deduplicate_weather_by_day(load(spark, data_dir, "weather_files"))
    )


def zone_rain_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift in street-hail demand per pickup zone on days with rain or snow."""
    trips = clean_yellow_trips(load(spark, data_dir, "yellow_trips"))
    return compute_rain_lift(
        trips, deduplicate_weather_by_day(load(spark, data_dir, "weather_files"))
    )


DEMAND_BY_CONDITION_SQL = f"""
SELECT coalesce(nullif(lower(trim(weather_condition, ' ')), ''), 'unknown') AS condition,
       (floor(temperature_f / 20) * 20)::BIGINT AS band_f, count(DISTINCT pickup_date) AS days,
       count(*) AS total_trips, total_trips / days AS trips_per_day,
       avg(cents) / 100 AS revenue_per_trip, avg(seconds) / 60 AS avg_duration_mins
FROM ({VALID_BOOKED_SQL}) LEFT JOIN ({WEATHER_BY_DAY_SQL}) USING (pickup_date)
GROUP BY 1, 2
"""

CORRELATIONS_SQL = f"""
WITH days AS (
    SELECT * FROM (
        SELECT pickup_date, count(*) AS total_trips, sum(cents) / 100 AS total_revenue,
               sum(seconds) / (60 * count(*)) AS avg_duration_mins
        FROM ({VALID_BOOKED_SQL}) GROUP BY 1
    ) JOIN ({WEATHER_BY_DAY_SQL}) USING (pickup_date)
)
""" + " UNION ALL ".join(
    f"""
    SELECT '{x}' AS trip_measure, '{y}' AS weather_measure, count(*) AS days,
           CASE WHEN count(DISTINCT {x}) > 1 AND count(DISTINCT {y}) > 1 THEN corr({x}, {y}) END
               AS correlation
    FROM days WHERE {y} IS NOT NULL
    """ for x in TRIP_MEASURES for y in WEATHER_MEASURES
)

RAIN_LIFT_SQL = f"""
WITH trips AS (
    SELECT pickup_location_id, pickup_date, (rain_1h_mm > 0 OR snow_1h_mm > 0) IS TRUE AS wet
    FROM ({VALID_YELLOW_SQL}) JOIN ({WEATHER_BY_DAY_SQL}) USING (pickup_date)
), zones_seen AS (
    SELECT pickup_location_id, count(*) FILTER (wet) AS wet_trips,
           count(*) FILTER (NOT wet) AS dry_trips,
           (SELECT count(DISTINCT pickup_date) FROM trips WHERE wet) AS wet_days,
           (SELECT count(DISTINCT pickup_date) FROM trips WHERE NOT wet) AS dry_days
    FROM trips WHERE pickup_location_id IS NOT NULL GROUP BY 1
)
SELECT pickup_location_id, wet_trips, dry_trips, wet_trips / nullif(wet_days, 0) AS wet_per_day,
       dry_trips / nullif(dry_days, 0) AS dry_per_day, wet_per_day / nullif(dry_per_day, 0) AS lift
FROM zones_seen
"""
