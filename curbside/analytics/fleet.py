"""Fleet analytics: peak concurrency, ride pooling and cab reuse.

These metrics depend on trips that are close in time. They are computed from per-second counts,
which avoids a self-join on trips and limits each sort to a day's worth of seconds.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.clock import (
    SECONDS_PER_DAY,
    from_epoch_seconds,
    to_epoch_seconds,
)
from curbside.operators.trips import (
    ROUTE_KEYS,
    ROUTED_YELLOW_SQL,
    VALID_YELLOW_SQL,
    YELLOW_TIMES,
    has_route,
    clean_yellow_trips,
)
from curbside.sources.snapshots import load


def compute_daily_peak_load(trips: DataFrame) -> DataFrame:
    """Compute the peak concurrent trip count per pickup date and the first second it is reached.

    The running count is partitioned by day and starts from zero. Trips that span midnight are
    added afterwards using a running sum over one row per day.
    """
    pickup, dropoff = (
        to_epoch_seconds(time_col).alias("second") for time_col in YELLOW_TIMES
    )
    # A zero-delta event at midnight makes that second a candidate for the peak.
    midnight = (F.unix_date("pickup_date").cast("long") * SECONDS_PER_DAY).alias(
        "second"
    )
    deltas = [(pickup, 1), (dropoff, -1), (midnight, 0)]
    events = F.array(
        *(F.struct(second, F.lit(delta).alias("step")) for second, delta in deltas)
    )
    per_second_counts = (
        trips.select(F.inline(events))
        .groupBy("second")
        .agg(
            F.sum("step").alias("step"),
            F.bool_or(F.col("step") > 0).alias("has_pickup"),
        )
        .withColumn("day", F.floor(F.col("second") / SECONDS_PER_DAY))
        .withColumn(
            "level", F.sum("step").over(Window.partitionBy("day").orderBy("second"))
        )
    )
    peak_sort_key = F.col("level") * SECONDS_PER_DAY - F.col("second")
    daily_stats = per_second_counts.groupBy("day").agg(
        F.sum("step").alias("net"),
        F.max("level").alias("rise"),
        F.max_by("second", peak_sort_key).alias("peak_second"),
        F.bool_or("has_pickup").alias("has_pickup"),
    )
    carryover_trips = F.sum("net").over(Window.orderBy("day")) - F.col("net")
    peak_at = from_epoch_seconds(F.col("peak_second"))
    return (
        daily_stats.withColumn("peak_trips", carryover_trips + F.col("rise"))
        .filter("has_pickup")
        .select(
            peak_at.cast("date").alias("pickup_date"),
            "peak_trips",
            peak_at.alias("peak_at"),
        )
    )


def compute_pooling_potential(trips: DataFrame, within_seconds: int = 300) -> DataFrame:
    """Count trips per pickup zone that start within ``within_seconds`` of another on their route.

    The window is partitioned by route and day. Rows near midnight are replicated to the adjacent
    day, where they count as companions but are excluded from the final aggregation. Companion
    counts use the difference of two running sums, since Spark recomputes a sliding frame per row.
    """
    second = F.col("second")
    first_day, event_day, last_day = (
        F.floor((second + direction * within_seconds) / SECONDS_PER_DAY)
        for direction in (-1, 0, 1)
    )
    pickup_count = F.col("count")
    companion_count = F.col("companions")
    route_day_window = Window.partitionBy(*ROUTE_KEYS, "day").orderBy("second")
    count_before_frame, count_through_frame = (
        F.sum(pickup_count).over(
            route_day_window.rangeBetween(Window.unboundedPreceding, upper_bound)
        )
        for upper_bound in (-within_seconds - 1, within_seconds)
    )
    return (
        trips.filter(has_route())
        .groupBy(*ROUTE_KEYS, to_epoch_seconds(YELLOW_TIMES.pickup).alias("second"))
        .count()
        .withColumn("day", F.explode(F.sequence(first_day, last_day)))
        .withColumn(
            "companions", count_through_frame - F.zeroifnull(count_before_frame) - 1
        )
        .filter(F.col("day") == event_day)
        .groupBy("pickup_location_id")
        .agg(
            F.sum(pickup_count).alias("total_trips"),
            F.sum(F.when(companion_count > 0, pickup_count).otherwise(0)).alias(
                "shareable_trips"
            ),
            F.expr("sum(count * companions) div 2").alias("companion_pairs"),
            F.max(companion_count).alias("max_companions"),
        )
    )


def compute_cab_reuse(trips: DataFrame, max_wait_seconds: int = 900) -> DataFrame:
    """Compute the maximum pickups per zone and date that could reuse a cab recently freed there.

    All cabs have the same maximum wait, so greedy FIFO matching is optimal. With a day's cabs
    numbered in arrival order, a single pass over the per-second counts only needs to track how
    many cabs are assigned or expired. Dropoffs just before midnight are replicated to the next day.
    """

    def build_event(zone_col: str, time_col: str, is_dropoff: bool) -> Column:
        second = to_epoch_seconds(time_col).alias("second")
        return F.struct(
            F.col(zone_col).alias("zone"), second, F.lit(is_dropoff).alias("frees")
        )

    def assign_cabs(acc: Column, counts: Column) -> Column:
        unavailable = F.greatest(acc.gone, counts.expired)
        assigned = F.least(counts.pickups, counts.arrived - unavailable)
        return F.struct(
            (unavailable + assigned).alias("gone"),
            (acc.reused + assigned).alias("reused"),
        )

    events = F.array(*map(build_event, ROUTE_KEYS, YELLOW_TIMES, (False, True)))
    event_day, last_day = (
        F.floor((F.col("second") + wait) / SECONDS_PER_DAY)
        for wait in (0, max_wait_seconds)
    )
    zone_day_window = Window.partitionBy("zone", "day").orderBy("second")
    expired, arrived = (
        F.zeroifnull(
            F.sum("cabs").over(
                zone_day_window.rangeBetween(Window.unboundedPreceding, upper_bound)
            )
        )
        for upper_bound in (-max_wait_seconds - 1, 0)
    )
    per_second_counts = F.sort_array(
        F.collect_list(F.struct("second", "pickups", "expired", "arrived"))
    )
    reused_cabs = F.aggregate(
        per_second_counts, F.expr("struct(0L AS gone, 0L AS reused)"), assign_cabs
    ).reused
    pickup_date = F.date_from_unix_date(F.col("day").cast("int")).alias("pickup_date")
    return (
        trips.select(F.inline(events))
        .filter(F.col("zone").isNotNull())
        .groupBy("zone", "second")
        .agg(
            F.count_if("frees").alias("cabs"),
            F.count_if(~F.col("frees")).alias("pickups"),
        )
        .withColumn("day", F.explode(F.sequence(event_day, last_day)))
        .withColumns({"expired": expired, "arrived": arrived})
        .filter((F.col("day") == event_day) & (F.col("pickups") > 0))
        .groupBy("zone", "day")
        .agg(F.sum("pickups").alias("total_trips"), reused_cabs.alias("reused_cabs"))
        .withColumnRenamed("zone", "pickup_location_id")
        .select("pickup_location_id", pickup_date, "total_trips", "reused_cabs")
        .withColumn("empty_approaches", F.col("total_trips") - F.col("reused_cabs"))
    )


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily peak of concurrent yellow cab trips, a lower bound on fleet size."""
    return compute_daily_peak_load(
        clean_yellow_trips(load(spark, data_dir, "yellow_trips"))
    )


def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per pickup zone that start within five minutes of another on the same route."""
    return compute_pooling_potential(
        clean_yellow_trips(load(spark, data_dir, "yellow_trips"))
    )


def zone_cab_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per zone and day that could reuse a cab freed there in the last 15 minutes."""
    return compute_cab_reuse(clean_yellow_trips(load(spark, data_dir, "yellow_trips")))


DAILY_PEAK_LOAD_SQL = f"""
WITH trips AS ({VALID_YELLOW_SQL}),
events AS (
    SELECT date_trunc('second', tpep_pickup_datetime) AS moment, 1 AS step FROM trips
    UNION ALL SELECT date_trunc('second', tpep_dropoff_datetime), -1 FROM trips
    UNION ALL SELECT pickup_date::TIMESTAMP, 0 FROM trips
), levels AS (
    SELECT moment, sum(sum(step)) OVER (ORDER BY moment) AS level FROM events GROUP BY moment
)
SELECT moment::DATE AS pickup_date, max(level)::BIGINT AS peak_trips,
       first(moment ORDER BY level DESC, moment) AS peak_at
FROM levels WHERE moment::DATE IN (SELECT pickup_date FROM trips) GROUP BY 1
"""

POOLING_POTENTIAL_SQL = f"""
SELECT pickup_location_id, count(*) AS total_trips,
       count(*) FILTER (companions > 0) AS shareable_trips,
       (sum(companions) // 2)::BIGINT AS companion_pairs, max(companions) AS max_companions
FROM (
    SELECT pickup_location_id, count(*) OVER (
               PARTITION BY pickup_location_id, dropoff_location_id
               ORDER BY date_trunc('second', tpep_pickup_datetime)
               RANGE BETWEEN INTERVAL 300 SECOND PRECEDING AND INTERVAL 300 SECOND FOLLOWING
           ) - 1 AS companions
    FROM ({ROUTED_YELLOW_SQL})
)
GROUP BY 1
"""
