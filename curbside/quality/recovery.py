"""Recover paid trips dropped by cleaning, imputing their measures from similar valid trips."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators.quantiles import exact_percentiles
from curbside.operators.trips import (
    DISTINCT_YELLOW_SQL,
    ROUTE_KEYS,
    YELLOW_TIMES,
    cleaning_rules,
    duration_seconds,
    violates_rule,
    is_valid,
)
from curbside.schemas import METER_RECORD, record
from curbside.sources.lake import Lake
from curbside.sources.snapshots import load
from curbside.workspace import materialize, temporary_table

# Imputation levels, most specific first, mapped to the keys that join a trip to its donor trips.
IMPUTATION_LEVELS = {"route": ROUTE_KEYS, "zone": ROUTE_KEYS[:1], "city": ()}


def compute_donor_medians(trips: DataFrame) -> DataFrame:
    """Compute a ``donors`` struct of trip count and medians per route, pickup zone and citywide.

    Trips are pre-aggregated by route and value, and coarser levels roll up those counts.
    """
    measures = {name: value.cast("double") for name, value in _measures().items()}
    unpivoted = trips.withColumns(measures).unpivot(
        ROUTE_KEYS, list(measures), "measure", "value"
    )
    grouping_sets = (
        F.struct(
            F.lit(level).alias("basis"),
            *(
                F.when(F.lit(key in group_keys), F.col(key)).alias(key)
                for key in ROUTE_KEYS
            ),
        )
        for level, group_keys in IMPUTATION_LEVELS.items()
    )
    value_counts = unpivoted.groupBy(*unpivoted.columns).agg(
        F.count("*").alias("trips")
    )
    level_counts = value_counts.select(
        F.inline(F.array(*grouping_sets)), "measure", "value", "trips"
    )
    medians = exact_percentiles(
        level_counts,
        ["basis", *ROUTE_KEYS, "measure"],
        "value",
        {"median": 50},
        weight="trips",
    )
    median_columns = (
        F.max(F.when(F.col("measure") == m, F.col("median"))).alias(m) for m in measures
    )
    donors = F.struct("basis", F.max("n").alias("donor_trips"), *median_columns)
    return medians.groupBy("basis", *ROUTE_KEYS).agg(donors.alias("donors"))


def impute_measures(records: DataFrame, medians: DataFrame) -> DataFrame:
    """Add imputed measures: the recorded value if positive, else the most specific donor median."""
    joined, donor_candidates = records, []
    for level, join_keys in IMPUTATION_LEVELS.items():
        level_medians = medians.filter(F.col("basis") == level).select(
            *join_keys, F.col("donors").alias(level)
        )
        joined = (
            joined.join(level_medians, list(join_keys), "left") if join_keys else joined
        )
        donor_candidates.append(F.col(level) if join_keys else level_medians.scalar())
    schema = records.withColumns(_measures()).schema
    imputed_columns = (
        F.when(value > 0, value)
        .otherwise(F.col("donors")[name].cast(schema[name].dataType))
        .alias(name)
        for name, value in _measures().items()
    )
    return joined.withColumn("donors", F.coalesce(*donor_candidates)).select(
        *records.columns,
        *imputed_columns,
        F.coalesce("donors.basis", F.lit("city")).alias("basis"),
        F.zeroifnull("donors.donor_trips").alias("donor_trips"),
    )


def recover_rejects(lake: Lake, records: DataFrame) -> DataFrame:
    """Impute and store the distinct invalid records that have a pickup time and a positive total."""
    rules = cleaning_rules(YELLOW_TIMES)
    is_valid_trip = is_valid(YELLOW_TIMES)
    paid_records = records.filter(rules["no_pickup"] & rules["total_amount"])
    with temporary_table(paid_records.distinct()) as trips:
        medians = materialize(compute_donor_medians(trips.filter(is_valid_trip)))
        recovered = impute_measures(trips.filter(violates_rule(is_valid_trip)), medians)
        table = lake.table("processed/yellow_recovered_trips", record(recovered.schema))
        table.replace(recovered)
    return table.read()


def yellow_reject_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover paid trips by imputing passenger count, distance or duration from similar trips."""
    return recover_rejects(Lake.scratch(spark), load(spark, data_dir, "yellow_trips"))


def _measures() -> dict[str, Column]:
    return {
        "filled_passengers": F.col("passenger_count"),
        "filled_distance": F.col("trip_distance"),
        "filled_seconds": duration_seconds(YELLOW_TIMES),
    }


RECOVERED_TRIPS_SQL = f"""
WITH trips AS ({DISTINCT_YELLOW_SQL}), donors AS (
    SELECT pickup_location_id AS origin, dropoff_location_id AS goal,
           grouping(pickup_location_id) + grouping(dropoff_location_id) AS width, count(*) AS n,
           list_sort(list(passenger_count))[(n + 1) // 2] AS passengers,
           list_sort(list(trip_distance))[(n + 1) // 2] AS distance,
           list_sort(list(seconds))[(n + 1) // 2] AS duration
    FROM trips WHERE valid GROUP BY ROLLUP (pickup_location_id, dropoff_location_id)
)
SELECT {", ".join(METER_RECORD.names)},
       if(passenger_count > 0, passenger_count, passengers) AS filled_passengers,
       if(trip_distance > 0, trip_distance, distance) AS filled_distance,
       if(seconds > 0, seconds, duration) AS filled_seconds,
       ['route', 'zone', 'city'][width + 1] AS basis, n AS donor_trips
FROM trips JOIN donors
  ON width = 2 OR origin = pickup_location_id AND (width = 1 OR goal = dropoff_location_id)
WHERE NOT valid AND tpep_pickup_datetime IS NOT NULL AND total_amount > 0
QUALIFY width = min(width) OVER (PARTITION BY pickup_location_id, dropoff_location_id)
"""
