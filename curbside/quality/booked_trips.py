"""Data quality checks for booked trips: duplicate inserts, rule violations and fare outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.money import to_cents, to_dollars
from curbside.operators.quantiles import exact_percentiles
from curbside.operators.salting import explode_salts, hash_salt, salt_bitmask_agg
from curbside.operators.trips import (
    ALL_BOOKED_SQL,
    BOOKED_TIMES,
    VALID_BOOKED_SQL,
    duration_seconds,
    clean_booked_trips,
)
from curbside.schemas import BOOKED_TRIP, TRIP_VALUES
from curbside.sources.snapshots import load
from curbside.workspace import materialize

# Booking system rules: a flat surcharge, one to four passengers, card (1) or cash (2).
SURCHARGE_CENTS = 50
PASSENGER_RANGE = (1, 4)
PAYMENT_TYPES = (1, 2)


def double_inserts(trips: DataFrame) -> DataFrame:
    """Return trips that duplicate an earlier row on all ten value columns, with the original's id.

    Groups are aggregated first, and only those with duplicates are joined back on a salted key.
    This keeps even a heavily skewed group from being shuffled into a single task.
    """
    salted = trips.withColumn("salt", hash_salt("trip_id"))
    duplicate_groups = materialize(
        salted.groupBy(*TRIP_VALUES.names)
        .agg(
            F.min(F.struct("created_at", "trip_id"))["trip_id"].alias(
                "original_trip_id"
            ),
            F.count("*").alias("group_size"),
            salt_bitmask_agg("salt").alias("salt"),
        )
        .filter(F.col("group_size") > 1)
        .withColumn("salt", explode_salts("salt"))
    )
    join_condition = [
        salted[name].eqNullSafe(duplicate_groups[name])
        for name in (*TRIP_VALUES.names, "salt")
    ]
    return (
        salted.join(duplicate_groups, join_condition)
        .filter(F.col("trip_id") != F.col("original_trip_id"))
        .select(
            "trip_id",
            "original_trip_id",
            "group_size",
            salted["pickup_datetime"].cast("date").alias("pickup_date"),
        )
    )


def rule_violations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per trip and violated ``rule``; nulls violate only ``missing_value``."""
    has_unknown_zone = F.lit(False)
    for prefix in ("pickup", "dropoff"):
        location_id = F.col(f"{prefix}_location_id")
        lookup_key = f"listed_{prefix}"
        zone_lookup = zones.select(F.col("location_id").alias(lookup_key))
        trips = trips.join(zone_lookup, location_id == F.col(lookup_key), "left")
        has_unknown_zone |= location_id.isNotNull() & F.col(lookup_key).isNull()
    expected_total_cents = (
        to_cents("fare_amount") + to_cents("tip_amount") + SURCHARGE_CENTS
    )
    violation_conditions = {
        "missing_value": F.expr(
            " OR ".join(f"{name} IS NULL" for name in BOOKED_TRIP.names)
        ),
        "total_mismatch": to_cents("total_amount") != expected_total_cents,
        "not_positive": (F.col("trip_distance") <= 0) | (F.col("total_amount") <= 0),
        "passenger_range": ~F.col("passenger_count").between(*PASSENGER_RANGE),
        "payment_code": ~F.col("payment_type").isin(*PAYMENT_TYPES),
        "time_order": duration_seconds(BOOKED_TIMES) <= 0,
        "unknown_zone": has_unknown_zone,
    }
    violations = F.array(
        *(F.when(condition, rule) for rule, condition in violation_conditions.items())
    )
    return trips.select("trip_id", F.explode(violations).alias("rule")).filter(
        F.col("rule").isNotNull()
    )


def fare_outliers(
    trips: DataFrame, iqr_multiplier: int = 3, min_band_trips: int = 10
) -> DataFrame:
    """Return valid trips whose fare is more than ``iqr_multiplier`` IQRs below Q1 or above Q3.

    Quartiles are computed per whole-mile band; bands smaller than ``min_band_trips`` are skipped.
    """
    banded_trips = trips.filter(F.col("fare_amount").isNotNull()).withColumns(
        {"band": F.floor("trip_distance"), "fare_cents": to_cents("fare_amount")}
    )
    quartiles = exact_percentiles(
        banded_trips, ["band"], "fare_cents", {"q1": 25, "q3": 75}
    )
    eligible_bands = materialize(quartiles.filter(F.col("n") >= min_band_trips))
    margin = (F.col("q3") - F.col("q1")) * iqr_multiplier
    return (
        banded_trips.join(eligible_bands, "band")
        .filter(
            ~F.col("fare_cents").between(F.col("q1") - margin, F.col("q3") + margin)
        )
        .select(
            "trip_id",
            "trip_distance",
            "fare_amount",
            to_dollars("q1").alias("q1"),
            to_dollars("q3").alias("q3"),
        )
    )


def booked_double_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate inserts of booked trips, which the daily metrics double-count."""
    return double_inserts(load(spark, data_dir, "booked_trips"))


def booked_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate source trips against the booking system's rules and the zone lookup."""
    return rule_violations(
        load(spark, data_dir, "booked_trips"), load(spark, data_dir, "zones")
    )


def booked_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that pass cleaning but whose fare is an outlier for their distance."""
    return fare_outliers(clean_booked_trips(load(spark, data_dir, "booked_trips")))


DUPLICATE_INSERTS_SQL = f"""
SELECT trip_id, first_value(trip_id) OVER (copies ORDER BY created_at, trip_id) AS original_trip_id,
       count(*) OVER copies AS group_size, pickup_datetime::DATE AS pickup_date
FROM booked_trips
WINDOW copies AS (PARTITION BY {", ".join(TRIP_VALUES.names)})
QUALIFY trip_id != original_trip_id
"""

RULE_VIOLATIONS_SQL = f"""
WITH trips AS ({ALL_BOOKED_SQL})
SELECT trip_id, 'missing_value' AS rule FROM trips
WHERE {" OR ".join(f"{name} IS NULL" for name in BOOKED_TRIP.names)}
UNION ALL SELECT trip_id, 'total_mismatch' FROM trips
WHERE total_amount::DECIMAL(18, 2) != fare_amount::DECIMAL(18, 2) + tip_amount::DECIMAL(18, 2) + 0.5
UNION ALL SELECT trip_id, 'not_positive' FROM trips WHERE trip_distance <= 0 OR total_amount <= 0
UNION ALL SELECT trip_id, 'passenger_range' FROM trips WHERE passenger_count NOT BETWEEN 1 AND 4
UNION ALL SELECT trip_id, 'payment_code' FROM trips WHERE payment_type NOT IN (1, 2)
UNION ALL SELECT trip_id, 'time_order' FROM trips WHERE seconds <= 0
UNION ALL SELECT trip_id, 'unknown_zone' FROM trips
WHERE (pickup_location_id IS NOT NULL AND pickup_location_id NOT IN (SELECT location_id FROM zones))
   OR (dropoff_location_id IS NOT NULL
       AND dropoff_location_id NOT IN (SELECT location_id FROM zones))
"""

FARE_OUTLIERS_SQL = f"""
WITH priced AS (
    SELECT *, floor(trip_distance) AS band, round(fare_amount * 100) AS fare
    FROM ({VALID_BOOKED_SQL}) WHERE fare_amount IS NOT NULL
), bands AS (
    SELECT band, list(fare ORDER BY fare)[(count(*) + 3) // 4] AS low,
           list(fare ORDER BY fare)[(3 * count(*) + 3) // 4] AS high
    FROM priced GROUP BY band HAVING count(*) >= 10
)
SELECT trip_id, trip_distance, fare_amount, low / 100 AS q1, high / 100 AS q3
FROM priced JOIN bands USING (band)
WHERE fare > high + 3 * (high - low) OR fare < low - 3 * (high - low)
"""
