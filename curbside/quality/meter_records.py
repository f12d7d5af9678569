"""Data quality checks for meter records: rejected rows, reject reasons and revenue impact."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.errors import ReconciliationError
from curbside.functions.clock import format_month
from curbside.functions.money import to_dollars, overflow_safe_sum
from curbside.operators.trips import (
    DISTINCT_YELLOW_SQL,
    MEASURED_TRIPS_SQL,
    ROUTE_KEYS,
    YELLOW_TIMES,
    cleaning_rules,
    violates_rule,
    is_valid,
    with_measures,
)
from curbside.schemas import METER_RECORD, TEXT, record
from curbside.sources.lake import Lake
from curbside.sources.snapshots import load
from curbside.workspace import temporary_table

COPIES_PER_CHUNK = 100_000


def validate_records(records: DataFrame) -> DataFrame:
    """Return distinct records with their ``count`` and first ``broken_rule`` (null if valid)."""
    violations = [
        F.when(violates_rule(rule), reason)
        for reason, rule in cleaning_rules(YELLOW_TIMES).items()
    ]
    return (
        records.groupBy(*records.columns)
        .count()
        .withColumn("broken_rule", F.coalesce(*violations))
    )


def get_rejected_records(
    validated: DataFrame, copies_per_chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Return every record dropped by cleaning, with its reject ``reason``.

    Among identical records, all but one are labeled ``duplicate``; the remaining one is rejected
    only if it violates a rule. Duplicates are shuffled as a count and exploded back into rows in
    chunks, so even a record with billions of duplicates is spread over many tasks.
    """
    duplicate_count = F.col("count") - 1
    chunk = F.col("chunk")
    chunks = validated.filter(
        F.col("broken_rule").isNotNull() | (duplicate_count > 0)
    ).withColumn(
        "chunk",
        F.explode(F.sequence(F.lit(0), F.ceil(duplicate_count / copies_per_chunk))),
    )
    # Chunk 0 is the original record; later chunks hold its duplicates.
    reason = F.when(chunk == 0, F.col("broken_rule")).otherwise("duplicate")
    remaining = duplicate_count - (chunk - 1) * copies_per_chunk
    chunk_size = F.when(chunk == 0, 1).otherwise(
        F.least(remaining, F.lit(copies_per_chunk))
    )
    # A full chunk is one small row until exploded, so size-based rebalancing cannot spread the work.
    num_partitions = int(
        validated.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rejected = chunks.filter(reason.isNotNull())
    is_full = chunk_size == copies_per_chunk
    return (
        rejected.filter(~is_full)
        .hint("rebalance")
        .union(rejected.filter(is_full).repartition(num_partitions, *chunks.columns))
        .withColumn("reason", F.explode(F.array_repeat(reason, chunk_size.cast("int"))))
        .drop("count", "broken_rule", "chunk")
    )


def quarantine_rejects(lake: Lake, records: DataFrame) -> DataFrame:
    """Quarantine rejected records; raise if the kept and rejected counts do not sum to the input."""
    table = lake.table("quarantine/yellow_taxi", record(records.schema, reason=TEXT))
    is_kept = F.col("broken_rule").isNull()
    # Valid records without duplicates are only counted, so the input is deduplicated just once.
    reject_candidate = F.when(~is_kept | (F.col("count") > 1), F.struct("*")).alias(
        "suspect"
    )
    validated = validate_records(records).select(
        reject_candidate, is_kept.alias("kept")
    )
    with temporary_table(
        validated.groupBy("suspect").agg(F.count_if("kept").alias("kept"))
    ) as counts:
        table.replace(get_rejected_records(counts.select("suspect.*")))
        kept_count = counts.agg(F.sum("kept")).first()[0] or 0
    raw_count = records.count()
    rejected_count = table.read().count()
    if kept_count + rejected_count != raw_count:
        raise ReconciliationError(
            f"{kept_count} kept and {rejected_count} rejected of {raw_count} records"
        )
    return table.read()


def compute_vendor_quality(records: DataFrame) -> DataFrame:
    """Summarize duplicates, rule violations and dropped revenue per vendor and month.

    Violations are counted after deduplication, and a record counts toward every rule it violates.
    """
    rules = cleaning_rules(YELLOW_TIMES)
    is_invalid = violates_rule(is_valid(YELLOW_TIMES))
    dropped_cents = F.when(
        is_invalid & rules["total_amount"], F.col("total_cents")
    ).otherwise(0)
    return (
        with_measures(records.groupBy(*records.columns).count(), YELLOW_TIMES)
        .groupBy("vendor_id", F.col("month_start").alias("month"))
        .agg(
            F.sum("count").alias("raw_rows"),
            F.count("*").alias("distinct_rows"),
            _count_failures(rules["passenger_count"]).alias("bad_passengers"),
            _count_failures(rules["trip_distance"]).alias("bad_distance"),
            _count_failures(rules["total_amount"]).alias("bad_total"),
            _count_failures(rules["duration"]).alias("bad_duration"),
            F.count_if(~is_invalid).alias("valid_trips"),
            to_dollars(overflow_safe_sum(dropped_cents)).alias("dropped_revenue"),
        )
        .withColumn("month", F.coalesce(format_month("month"), F.lit("unknown")))
    )


def compute_net_revenue(records: DataFrame) -> DataFrame:
    """Compute daily revenue gross and net of refunds, which cleaning drops as negative totals.

    A reversal cancels one valid trip with the same vendor, timestamps and zones and the opposite
    total. Counting trips and reversals per key matches them one to one without a self-join.
    """
    candidates = records.filter(
        is_valid(YELLOW_TIMES) | (F.col("total_amount") < 0)
    ).distinct()
    amount = F.abs("total_cents").alias("amount")
    matched = (
        with_measures(candidates, YELLOW_TIMES)
        .groupBy("vendor_id", *YELLOW_TIMES, *ROUTE_KEYS, amount)
        .agg(
            F.count_if(F.col("total_amount") > 0).alias("trips"),
            F.count_if(F.col("total_amount") < 0).alias("reversals"),
        )
        .filter(F.col("trips") > 0)
        .withColumn("reversed", F.least("trips", "reversals"))
    )
    gross_cents = overflow_safe_sum(F.col("trips") * F.col("amount"))
    refunded_cents = overflow_safe_sum(F.col("reversed") * F.col("amount"))
    return matched.groupBy(
        F.col(YELLOW_TIMES.pickup).cast("date").alias("pickup_date")
    ).agg(
        F.sum("trips").alias("total_trips"),
        F.sum("reversed").alias("reversed_trips"),
        to_dollars(gross_cents).alias("gross_revenue"),
        to_dollars(refunded_cents).alias("reversed_revenue"),
        to_dollars(gross_cents - refunded_cents).alias("net_revenue"),
    )


def yellow_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine a snapshot's rejected meter records and return the quarantined rows."""
    return quarantine_rejects(
        Lake.scratch(spark), load(spark, data_dir, "yellow_trips")
    )


def yellow_vendor_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate meter records and cleaning rule violations per vendor and month."""
    return compute_vendor_quality(load(spark, data_dir, "yellow_trips"))


def yellow_reversal_netting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much the daily table overstates revenue by including refunded trips."""
    return compute_net_revenue(load(spark, data_dir, "yellow_trips"))


def _count_failures(rule: Column) -> Column:
    return F.count_if(violates_rule(rule))


_COLUMNS = ", ".join(METER_RECORD.names)

REJECTED_RECORDS_SQL = f"""
SELECT {_COLUMNS},
       CASE WHEN row_number() OVER (PARTITION BY {_COLUMNS}) > 1 THEN 'duplicate'
            WHEN coalesce(passenger_count, 0) <= 0 THEN 'passenger_count'
            WHEN coalesce(trip_distance, 0) <= 0 THEN 'trip_distance'
            WHEN coalesce(total_amount, 0) <= 0 THEN 'total_amount'
            WHEN tpep_pickup_datetime IS NULL THEN 'no_pickup'
            WHEN coalesce(seconds, 0) <= 0 THEN 'duration' END AS reason
FROM ({MEASURED_TRIPS_SQL.format(source="yellow_trips", **YELLOW_TIMES._asdict())})
QUALIFY reason IS NOT NULL
"""

VENDOR_QUALITY_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY {_COLUMNS}) = 1 AS is_first
    FROM ({MEASURED_TRIPS_SQL.format(source="yellow_trips", **YELLOW_TIMES._asdict())})
)
SELECT vendor_id, coalesce(month, 'unknown') AS month, count(*) AS raw_rows,
       count(*) FILTER (is_first) AS distinct_rows,
       count(*) FILTER (is_first AND coalesce(passenger_count, 0) <= 0) AS bad_passengers,
       count(*) FILTER (is_first AND coalesce(trip_distance, 0) <= 0) AS bad_distance,
       count(*) FILTER (is_first AND coalesce(total_amount, 0) <= 0) AS bad_total,
       count(*) FILTER (is_first AND coalesce(seconds, 0) <= 0) AS bad_duration,
       count(*) FILTER (is_first AND valid) AS valid_trips,
       coalesce(sum(cents) FILTER (is_first AND NOT valid AND cents > 0), 0) / 100
           AS dropped_revenue
FROM numbered GROUP BY 1, 2
"""

NET_REVENUE_SQL = f"""
WITH numbered AS (
    SELECT *, (vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pickup_location_id,
               dropoff_location_id, abs(cents))::TEXT AS ride,
           row_number() OVER (PARTITION BY ride, valid) AS nth
    FROM ({DISTINCT_YELLOW_SQL}) WHERE valid OR cents < 0
)
SELECT trip.pickup_date, count(*) AS total_trips, count(refund.nth) AS reversed_trips,
       sum(trip.cents) / 100 AS gross_revenue,
       coalesce(sum(-refund.cents), 0) / 100 AS reversed_revenue,
       sum(trip.cents + coalesce(refund.cents, 0)) / 100 AS net_revenue
FROM numbered trip
LEFT JOIN (SELECT * FROM numbered WHERE NOT valid) refund USING (ride, nth)
WHERE trip.valid GROUP BY 1
"""
