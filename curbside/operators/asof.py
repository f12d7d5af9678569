"""A skew-tolerant as-of join that avoids per-period cross joins and single-task sorts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.clock import time_bucket, to_epoch_seconds
from curbside.workspace import materialize

EVENTS_PER_SALT = 20_000
READINGS_PER_SLOT = 20_000

# Sentinel slot for events with a null timestamp; it never contains readings.
_NULL_SLOT = -(2**62)
_SLOTS_PER_BLOCK = 10_000
# Readings are deduplicated to one per microsecond, so a slice holds at most 20,000.
_SLICES_PER_SECOND = 50
_SLICE_KEYS = ["slot", "slice"]


def asof_join(
    events: DataFrame,
    readings: DataFrame,
    event_time: str,
    reading_time: str,
    tie_break: str,
    max_age: timedelta,
    slot_seconds: int = 120,
    events_per_piece: int = EVENTS_PER_SALT,
    readings_per_slot: int = READINGS_PER_SLOT,
) -> DataFrame:
    """Left join each event to the latest reading at or before its timestamp.

    Readings older than ``max_age`` are ignored. Timestamp ties are resolved by the highest
    ``tie_break``.

    Rows are partitioned into short time buckets (slots). Each slot is sorted independently and
    holds its events, its readings and the last preceding reading. In skewed slots, events are
    salted and readings are replicated for each salt value (``piece``). Events are thus shuffled
    once, and any number may share a timestamp. A slot with more than ``readings_per_slot``
    readings is first split into sub-second slices; any other slot is a single slice.
    """
    value_columns = [
        name for name in readings.columns if name not in (reading_time, tie_break)
    ]
    deduplicated = materialize(
        readings.filter(F.col(reading_time).isNotNull())
        .groupBy(F.col(reading_time).alias("at"))
        .agg(F.max(F.struct(reading_time, tie_break, *value_columns)).alias("reading"))
        .withColumn("slot", _slot_id(slot_seconds))
    )
    slot_flags = deduplicated.groupBy("slot").agg(
        (F.count("*") > readings_per_slot).alias("is_dense")
    )
    dense_slots = materialize(slot_flags.filter("is_dense"))
    slotted_events = events.withColumn("at", F.col(event_time)).withColumn(
        "slot", _slot_id(slot_seconds)
    )
    sliced_events = _assign_slices(slotted_events, dense_slots, slot_seconds)
    max_fill_slots = int(max_age.total_seconds()) // slot_seconds + 1
    sliced_readings = materialize(
        _assign_slices(
            _forward_fill_slots(deduplicated, max_fill_slots), dense_slots, slot_seconds
        )
    )
    skewed_slices = materialize(
        _find_skewed_slices(sliced_events, sliced_readings, events_per_piece)
    )
    n_salts = F.coalesce("pieces", F.lit(1))
    salted_events = sliced_events.join(skewed_slices, _SLICE_KEYS, "left").withColumn(
        "piece", F.pmod(F.xxhash64(*events.columns), n_salts)
    )
    replicated_readings = (
        _forward_fill_slices(sliced_readings, slot_seconds)
        .join(skewed_slices, _SLICE_KEYS, "left")
        .withColumn("piece", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    )
    is_event = F.col("reading").isNull()
    running_window = (
        Window.partitionBy(*_SLICE_KEYS, "piece")
        .orderBy("at", is_event)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_fresh = F.col("latest")[reading_time] >= F.col("at") - F.lit(max_age)
    reading_columns = (
        F.when(is_fresh, F.col("latest")[name]).alias(name) for name in readings.columns
    )
    return (
        salted_events.unionByName(replicated_readings, allowMissingColumns=True)
        .withColumn("latest", F.last("reading", ignorenulls=True).over(running_window))
        .filter(is_event)
        .select(*events.columns, *reading_columns)
    )


def _slot_id(seconds: int) -> Column:
    return F.coalesce(time_bucket("at", seconds), F.lit(_NULL_SLOT))


def _assign_slices(
    df: DataFrame, dense_slots: DataFrame, slot_seconds: int
) -> DataFrame:
    """Add each row's ``slice`` index within its slot; forward-filled readings go in slice 0."""
    fraction = F.date_part(F.lit("SECOND"), "at") % 1
    offset_seconds = to_epoch_seconds("at") - F.col("slot") * slot_seconds + fraction
    slice_index = F.greatest(
        F.floor(offset_seconds * _SLICES_PER_SECOND), F.lit(0)
    ).cast("int")
    flagged = df.join(dense_slots, "slot", "left")
    return flagged.withColumn(
        "slice", F.when(F.col("is_dense"), slice_index).otherwise(0)
    )


def _find_skewed_slices(
    events: DataFrame, readings: DataFrame, events_per_piece: int
) -> DataFrame:
    """Return the slices that need salting, with the number of salt values in ``pieces``.

    The target number of events per salt is at least the slice's reading count, so that the extra
    copies of readings never outnumber the events.
    """
    target_size = F.greatest(F.count_if(~F.col("is_event")), F.lit(events_per_piece))
    return (
        events.select(*_SLICE_KEYS, F.lit(True).alias("is_event"))
        .union(readings.select(*_SLICE_KEYS, F.lit(False)))
        .groupBy(*_SLICE_KEYS)
        .agg(F.ceil(F.count_if("is_event") / target_size).alias("pieces"))
        .filter(F.col("pieces") > 1)
    )


def _forward_fill_slots(readings: DataFrame, max_fill_slots: int) -> DataFrame:
    """Forward-fill each slot's last reading up to the next reading, for at most ``max_fill_slots``.

    The lookup for the next reading is limited to a block of slots, so the last reading in a block
    may be filled too far. This is harmless because newer readings sort after it.
    """
    slot = F.col("slot")
    block_window = Window.partitionBy(F.floor(slot / _SLOTS_PER_BLOCK)).orderBy("slot")
    fill_end = F.least(F.lead("slot").over(block_window), slot + max_fill_slots)
    filled = (
        readings.groupBy("slot")
        .agg(F.max("at").alias("at"), F.max("reading").alias("reading"))
        .withColumn("until", fill_end)
        .select("at", "reading", F.explode(F.sequence(slot + 1, "until")).alias("slot"))
    )
    return readings.unionByName(filled)


def _forward_fill_slices(readings: DataFrame, slot_seconds: int) -> DataFrame:
    """Forward-fill each slice's last reading within its slot, up to the next reading."""
    last_slice = slot_seconds * _SLICES_PER_SECOND - 1
    fill_end = F.lead("slice", default=last_slice).over(
        Window.partitionBy("slot").orderBy("slice")
    )
    filled = (
        readings.filter("is_dense")
        .groupBy(*_SLICE_KEYS)
        .agg(F.max("at").alias("at"), F.max("reading").alias("reading"))
        .withColumn("until", fill_end)
        .filter(F.col("slice") < last_slice)
        .withColumn("slice", F.explode(F.sequence(F.col("slice") + 1, "until")))
    )
    return readings.drop("is_dense").unionByName(filled.drop("until"))
