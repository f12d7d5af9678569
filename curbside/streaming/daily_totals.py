"""Daily booked trip totals, updated incrementally from the change log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from curbside.functions.money import exact_sum_of
from curbside.operators.changes import VALID_CHANGED_TRIPS_SQL, get_latest_changes
from curbside.operators.trips import BOOKED_TIMES, is_valid
from curbside.schemas import DATE, DOUBLE, LONG, record
from curbside.sources.lake import Lake
from curbside.sources.snapshots import load
from curbside.streaming.runner import (
    merge_batch_idempotently,
    checkpointed_writer,
    run_available_now,
    replay_snapshot_table,
)
from curbside.workspace import temporary_table

DAILY_TOTAL = record(pickup_date=DATE, total_trips=LONG, total_revenue=DOUBLE)
IDS_PER_RANGE = 1_000_000

_TRIP_CONTRIBUTION = record(pickup_date=DATE, total_amount=DOUBLE)
_LEDGER_ENTRY = record(
    trip_id=LONG,
    change_id=LONG,
    taken_back=_TRIP_CONTRIBUTION,
    added=_TRIP_CONTRIBUTION,
    batch_id=LONG,
    id_range=LONG,
)
_INITIAL_BATCH_ID = -1


class LiveDailyTotals:
    """Trip count and revenue per pickup date, from a snapshot plus subsequent streamed changes.

    A narrow ledger table, partitioned by trip ID range, holds each trip's latest entry: the
    contribution retracted from the totals and the one added. A batch reads and rewrites only the
    affected partitions, then applies the entries with its batch ID to the totals. A replayed batch
    finds the same entries, so the update is idempotent.
    """

    def __init__(self, lake: Lake, ids_per_range: int = IDS_PER_RANGE):
        self.lake = lake
        self.table = lake.summary(
            "booked_daily_totals", record(DAILY_TOTAL, batch_id=LONG)
        )
        self._ledger = lake.table("state/booked_trip_shares", _LEDGER_ENTRY, "id_range")
        self._id_range = F.expr(f"trip_id div {ids_per_range}")

    def read(self) -> DataFrame:
        """Return one row per pickup date that currently has a valid trip."""
        return self.table.read().select(*DAILY_TOTAL.names)

    def follow(self, snapshot: DataFrame, change_log: DataFrame) -> DataStreamWriter:
        """Build the stream writer, initializing totals from ``snapshot`` on the first run only."""
        self.table.recover()
        if not self.table.exists():
            initial_columns = {
                "change_id": F.lit(None),
                "taken_back": F.lit(None),
                "added": _trip_contribution(),
            }
            self._ledger.replace(
                self._stamped(snapshot.withColumns(initial_columns), _INITIAL_BATCH_ID)
            )
            self._move_totals(self._ledger.read(), _INITIAL_BATCH_ID)
        return checkpointed_writer(self.lake, self.table.name, change_log).foreachBatch(
            self._apply
        )

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        contribution = F.when(~F.col("is_deleted"), _trip_contribution()).alias("added")
        latest = get_latest_changes(batch.select("trip_id", "change_id", contribution))
        is_newer = F.coalesce(F.col("change_id") > F.col("posted_id"), F.lit(True))
        self._ledger.recover()
        with temporary_table(self._stamped(latest, batch_id)) as changes:
            existing_entries = self._ledger.read_partitions_of(changes).select(
                "trip_id",
                F.col("change_id").alias("posted_id"),
                F.col("added").alias("taken_back"),
            )
            new_entries = changes.join(existing_entries, "trip_id", "left").filter(
                is_newer
            )
            self._ledger.upsert(new_entries, ["trip_id"])
            self._move_totals(self._ledger.read_partitions_of(changes), batch_id)

    def _stamped(self, trips: DataFrame, batch_id: int) -> DataFrame:
        return trips.withColumns(
            {"batch_id": F.lit(batch_id), "id_range": self._id_range}
        )

    def _move_totals(self, entries: DataFrame, batch_id: int) -> None:
        delta_pair = F.array(_signed_delta("taken_back", -1), _signed_delta("added", 1))
        deltas = entries.filter(F.col("batch_id") == batch_id).select(
            F.inline(delta_pair)
        )
        merge_batch_idempotently(self.table, deltas, batch_id, _sum_deltas_by_date)


def stream_booked_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a snapshot's change log and return the resulting daily booked totals."""
    daily_totals = LiveDailyTotals(Lake.scratch(spark))
    change_log = replay_snapshot_table(spark, data_dir, "booked_changes")
    run_available_now(
        daily_totals.follow(load(spark, data_dir, "booked_trips"), change_log)
    )
    return daily_totals.read()


def _trip_contribution() -> Column:
    """Return a struct of the trip's pickup date and amount, or null if the trip is invalid."""
    pickup_date = F.col("pickup_datetime").cast("date").alias("pickup_date")
    return F.when(is_valid(BOOKED_TIMES), F.struct(pickup_date, "total_amount"))


def _signed_delta(contribution_col: str, sign: int) -> Column:
    return F.struct(
        F.col(contribution_col)["pickup_date"].alias("pickup_date"),
        F.lit(sign).alias("total_trips"),
        (F.col(contribution_col)["total_amount"] * sign).alias("total_revenue"),
    )


def _sum_deltas_by_date(deltas: DataFrame) -> DataFrame:
    return (
        deltas.filter(F.col("pickup_date").isNotNull())
        .groupBy("pickup_date")
        .agg(
            F.sum("total_trips").alias("total_trips"),
            exact_sum_of("total_revenue").alias("total_revenue"),
        )
        .filter(F.col("total_trips") > 0)
    )


CORRECTED_DAILY_TOTALS_SQL = f"""
SELECT pickup_date, count(*) AS total_trips, sum(cents) / 100 AS total_revenue
FROM ({VALID_CHANGED_TRIPS_SQL}) GROUP BY pickup_date
"""
