"""Apply the change data capture (CDC) log to the lake's replica of the operational table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.money import to_dollars, overflow_safe_sum
from curbside.operators.changes import VALID_CHANGED_TRIPS_SQL, get_latest_changes
from curbside.operators.trips import VALID_BOOKED_SQL, clean_booked_trips
from curbside.schemas import BOOKED_TRIP, BOOLEAN, DATE, LONG, record
from curbside.sources import files
from curbside.sources.lake import Lake
from curbside.sources.snapshots import load
from curbside.workspace import temporary_table

_REPLICA_TRIP = record(
    BOOKED_TRIP, change_id=LONG, is_deleted=BOOLEAN, pickup_date=DATE
)
_INDEX_ENTRY = record(id_range=LONG, pickup_date=DATE)

IDS_PER_RANGE = 4_096


class TripReplica:
    """Replica of the operational table, partitioned by pickup date and synced from the change log.

    Each row stores the id of the change that wrote it. A trip that is deleted or moves to another
    date leaves a tombstone with its trip id and change id in the old partition. Applying logs is
    therefore idempotent and order-independent: an older change never overwrites a newer one.

    An index maps each trip id range to every partition it has been stored in, so lookups of
    changed trips can prune the rest. It is written before the table and may list extra partitions.
    """

    def __init__(self, lake: Lake):
        self.table = lake.table("current/booked_trips", _REPLICA_TRIP, "pickup_date")
        self._index = lake.table("current/booked_trip_days", _INDEX_ENTRY)

    def is_started(self) -> bool:
        """Return whether an initial snapshot has been fully written."""
        committed_folders = files.list_committed_folders(
            self.table.spark, self.table.path
        )
        return bool(committed_folders) and self._index.exists()

    def replace(self, trips_df: DataFrame) -> None:
        """Rebuild the replica and its index from a snapshot of the operational table."""
        metadata_cols = {
            "change_id": F.lit(None),
            "is_deleted": F.lit(False),
            "pickup_date": _pickup_date(),
        }
        with temporary_table(trips_df.withColumns(metadata_cols)) as snapshot_df:
            self._index.replace(_index_entries(snapshot_df))
            self.table.replace(snapshot_df)

    def read(self) -> DataFrame:
        """Return the current trips with their twelve source columns, excluding tombstones."""
        return self.table.read().filter(~F.col("is_deleted")).select(*BOOKED_TRIP.names)

    def apply(self, change_log_df: DataFrame) -> int:
        """Apply inserts, updates and deletes, and return the number of trips changed.

        Only the affected date partitions are rewritten.
        """
        self.table.recover()
        with (
            temporary_table(get_latest_changes(change_log_df)) as latest_changes_df,
            temporary_table(self._unapplied(latest_changes_df)) as unapplied_df,
        ):
            upserts_df = _build_upsert_rows(unapplied_df)
            self._index.append(
                _index_entries(upserts_df).subtract(self._index.read_or_empty())
            )
            self.table.upsert(upserts_df, ["trip_id"])
            return unapplied_df.count()

    def _unapplied(self, latest_changes_df: DataFrame) -> DataFrame:
        """Return the changes newer than the replica, with each trip's current partition date."""
        is_active = ~F.col("is_deleted")
        id_ranges_df = latest_changes_df.select(_id_range()).distinct()
        replica_state_df = (
            self.table.read_partitions_of(
                self._index.read_or_empty().join(id_ranges_df, "id_range")
            )
            .join(latest_changes_df.select("trip_id"), "trip_id", "left_semi")
            .groupBy("trip_id")
            .agg(
                F.max("change_id").alias("applied_id"),
                F.bool_or(is_active).alias("was_stored"),
                F.max(F.when(is_active, F.col("pickup_date"))).alias("old_date"),
            )
        )
        is_newer = F.coalesce(F.col("change_id") > F.col("applied_id"), F.lit(True))
        return latest_changes_df.join(replica_state_df, "trip_id", "left").filter(
            is_newer
        )


def find_restated_days(trips_df: DataFrame, change_log_df: DataFrame) -> DataFrame:
    """Return the dates whose valid trip count or revenue would change if the log were applied."""
    latest_changes_df = get_latest_changes(change_log_df)
    superseded_df = change_log_df.select(
        "trip_id", F.lit(True).alias("superseded")
    ).distinct()
    old_df = clean_booked_trips(trips_df).join(superseded_df, "trip_id", "left")
    new_df = clean_booked_trips(latest_changes_df.filter(~F.col("is_deleted")))
    versions_df = _tag_versions(
        old_df, F.lit(True), F.col("superseded").isNull()
    ).unionByName(_tag_versions(new_df, F.lit(False), F.lit(True)))
    daily_totals_df = versions_df.groupBy("pickup_date").agg(
        F.count_if("in_old").alias("old_trips"),
        F.count_if("in_new").alias("new_trips"),
        overflow_safe_sum(
            F.when(F.col("in_old"), F.col("total_cents")).otherwise(0)
        ).alias("old_cents"),
        overflow_safe_sum(
            F.when(F.col("in_new"), F.col("total_cents")).otherwise(0)
        ).alias("new_cents"),
    )
    return daily_totals_df.filter(
        "old_trips != new_trips OR old_cents != new_cents"
    ).select(
        "pickup_date",
        "old_trips",
        "new_trips",
        to_dollars("old_cents").alias("old_revenue"),
        to_dollars("new_cents").alias("new_revenue"),
    )


def booked_changes_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a snapshot's booked trips into a replica, apply the change log, and read them back."""
    replica = TripReplica(Lake.scratch(spark))
    replica.replace(load(spark, data_dir, "booked_trips"))
    replica.apply(load(spark, data_dir, "booked_changes"))
    return replica.read()


def booked_daily_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how pending corrections will change the published daily booked trip metrics."""
    return find_restated_days(
        load(spark, data_dir, "booked_trips"), load(spark, data_dir, "booked_changes")
    )


def _pickup_date() -> Column:
    return F.col("pickup_datetime").cast("date")


def _id_range() -> Column:
    return F.expr(f"trip_id div {IDS_PER_RANGE}").alias("id_range")


def _index_entries(df: DataFrame) -> DataFrame:
    return df.select(_id_range(), "pickup_date").distinct()


def _build_upsert_rows(changes_df: DataFrame) -> DataFrame:
    """Build the new trip rows, plus tombstones in the old partitions of deleted or moved trips."""
    new_rows_df = changes_df.filter(~F.col("is_deleted")).withColumn(
        "pickup_date", _pickup_date()
    )
    date_changed = F.col("was_stored") & ~F.col("old_date").eqNullSafe(_pickup_date())
    tombstones_df = changes_df.filter(F.col("is_deleted") | date_changed).select(
        "trip_id",
        "change_id",
        F.lit(True).alias("is_deleted"),
        F.col("old_date").alias("pickup_date"),
    )
    return new_rows_df.unionByName(tombstones_df, allowMissingColumns=True)


def _tag_versions(trips_df: DataFrame, in_old: Column, in_new: Column) -> DataFrame:
    version_flags = (in_old.alias("in_old"), in_new.alias("in_new"))
    return trips_df.select("pickup_date", "total_cents", *version_flags)


RESTATED_DAYS_SQL = f"""
WITH old AS (
    SELECT pickup_date, count(*) AS trips, sum(cents) AS cents FROM ({VALID_BOOKED_SQL}) GROUP BY 1
), new AS (
    SELECT pickup_date, count(*) AS trips, sum(cents) AS cents
    FROM ({VALID_CHANGED_TRIPS_SQL}) GROUP BY 1
)
SELECT pickup_date, coalesce(old.trips, 0) AS old_trips, coalesce(new.trips, 0) AS new_trips,
       coalesce(old.cents, 0) / 100 AS old_revenue, coalesce(new.cents, 0) / 100 AS new_revenue
FROM old FULL JOIN new USING (pickup_date)
WHERE old.trips IS DISTINCT FROM new.trips OR old.cents IS DISTINCT FROM new.cents
"""
