"""Compaction of small daily files into monthly partitions."""

import json
import math
import re
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.errors import ReconciliationError
from curbside.functions.checksums import checksum_agg
from curbside.functions.clock import day_folder_of
from curbside.functions.money import to_dollars, sum_as_cents
from curbside.schemas import BOOKED_TRIP, DAY_FOLDER
from curbside.sources import files
from curbside.sources.tables import StoredTable
from curbside.workspace import checkpoint_dataframe

TARGET_FILE_BYTES = 128 * 1024 * 1024

_MONTH_GLOB = "year=*/month=*"
_DATA_FILE_GLOB = "[^._]*"


@dataclass
class _MonthManifest:
    """A month's mapping of archived days to snapshots, and its retired daily files."""

    version: int = 0
    editions: dict[str, str] = field(default_factory=dict)
    retired: list[str] = field(default_factory=list)


class MonthArchive:
    """Snapshots of whole days, partitioned by month and merged with daily files on read.

    A day's data is its rows in the snapshot referenced by the month's manifest, plus any daily
    files the manifest has not retired. Late-arriving files therefore add to the day. Snapshots
    are stored under ``editions`` and manifests under ``records``.

    A snapshot is first written to a new path. A single new manifest then commits it and retires
    the files it replaces, so a failure at any point neither loses nor duplicates rows. Nothing is
    deleted here; a retention policy may expire retired files at any time.

    Months and days are identified by partition path, such as ``year=2025/month=01``.
    """

    def __init__(self, days: StoredTable, path: str):
        self.spark = days.spark
        self.days = days
        self.path = path

    def is_empty(self) -> bool:
        """Return whether nothing is archived, meaning the daily partitions hold all trips."""
        return not files.exists(self.spark, f"{self.path}/records")

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read each trip once, optionally pruning to ``dates`` without listing other months."""
        requested_days = None if dates is None else set(map(day_folder_of, dates))
        live_paths = []
        days_by_snapshot = defaultdict(list)
        for month in (
            self._months()
            if requested_days is None
            else _group_by_month(requested_days)
        ):
            manifest = self._record(month)
            live_paths += (
                self._live_files(month, manifest) if manifest.version else [month]
            )
            for day, snapshot_id in manifest.editions.items():
                days_by_snapshot[snapshot_id].append(day)
        snapshot_dfs = [
            self._edition(snapshot_id)
            .read_folders(_group_by_month(days))
            .filter(_day_partition_path().isin(days))
            for snapshot_id, days in days_by_snapshot.items()
        ]
        trips = reduce(
            DataFrame.unionByName, snapshot_dfs, self.days.read_folders(live_paths)
        )
        if requested_days is None:
            return trips
        # The plain filter on ``day`` can be pushed down to skip data in the monthly files.
        day_values = sorted({day[-2:] for day in requested_days})
        return trips.filter(
            F.col("day").isin(day_values)
            & _day_partition_path().isin(sorted(requested_days))
        )

    def dates(self) -> set[date]:
        """Return the dates that have data, using only manifests and file listings."""
        days = set()
        for month in self._months():
            manifest = self._record(month)
            days |= {
                *manifest.editions,
                *map(_parent, self._live_files(month, manifest)),
            }
        return {date(*map(int, re.findall("[0-9]+", day))) for day in days}

    def holds(self, dates: Collection[date]) -> set[date]:
        """Return the subset of ``dates`` that have archived rows."""
        manifests = map(self._record, _group_by_month(map(day_folder_of, dates)))
        archived_days = {day for manifest in manifests for day in manifest.editions}
        return {day for day in dates if day_folder_of(day) in archived_days}

    def supersede(
        self, dates: Collection[date], trips: DataFrame | None = None
    ) -> None:
        """Replace the data for ``dates`` with ``trips``, or clear it if no trips are given."""
        snapshot_id = uuid.uuid4().hex
        if trips is not None:
            self._edition(snapshot_id).append(trips)
        for month, days in _group_by_month(map(day_folder_of, dates)).items():
            manifest = self._record(month)
            manifest.retired += [
                f for f in self._live_files(month, manifest) if _parent(f) in days
            ]
            manifest.editions = {
                day: old_id
                for day, old_id in manifest.editions.items()
                if day not in days
            }
            if trips is not None:
                manifest.editions |= dict.fromkeys(days, snapshot_id)
            self._publish(month, manifest)

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
        """Compact months with live daily files or multiple snapshots; return stats per month."""
        manifests, files_before, files_after = {}, {}, {}
        for month in self._months():
            manifest = self._record(month)
            live_files = self._live_files(month, manifest)
            snapshot_ids = set(manifest.editions.values())
            if live_files or len(snapshot_ids) > 1:
                sizes = dict(live_files)
                for snapshot in map(self._edition, snapshot_ids):
                    sizes |= files.get_file_sizes(
                        self.spark, f"{snapshot.path}/{month}/{_DATA_FILE_GLOB}"
                    )
                target_count = math.ceil(sum(sizes.values()) / target_file_bytes)
                files_before[month], files_after[month] = len(sizes), min(
                    len(sizes), target_count
                )
                manifests[month] = _MonthManifest(
                    manifest.version, {}, [*manifest.retired, *live_files]
                )

        snapshot_id = uuid.uuid4().hex
        trips = self.read().filter(_month_partition_path().isin(list(manifests)))
        snapshot = self._edition(snapshot_id)
        self._write(trips, snapshot, files_after)
        report = self._check(trips, snapshot.read())
        for month, days in report.select(_month_partition_path(), "days").collect():
            manifests[month].editions = dict.fromkeys(days, snapshot_id)
        for month, manifest in manifests.items():
            self._publish(month, manifest)

        files_before_map = F.from_json(
            F.lit(json.dumps(files_before)), "map<string, long>"
        )
        return report.select(
            _month_partition_path().alias("folder"),
            "row_count",
            F.size("days").cast("long").alias("days"),
            "min_trip_id",
            "max_trip_id",
            "total_amount",
            files_before_map[_month_partition_path()].alias("files_before"),
            "files_after",
        )

    def _write(
        self, trips: DataFrame, snapshot: StoredTable, file_counts: dict[str, int]
    ) -> None:
        """Hash-partition each month by ``trip_id`` and write each bucket in its own task."""
        bucket_counts = F.lit(list(file_counts.values())).cast("array<int>")
        offsets = F.lit(list(accumulate(file_counts.values(), initial=0)))
        month_index = (
            F.array_position(
                F.lit(list(file_counts)).cast("array<string>"), _month_partition_path()
            )
            - 1
        )
        partition_id = offsets[month_index] + F.pmod(
            F.hash("trip_id"), bucket_counts[month_index]
        )
        partitioned_df = trips.repartitionById(
            max(1, sum(file_counts.values())), partition_id
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            "year", "month", "pickup_datetime"
        )
        sorted_df.write.partitionBy(*snapshot.partition_by).parquet(snapshot.path)

    @staticmethod
    def _check(source_df: DataFrame, compacted_df: DataFrame) -> DataFrame:
        """Return stats per compacted month; fail if counts or checksums differ from the source."""
        checksum = checksum_agg(BOOKED_TRIP.names)
        expected_df = source_df.groupBy("year", "month").agg(
            F.count("*").alias("expected_rows"), checksum.alias("expected_checksum")
        )
        actual_df = (
            compacted_df.groupBy(
                *DAY_FOLDER.names, F.col("_metadata.file_name").alias("file")
            )
            .agg(
                F.count("*").alias("row_count"),
                checksum.alias("checksum"),
                F.min("trip_id").alias("min_trip_id"),
                F.max("trip_id").alias("max_trip_id"),
                sum_as_cents("total_amount").alias("total_cents"),
            )
            .groupBy("year", "month")
            .agg(
                F.sum("row_count").alias("row_count"),
                F.sum("checksum").alias("checksum"),
                F.collect_set(_day_partition_path()).alias("days"),
                F.min("min_trip_id").alias("min_trip_id"),
                F.max("max_trip_id").alias("max_trip_id"),
                to_dollars(F.sum("total_cents")).alias("total_amount"),
                F.count_distinct("file").alias("files_after"),
            )
        )
        comparison_df = checkpoint_dataframe(
            actual_df.join(expected_df, ["year", "month"], "full")
        )
        match_condition = (
            "row_count <=> expected_rows AND checksum <=> expected_checksum"
        )
        if mismatch := comparison_df.filter(~F.expr(match_condition)).first():
            raise ReconciliationError(
                f"a compacted month differs from its days: {mismatch}"
            )
        return comparison_df

    def _edition(self, snapshot_id: str) -> StoredTable:
        path = f"{self.path}/editions/{snapshot_id}"
        return StoredTable(
            self.spark, path, self.days.schema, ["year", "month"], sort_by="day"
        )

    def _months(self) -> list[str]:
        roots = self.days.path, f"{self.path}/records"
        listings = (
            files.glob_paths(self.spark, f"{root}/{_MONTH_GLOB}") for root in roots
        )
        return sorted({_path_suffix(path, 2) for paths in listings for path in paths})

    def _record(self, month: str) -> _MonthManifest:
        manifest_paths = files.glob_paths(
            self.spark, f"{self.path}/records/{month}/*.json"
        )
        if not manifest_paths:
            return _MonthManifest()
        return _MonthManifest(
            **json.loads(files.read_text(self.spark, manifest_paths[-1]))
        )

    def _publish(self, month: str, manifest: _MonthManifest) -> None:
        manifest.version += 1
        path = f"{self.path}/records/{month}/{manifest.version:08}.json"
        files.write_text(self.spark, path, json.dumps(asdict(manifest)))

    def _live_files(self, month: str, manifest: _MonthManifest) -> dict[str, int]:
        """Return the sizes of the month's non-retired daily files, keyed by table-relative path."""
        sizes = files.get_file_sizes(
            self.spark, f"{self.days.path}/{month}/day=*/{_DATA_FILE_GLOB}"
        )
        sizes_by_name = {_path_suffix(path, 4): size for path, size in sizes.items()}
        return {
            name: sizes_by_name[name]
            for name in sorted(sizes_by_name.keys() - set(manifest.retired))
        }


def _group_by_month(days: Iterable[str]) -> dict[str, set[str]]:
    days_by_month = defaultdict(set)
    for day in days:
        days_by_month[_parent(day)].add(day)
    return days_by_month


def _parent(path: str) -> str:
    return path.rpartition("/")[0]


def _path_suffix(path: str, num_parts: int) -> str:
    return "/".join(path.split("/")[-num_parts:])


def _month_partition_path() -> Column:
    return F.concat(F.lit("year="), "year", F.lit("/month="), "month")


def _day_partition_path() -> Column:
    return F.concat(_month_partition_path(), F.lit("/day="), "day")
