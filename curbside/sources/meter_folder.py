"""Raw meter records: the base Parquet dataset plus incremental deliveries."""

import logging
from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbside.functions.clock import (
    build_range_pushdown_filter,
    format_month,
    is_on_dates,
)
from curbside.operators.drift import check_schema_drift
from curbside.operators.trips import YELLOW_TIMES
from curbside.schemas import DOUBLE, METER_RECORD, TEXT, record
from curbside.sources import files, mixed_files
from curbside.sources.tables import StoredTable

log = logging.getLogger(__name__)

_MAX_TIME_RANGES = 64


class MeterFolder:
    """Meter records whose base files define the schema, and therefore the deduplication key.

    File schemas may differ: missing columns are read as null and numeric types are widened. If
    the merged schema contains all declared columns, only those are selected.

    Deliveries are partitioned by pickup month and stored with all their columns, but read with
    the base columns only, so a record resent with an added column is still a duplicate.
    """

    def __init__(self, spark: SparkSession, path: str, deliveries_path: str):
        self.spark = spark
        self.path = path
        self.deliveries_path = deliveries_path

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def create(self, records: DataFrame) -> None:
        """Write ``records`` as the base dataset; fail if the folder already exists."""
        records.write.parquet(self.path)

    def add_delivery(self, delivery: DataFrame) -> None:
        """Append an incremental delivery. A rerun only adds duplicates, which cleaning removes."""
        base_schema = _widen_schema(self._originals().schema)
        drift = check_schema_drift(delivery.schema, base_schema)
        drift.require_lossless()
        log.info("meter delivery: %s", drift)
        write_schema = record(
            base_schema, StructType([delivery.schema[name] for name in drift.added])
        )
        df = delivery.to(write_schema).withColumn(
            "pickup_period", format_month(YELLOW_TIMES.pickup)
        )
        self._deliveries(write_schema).append(df)

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read all records, or those picked up on ``dates``; fail if the folder is missing."""
        records = self._originals()
        deliveries = self._deliveries(_widen_schema(records.schema))
        if deliveries.exists():
            deliveries_df = deliveries.read()
            if dates is not None:
                periods = sorted({day.isoformat()[:7] for day in dates})
                deliveries_df = deliveries_df.filter(
                    F.col("pickup_period").isin(periods)
                )
            records = records.unionByName(deliveries_df.drop("pickup_period"))
        return (
            records
            if dates is None
            else records.filter(is_on_dates(YELLOW_TIMES.pickup, dates))
        )

    def read_simultaneous(self, records: DataFrame) -> DataFrame:
        """Read all duplicate candidates: stored records whose pickup time occurs in ``records``.

        Files are sorted by pickup time, so the scan skips data outside each date's time range.
        """
        pickup = YELLOW_TIMES.pickup
        times = records.select(pickup).dropna()
        bounds = (
            times.groupBy(F.col(pickup).cast("date"))
            .agg(F.min(pickup), F.max(pickup))
            .collect()
        )
        time_ranges = {
            day: (first, last + timedelta.resolution) for day, first, last in bounds
        }
        range_filter = build_range_pushdown_filter(
            pickup, time_ranges.values(), _MAX_TIME_RANGES
        )
        return (
            self.read(time_ranges.keys())
            .filter(range_filter)
            .join(times, pickup, "left_semi")
        )

    def _originals(self) -> DataFrame:
        groups = mixed_files.group_files_by_schema(self.spark, self.path)
        merged_schema = StructType()
        for group in groups:
            check_schema_drift(group.schema, merged_schema).require_combinable()
            merged_schema = record(merged_schema, group.schema)
        records = mixed_files.union_groups(groups)
        has_declared_columns = set(METER_RECORD.names) <= set(records.columns)
        return records.select(*METER_RECORD.names) if has_declared_columns else records

    def _deliveries(self, data_schema: StructType) -> StoredTable:
        schema = record(data_schema, pickup_period=TEXT)
        return StoredTable(
            self.spark,
            self.deliveries_path,
            schema,
            ["pickup_period"],
            sort_by=YELLOW_TIMES.pickup,
        )


def _widen_schema(schema: StructType) -> StructType:
    """Widen ``passenger_count`` to double, since deliveries use either integer or double."""
    return record(schema, passenger_count=DOUBLE)
