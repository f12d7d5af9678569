"""Partitioned Parquet tables with append, overwrite and upsert support."""

import json
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbside.errors import ReconciliationError
from curbside.operators.salting import repartition_with_salt
from curbside.sources import files

# Spark's partition path encoding: null uses a placeholder, and plain values are not escaped.
_NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
_UNESCAPED_VALUE_PATTERN = "[A-Za-z0-9_-]+"
# Maximum number of partitions to look up individually instead of listing the whole table.
_FOLDER_COUNT_THRESHOLD = 64


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    nulls = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*nulls).limit(0)


@dataclass(frozen=True)
class StoredTable:
    """A plain Hive-style Parquet table that any engine can read.

    Set ``summary`` when partitions hold only a few rows, such as one per hour; each partition is
    then written by a single task. Otherwise skewed partitions are salted across many tasks, and
    small ones share a task.

    ``sort_by`` sorts rows within each file, enabling data skipping for filters on that column.
    ``file_schema`` is a read schema with wider types, for tables that other tools also write to.

    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    summary: bool = False
    sort_by: str | None = None
    file_schema: StructType | None = None

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table in declared column order; fail if the folder is missing."""
        return self._scan(self.path)

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return self.read() if self.exists() else empty_frame(self.spark, self.schema)

    def read_folders(self, folders: Iterable[str]) -> DataFrame:
        """Read the given subfolders, skipping missing ones, without listing any other folder."""
        paths = [f"{self.path}/{folder}" for folder in folders]
        existing_paths = [path for path in paths if files.exists(self.spark, path)]
        return (
            self._scan(*existing_paths)
            if existing_paths
            else empty_frame(self.spark, self.schema)
        )

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the stored partitions that occur in ``df``, pruning all others."""
        if not (self.partition_by and self.exists()):
            return self.read_or_empty()
        folders = self._folders_of(df)
        if len(folders) <= _FOLDER_COUNT_THRESHOLD and all(
            map(self._is_unescaped, folders)
        ):
            return self.read_folders(folders)
        return self.read().filter(self._folder().isin(folders))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table, dropping partitions that are not in ``df``."""
        self.recover()
        self._overwrite(df, "static")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions that occur in ``df``, leaving all others untouched."""
        self.recover()
        self._overwrite(df, "dynamic")

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self.recover()
        self._writer(df).mode("append").parquet(self.path)

    def append_missing(self, df: DataFrame, key: str) -> None:
        """Append rows whose ``key`` is not yet in their partition, so retries are idempotent."""
        self.append(df.join(self.read_partitions_of(df).select(key), key, "left_anti"))

    def upsert(self, df: DataFrame, key: Sequence[str]) -> None:
        """Upsert ``df`` by ``key`` within the partitions that it affects.

        Only ``df`` is staged, and each affected partition is written once. The write is
        idempotent, so ``recover`` can replay it to complete an interrupted upsert.
        """
        self.recover()
        if self.partition_by:
            self._stage_and_publish(df, key)
        else:
            # Spark truncates an unpartitioned table before writing, so all rows must be staged.
            self.rewrite_partitions(self._merged(df, key))

    def rewrite_partitions(self, df: DataFrame) -> None:
        """Overwrite partitions like ``replace_partitions`` when ``df`` is derived from this table.

        The data is staged before any file is replaced, so a failure at any point leaves either the
        old files or a complete staged copy. Call ``recover`` before reading the table for ``df``.
        """
        self._stage_and_publish(df, key=())

    def recover(self) -> None:
        """Complete any rewrite that was interrupted after staging its partitions."""
        for plan_path in files.glob_paths(self.spark, f"{self._stages}/*/_PLAN"):
            staging_path = plan_path.removesuffix("/_PLAN")
            if not files.exists(self.spark, f"{staging_path}/_PUBLISHED"):
                plan = json.loads(files.read_text(self.spark, plan_path))
                for folder in plan["folders"]:
                    if not files.exists(self.spark, folder):
                        raise ReconciliationError(
                            f"{folder} was being swapped; restore it from .spark-staging-*"
                        )
                self._publish(staging_path, plan["key"])

    @property
    def _stages(self) -> str:
        return f"{self.path.rstrip('/').rpartition('/')[0]}/_staged/{self.name}"

    def _folder(self) -> Column:
        """Return each row's partition path, without the escaping that Spark would apply."""
        values = [
            F.coalesce(F.col(n).cast("string"), F.lit(_NULL_PARTITION_NAME))
            for n in self.partition_by
        ]
        return F.format_string(
            "/".join(f"{name}=%s" for name in self.partition_by), *values
        )

    def _folders_of(self, df: DataFrame) -> list[str]:
        partitions_df = df.select(*self.partition_by).distinct().select(self._folder())
        return [folder for (folder,) in partitions_df.collect()]

    def _is_unescaped(self, folder: str) -> bool:
        return bool(
            re.fullmatch(
                "/".join(f"{n}={_UNESCAPED_VALUE_PATTERN}" for n in self.partition_by),
                folder,
            )
        )

    def _stage_and_publish(self, df: DataFrame, key: Sequence[str]) -> None:
        """Write ``df`` to a staging folder, then publish it to the table.

        The ``_PLAN`` file marks staging as complete and lists the partitions the merge depends on.
        """
        staging = files.StagingFolder(self.spark, self._stages)
        self._conformed(df).write.parquet(staging.path)
        staged_df = self.spark.read.schema(self.schema).parquet(staging.path)
        paths = [
            f"{self.path}/{folder}"
            for folder in (self._folders_of(staged_df) if key else ())
        ]
        plan = {
            "key": key,
            "folders": [path for path in paths if files.exists(self.spark, path)],
        }
        files.write_text(self.spark, f"{staging.path}/_PLAN", json.dumps(plan))
        self._publish(staging.path, key)
        staging.discard()

    def _publish(self, staging_path: str, key: Sequence[str]) -> None:
        """Overwrite partitions with the staged rows, merged with existing rows on ``key`` if set."""
        staged_df = self.spark.read.schema(self.schema).parquet(staging_path)
        self._overwrite(self._merged(staged_df, key) if key else staged_df, "dynamic")
        files.write_text(self.spark, f"{staging_path}/_PUBLISHED", "")

    def _merged(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        existing_df = self.read_partitions_of(df)
        keys_df = df.select(*key)
        join_condition = [existing_df[name].eqNullSafe(keys_df[name]) for name in key]
        return existing_df.join(keys_df, join_condition, "left_anti").unionByName(
            self._conformed(df)
        )

    def _overwrite(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = (
            self._writer(df)
            .mode("overwrite")
            .option("partitionOverwriteMode", overwrite_mode)
        )
        writer.parquet(self.path)

    def _scan(self, *paths: str) -> DataFrame:
        reader = self.spark.read.schema(self.file_schema or self.schema)
        return self._conformed(reader.option("basePath", self.path).parquet(*paths))

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names).to(self.schema)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = self._conformed(df)
        if self.summary and self.partition_by:
            # Repartition by a hash so Spark does not reuse an upstream aggregation's shuffle. With
            # so few rows, it would be coalesced into one task that writes every file sequentially.
            num_partitions = self.spark.sparkContext.defaultParallelism
            df = df.repartition(num_partitions, F.xxhash64(*self.partition_by))
        elif self.partition_by:
            df = repartition_with_salt(df, self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, self.sort_by)
        return files.writer_with_success_marker(df).partitionBy(*self.partition_by)
