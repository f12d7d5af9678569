"""Register stored tables in the Spark SQL catalog."""

import re
from collections.abc import Collection
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NullType, StructType

from curbside.schemas import TEXT, record
from curbside.sources import files, mixed_files
from curbside.sources.tables import StoredTable
from curbside.workspace import run_concurrently


class Catalog:
    """A database of external tables in the session catalog; data files are never modified."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        if not re.fullmatch(r"\w+", database):
            raise ValueError(f"not a plain database name: {database!r}")
        self.spark = spark
        self.database = database
        self.location = location

    def name_of(self, table: StoredTable) -> str:
        """Return the qualified SQL name: the directory name with non-alphanumerics as underscores."""
        return f"{self.database}.{re.sub('[^A-Za-z0-9]', '_', table.name)}"

    def register(self, table: StoredTable) -> None:
        """Create the external table if needed and sync its metadata with its files.

        New columns and partitions are added, and partitions without a directory are dropped.
        """
        self._declare(table, self._schema_of_files(table))

    def crawl(self, root: str, exclude: Collection[str] = ()) -> list[str]:
        """Register each direct subdirectory of ``root`` with data files and return the table names.

        File schemas are merged using each column's widest type, and partition columns are inferred
        from the paths. Hidden directories and those named in ``exclude`` are skipped.
        """
        directories = files.glob_paths(self.spark, f"{root}/[^._]*", folders_only=True)
        table_paths = [
            path for path in directories if path.rpartition("/")[2] not in exclude
        ]
        names = run_concurrently(
            self.spark, *(partial(self._discover, path) for path in table_paths)
        )
        return [name for name in names if name]

    def read(self, table: StoredTable) -> DataFrame:
        """Read the table through the catalog, in declared column order."""
        return self.spark.table(self.name_of(table)).select(*table.schema.names)

    def partitions(self, table: StoredTable) -> DataFrame:
        """List the registered partitions as ``column=value`` strings in ``partition_spec``."""
        return self.spark.sql(f"SHOW PARTITIONS {self.name_of(table)}").toDF(
            "partition_spec"
        )

    def _discover(self, path: str) -> str | None:
        try:
            schema_groups = mixed_files.group_files_by_schema(self.spark, path)
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return None
            raise
        merged_schema = mixed_files.union_groups(schema_groups).schema
        null_type_overrides = {
            field.name: TEXT for field in merged_schema if field.dataType == NullType()
        }
        partition_by = mixed_files.infer_partition_columns(schema_groups[0], path)
        table = StoredTable(
            self.spark, path, record(merged_schema, **null_type_overrides), partition_by
        )
        self._declare(table, table.schema)
        return self.name_of(table)

    def _declare(self, table: StoredTable, schema: StructType) -> None:
        name = self.name_of(table)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} {self._at(self.location)}"
        )
        table_exists = self.spark.catalog.tableExists(name)
        if table_exists:
            self._require_location(name, table.path)
            existing_schema = record(self.spark.table(name).schema)
            new_fields = StructType(
                [field for field in schema if field not in existing_schema]
            )
            if set(new_fields.names) & {*existing_schema.names, *table.partition_by}:
                # Type or partitioning changes require recreating the table. Data files are kept.
                self.spark.sql(f"DROP TABLE {name}")
                table_exists = False
            elif new_fields:
                self.spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({new_fields.toDDL()})")
        if not table_exists:
            partition_clause = f"PARTITIONED BY ({', '.join(table.partition_by)})"
            self.spark.sql(
                f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet "
                f"{partition_clause if table.partition_by else ''} {self._at(table.path)}"
            )
        if table.partition_by:
            self.spark.sql(
                f"MSCK REPAIR TABLE {name} {'SYNC' if table_exists else 'ADD'} PARTITIONS"
            )
        self.spark.catalog.refreshTable(name)

    def _schema_of_files(self, table: StoredTable) -> StructType:
        """Infer the schema from the last partition, or use the declared schema if none exists."""
        pattern = "/".join([table.path, *(f"{name}=*" for name in table.partition_by)])
        partition_paths = files.glob_paths(self.spark, pattern)
        if not partition_paths:
            return table.schema
        partition_columns = StructType(
            [table.schema[name] for name in table.partition_by]
        )
        return record(
            self.spark.read.parquet(partition_paths[-1]).schema, partition_columns
        )

    def _require_location(self, name: str, path: str) -> None:
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
        location = details.filter("col_name = 'Location'").first().data_type
        if files.uri_path(self.spark, location) != files.uri_path(self.spark, path):
            raise ValueError(
                f"{name} is already registered over {location}, not {path}"
            )

    def _at(self, path: str) -> str:
        """Build a fully qualified ``LOCATION`` clause; relative paths resolve to the warehouse."""
        escaped = (
            files.qualify_path(self.spark, path)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        return f"LOCATION '{escaped}'"
