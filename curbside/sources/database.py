"""JDBC-backed operational table of booked trips."""

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbside.schemas import BOOKED_TRIP, BOOKING_BATCH, LONG, TRIP_VALUES, record
from curbside.workspace import checkpoint_dataframe

_STAGED_ROW = record(BOOKING_BATCH, staged_id=LONG)
_SQL_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE PRECISION",
    "timestamp_ntz": "TIMESTAMP",
}


class JdbcTripTable:
    """A ``TripTable`` with a database-generated ``trip_id``.

    ``properties`` are JDBC connection properties (user, password, sslmode and so on), and
    ``connections`` caps Spark's concurrent connections. Committed batches are tracked in
    ``<table>_batches``. The JDBC driver jar must be passed with both ``--jars`` and
    ``--driver-class-path``. PostgreSQL connections require TLS unless overridden in the URL or
    the properties.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str = "taxi_trips",
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        if not re.fullmatch(r"\w+(\.\w+)?", table):
            raise ValueError(f"not a plain table name: {table!r}")
        self.spark = spark
        self.url = url
        self.table = table
        self.properties = dict(properties or {})
        configured_keys = {*self.properties, *re.findall(r"[?&](\w+)", url)}
        if url.startswith("jdbc:postgresql:") and not configured_keys & {
            "ssl",
            "sslmode",
        }:
            self.properties["sslmode"] = "require"
        self.connections = connections
        self._finished_batches = f"{table}_batches"

    def create_if_missing(self) -> None:
        """Create the table if it does not exist, with a pickup time index for daily queries."""
        if self._has_table(self.table):
            return
        index_name = f"{self.table.rpartition('.')[2]}_by_pickup"
        self._transaction(
            f"CREATE TABLE {self.table} ("
            "trip_id BIGINT GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY, "
            f"{_column_definitions(TRIP_VALUES)}, "
            "created_at TIMESTAMP DEFAULT CURRENT_TIMESTAMP NOT NULL)",
            f"CREATE INDEX {index_name} ON {self.table} (pickup_datetime)",
        )

    def read(self) -> DataFrame:
        """Read in parallel over all connections, with predicate pushdown and column pruning.

        The read is partitioned by ``trip_id`` modulo the connection count. One day's ids are
        clustered, so range partitioning would skew a daily read onto a single connection.
        """
        predicates = [
            f"ABS(MOD(trip_id, {self.connections})) = {n}"
            for n in range(self.connections)
        ]
        return self._trips(predicates)

    def read_whole(self) -> DataFrame:
        """Read the full table with one primary key range per connection."""
        bounds_query = f"(SELECT MIN(trip_id) AS low_id, MAX(trip_id) AS high_id FROM {self.table}) ids"
        low, high = (trip_id or 0 for trip_id in self._load(bounds_query).first())
        bounds = [
            low + (high + 1 - low) * n // self.connections
            for n in range(self.connections + 1)
        ]
        return self._trips(
            [f"trip_id BETWEEN {a} AND {b - 1}" for a, b in pairwise(bounds)]
        )

    def append(self, batches: DataFrame) -> int:
        """Load a staging table in parallel, then insert its rows in a single transaction.

        Spark commits per task, so a retried task may commit twice. A unique ``staged_id`` lets
        the final insert deduplicate retries while preserving duplicates in the source batch.
        """
        self.create_if_missing()
        pending_df = batches.join(self._finished(), "batch_id", "left_anti")
        numbered_df = pending_df.withColumn(
            "staged_id", F.monotonically_increasing_id()
        )
        staging_df = checkpoint_dataframe(numbered_df.select(*_STAGED_ROW.names))
        staging_table = f"{self.table}_staging_{uuid.uuid4().hex[:12]}"
        columns = ", ".join(TRIP_VALUES.names)
        self._transaction(
            f"CREATE TABLE {staging_table} ({_column_definitions(_STAGED_ROW)})"
        )
        try:
            self._stage(staging_df, staging_table)
            inserted_count, _ = self._transaction(
                f"INSERT INTO {self.table} ({columns}, created_at) "
                f"SELECT {columns}, submitted_at FROM (SELECT DISTINCT * FROM {staging_table}) staged",
                f"INSERT INTO {self._finished_batches} SELECT DISTINCT batch_id FROM {staging_table}",
            )
        finally:
            self._transaction(f"DROP TABLE {staging_table}")
        return inserted_count

    def _trips(self, predicates: list[str]) -> DataFrame:
        columns = [
            F.col(field.name).cast(field.dataType).alias(field.name)
            for field in BOOKED_TRIP
        ]
        return self._load(self.table, predicates).select(*columns)

    def _stage(self, df: DataFrame, staging_table: str) -> None:
        writer = df.write.format("jdbc").options(url=self.url, **self.properties)
        writer.options(dbtable=staging_table, numPartitions=self.connections).mode(
            "append"
        ).save()

    def _finished(self) -> DataFrame:
        if not self._has_table(self._finished_batches):
            self._transaction(
                f"CREATE TABLE {self._finished_batches} (batch_id BIGINT NOT NULL PRIMARY KEY)"
            )
        return self._load(self._finished_batches).toDF("batch_id")

    def _load(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        properties = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **self.properties,
        }
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )

    def _has_table(self, name: str) -> bool:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            normalized_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name.lower()
            )
            schema, _, table = normalized_name.rpartition(".")
            return metadata.getTables(
                None, schema or connection.getSchema(), table, None
            ).next()

    def _transaction(self, *statements: str) -> list[int]:
        """Execute the statements atomically and return the affected row count of each."""
        with self._connection() as connection:
            row_counts = [
                connection.createStatement().executeLargeUpdate(sql)
                for sql in statements
            ]
            connection.commit()
            return row_counts

    @contextmanager
    def _connection(self) -> Iterator:
        """Yield a JDBC connection, rolling back uncommitted work and closing it on exit."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            try:
                connection.rollback()
            finally:
                connection.close()


def _column_definitions(schema: StructType) -> str:
    return ", ".join(
        f"{f.name} {_SQL_TYPES[f.dataType.simpleString()]}" for f in schema
    )
