"""Helpers for reading file streams and running streaming jobs."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from curbside.sources.lake import Lake
from curbside.sources.snapshots import load, table_path
from curbside.sources.tables import StoredTable
from curbside.workspace import new_temp_path


def file_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Read existing and newly arriving Parquet files in ``folder`` as a stream.

    ``maxFileAge`` is raised because, by default, Spark skips late files whose modification time is
    more than a week older than the newest file's.
    """
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def read_landing_stream(landing: StoredTable, files_per_batch: int = 1000) -> DataFrame:
    """Read a landing folder as a stream, splitting a large backlog across batches."""
    return file_stream(landing.spark, landing.path, landing.schema, files_per_batch)


def replay_snapshot_table(
    spark: SparkSession, data_dir: str, name: str, num_batches: int = 3
) -> DataFrame:
    """Replay a full snapshot table as a stream of about ``num_batches`` batches.

    A file cannot be split across batches, so a table with too few files is first copied into
    smaller files.
    """
    df = load(spark, data_dir, name)
    folder = table_path(data_dir, name)
    file_count = len(df.inputFiles())
    if file_count < max(num_batches, 2):
        folder = new_temp_path(spark, name)
        rows_per_file = math.ceil(df.count() / num_batches)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
        file_count = len(spark.read.schema(df.schema).parquet(folder).inputFiles())
    return file_stream(spark, folder, df.schema, math.ceil(file_count / num_batches))


def checkpointed_writer(lake: Lake, name: str, stream: DataFrame) -> DataStreamWriter:
    """Return a stream writer that checkpoints to the lake under ``name``."""
    return stream.writeStream.option(
        "checkpointLocation", lake.path(f"state/streams/{name}")
    )


def for_each_batch(
    lake: Lake,
    name: str,
    stream: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame], None],
) -> DataStreamWriter:
    """Return a writer that passes each output batch to ``write_batch``, which must be idempotent."""
    writer = checkpointed_writer(lake, name, stream).outputMode(output_mode)
    return writer.foreachBatch(lambda batch, _: write_batch(batch))


def merge_batch_idempotently(
    table: StoredTable,
    batch: DataFrame,
    batch_id: int,
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite the affected partitions by applying ``combine`` to their existing and incoming rows.

    Rewritten rows are tagged with ``batch_id``, so a batch replayed after a restart is detected
    and skipped.
    """
    table.recover()
    existing = table.read_partitions_of(batch)
    if existing.filter(F.col("batch_id") == batch_id).isEmpty():
        combined = combine(existing.drop("batch_id").unionByName(batch))
        table.rewrite_partitions(combined.withColumn("batch_id", F.lit(batch_id)))


def run_available_now(writer: DataStreamWriter) -> StreamingQuery:
    """Process all available data in micro-batches and wait for the query to terminate."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
