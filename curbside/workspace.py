"""Helpers for persisting intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from curbside.sources.files import StagingFolder


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may do without."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="curbside-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root."""
    return f"{get_shared_root(spark)}/curbside/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage and avoid recomputing it on reuse."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_root(spark))
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet and read it back, so Spark has accurate size statistics.

    Joins broadcast the result if its size is below the session's threshold. Otherwise they use a
    shuffle join, where adaptive query execution can split skewed partitions.
    """
    return _write_and_read_back(df, new_temp_path(df.sparkSession, "table"))


@contextmanager
def temporary_table(df: DataFrame) -> Iterator[DataFrame]:
    """Yield a Parquet-backed copy of ``df``, like ``materialize``, and discard its files on exit."""
    spark = df.sparkSession
    folder = StagingFolder(spark, f"{get_shared_root(spark)}/curbside")
    try:
        yield _write_and_read_back(df, folder.path)
    finally:
        folder.discard()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently; wait for all, then raise the first failure, if any."""
    with ThreadPoolExecutor(max(1, len(jobs))) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
