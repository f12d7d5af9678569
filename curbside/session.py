"""Spark session configuration tuned for the jobs.

These settings only affect performance and memory use. The jobs produce the same results on any
session, regardless of its time zone.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from curbside.sources import files

COMMON_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.hive.gatherFastStats": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The next two settings let later jobs and micro-batches reuse generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Nearly all meter records are unique, so deduplication rarely hits the first-level hash map.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
}

# Streaming state is retained for as long as late data may arrive, so clusters store it off-heap.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def local_settings(cores: int) -> dict[str, str]:
    """Return local-mode settings that keep the task count low while using every core."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.sql.files.openCostInBytes": "1m",
    }


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session in local mode if ``local_cores`` is set, else on the spark-submit master."""
    deployment_settings = (
        local_settings(local_cores) if local_cores else CLUSTER_SETTINGS
    )
    conf = {**COMMON_SETTINGS, **deployment_settings, **(settings or {})}
    spark = SparkSession.builder.appName("curbside").config(map=conf).getOrCreate()
    if local_cores:
        files.skip_local_checksum_files(spark)
    return spark
