"""Helpers for reading Parquet folders whose schema has evolved over time."""

from functools import partial, reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbside.sources import files


def group_files_by_schema(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Return one DataFrame per group of files under ``folder`` with mergeable schemas.

    Footers are read on the executors. On a type conflict, the sorted file list is recursively
    bisected until each group merges. This takes few steps because files with the same schema
    version have similar names.
    """
    reader = partial(spark.read.options, mergeSchema=True)

    def read_groups(*paths: str) -> list[DataFrame]:
        try:
            return [
                (
                    reader(basePath=folder).parquet(*paths)
                    if paths
                    else reader().parquet(folder)
                )
            ]
        except (PySparkException, Py4JJavaError) as error:
            if "CANNOT_MERGE" not in str(error):
                raise
        paths = paths or _list_data_files(spark, folder)
        return read_groups(*paths[: len(paths) // 2]) + read_groups(
            *paths[len(paths) // 2 :]
        )

    return read_groups()


def union_groups(groups: list[DataFrame]) -> DataFrame:
    """Union ``groups`` by column name, filling missing columns with null and widening types."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), groups)


def infer_partition_columns(df: DataFrame, folder: str) -> list[str]:
    """Infer partition column names from the first input file's path relative to ``folder``."""
    spark = df.sparkSession
    path = files.uri_path(spark, unquote(df.inputFiles()[0]))
    path_parts = path.removeprefix(files.uri_path(spark, folder)).split("/")[:-1]
    return [unquote(part.partition("=")[0]) for part in path_parts if "=" in part]


def _list_data_files(spark: SparkSession, folder: str) -> list[str]:
    return sorted(
        map(unquote, spark.read.schema(StructType()).parquet(folder).inputFiles())
    )
