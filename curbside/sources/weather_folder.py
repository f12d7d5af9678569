"""Raw weather data, partitioned as ``year=YYYY/month=MM/day=DD`` with one JSON object per file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.clock import day_partition_columns
from curbside.operators.weather_files import parse_weather_files
from curbside.schemas import DAY_FOLDER, TEXT, WEATHER_RECORD, record
from curbside.sources import files
from curbside.sources.tables import StoredTable

_ORIGIN = record(imported=TEXT, origin=TEXT)


class WeatherFolder:
    """Reads single-line or multiline JSON files with any name, and writes one record per day."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._origins = StoredTable(spark, f"{path}/_imports/origins", _ORIGIN)

    def read_files(self) -> DataFrame:
        """Read the ``file_path`` and ``body`` of every file; fails if the folder is missing.

        Paths are relative to the folder. Imported files keep their original path.
        """
        raw_files = self.spark.read.text(
            self.path, wholetext=True, recursiveFileLookup=True
        )
        root = f"{files.uri_path(self.spark, self.path)}/"
        relative_path = _unescape(F.substring_index("_metadata.file_path", root, -1))
        path_hash = F.regexp_extract(relative_path, "/imported=([^/]+)/", 1).alias(
            "imported"
        )
        return (
            raw_files.select(
                relative_path.alias("relative"), path_hash, F.col("value").alias("body")
            )
            .join(self._origins.read_or_empty(), "imported", "left")
            .select(F.coalesce("origin", "relative").alias("file_path"), "body")
        )

    def read(self) -> DataFrame:
        """Return one row per file with the twelve weather fields, the date and the file status."""
        return parse_weather_files(self.read_files()).drop("body")

    def replace_days(self, records: DataFrame) -> None:
        """Write one record per ``date``, overwriting the matching daily partitions."""
        df = records.select(*WEATHER_RECORD.names).withColumns(
            day_partition_columns("date")
        )
        writer = self._spread(df, "date").write.partitionBy(*DAY_FOLDER.names)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").json(
            self.path
        )

    def import_files(self, weather_files: DataFrame) -> None:
        """Restore exported files, writing each body to its own file; reimporting overwrites it.

        Files are partitioned by their ``date`` field. Spark controls output file names, so each
        file goes in a subpartition keyed by a hash of its original path. The original paths are
        stored in a lookup table that other readers ignore.
        """
        path_hash = F.md5("file_path").alias("imported")
        origins = weather_files.select(path_hash, F.col("file_path").alias("origin"))
        self._origins.append_missing(origins, "imported")
        df = parse_weather_files(weather_files).select(
            "body",
            *(
                column.alias(name)
                for name, column in day_partition_columns("pickup_date").items()
            ),
            path_hash,
        )
        writer = self._spread(df, "imported").write.partitionBy(
            *DAY_FOLDER.names, "imported"
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").text(
            self.path
        )

    def _spread(self, df: DataFrame, unique_key: str) -> DataFrame:
        return df.repartition(self.spark.sparkContext.defaultParallelism, unique_key)


def _unescape(path: Column) -> Column:
    """Decode a percent-encoded path, preserving literal plus signs."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
