"""Weather API responses saved as text files, one per request."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.clock import from_epoch_seconds

# Matches a timestamp in a file name, with or without separators, e.g. 2025-01-05T22-00-00.
_FILENAME_TIMESTAMP_PATTERN = (
    r"(?<!\d)\d{4}-?\d\d-?\d\d[T_-]?\d\d[-_.]?\d\d[-_.]?\d\d(?!\d)"
)
_MAX_EPOCH_SECONDS = 253_402_300_799


def read_payload_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files under ``folder`` as landed payloads.

    ``fetched_at`` (UTC) is parsed from the file name, falling back to the Unix timestamp ``dt``
    in the body. The file modification time is the last resort, since copying may change it.
    ``fetch_id`` is a hash of the file path and ``fetched_at``, so re-reads can be deduplicated.
    """
    raw_df = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    digits = F.regexp_replace(
        F.regexp_extract("_metadata.file_name", _FILENAME_TIMESTAMP_PATTERN, 0),
        r"\D",
        "",
    )
    filename_ts = F.regexp_replace(
        digits, "(....)(..)(..)(..)(..)(..)", "$1-$2-$3 $4:$5:$6"
    )
    payload_epoch = F.get_json_object("value", "$.dt").try_cast("long")
    fallback_epoch = F.when(
        payload_epoch.between(0, _MAX_EPOCH_SECONDS), payload_epoch
    ).otherwise(F.unix_seconds("_metadata.file_modification_time"))
    fetched_at = F.coalesce(
        filename_ts.try_cast("timestamp_ntz"), from_epoch_seconds(fallback_epoch)
    )
    return raw_df.select(
        F.xxhash64("_metadata.file_path", fetched_at).alias("fetch_id"),
        fetched_at.alias("fetched_at"),
        F.col("value").alias("body"),
    )
