"""Hadoop FileSystem helpers for local disk, HDFS and object stores."""

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including scheme and host."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def uri_path(spark: SparkSession, path: str) -> str:
    """Return the absolute, percent-encoded ``path`` without scheme and host."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getRawPath()


def glob_paths(
    spark: SparkSession, pattern: str, folders_only: bool = False
) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _locate(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    matches = (
        status for status in statuses if not folders_only or status.isDirectory()
    )
    return sorted(status.getPath().toString() for status in matches)


def get_file_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each file that matches a glob pattern, keyed by path."""
    fs, hadoop_path = _locate(spark, pattern)
    return {
        status.getPath().toString(): status.getLen()
        for status in fs.globStatus(hadoop_path) or []
    }


def list_committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted folders that match a glob pattern and have a ``_SUCCESS`` marker.

    Spark writes the marker last, so readers that check for it never see a partial write, even
    on storage without atomic rename.
    """
    return [
        path.removesuffix("/_SUCCESS")
        for path in glob_paths(spark, f"{pattern}/_SUCCESS")
    ]


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a ``_SUCCESS`` marker regardless of the cluster default.

    ``list_committed_folders`` depends on this marker.
    """
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` as UTF-8 using ``write_bytes``."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file via a temporary file and rename, so partial writes are never visible."""
    fs, hadoop_path = _locate(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    _, temp_path = _locate(
        spark, f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def skip_local_checksum_files(spark: SparkSession) -> None:
    """Disable ``.crc`` sidecar files on the local file system.

    They double the file count, and Parquet pages already have their own checksums.
    """
    fs, _ = _locate(spark, "file:///")
    fs.setWriteChecksum(False)


class StagingFolder:
    """A staging folder with a unique random name, so its creator can safely delete it."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self._path = f"{parent}/{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        return self._path

    def discard(self) -> None:
        fs, hadoop_path = _locate(self._spark, self._path)
        fs.delete(hadoop_path, True)
