"""Running vectorized Python on the executors, a bounded slice of a column at a time."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from importlib.resources import files as package_files
from importlib.resources.abc import Traversable
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from curbside.llm.arrays import lengths_to_offsets, run_offsets
from curbside.sources.files import write_bytes
from curbside.workspace import new_temp_path

Model = TypeVar("Model")

# Working arrays take some thirty times the text they describe, so this bounds a worker's memory.
SLICE_SIZE = 2 << 20
BATCH_BYTES = 2 * SLICE_SIZE
_BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Consecutive whole values, about ``size`` bytes or list elements at a time."""
    measure = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    edges = run_offsets(
        lengths_to_offsets(measure(values).fill_null(0).to_numpy())[:-1] // size
    )
    for start, stop in zip(edges[:-1], edges[1:]):
        yield values[start:stop]


def make_batch_udf(
    spark: SparkSession,
    method: Callable[[Model, pa.Array], pa.Array],
    model: Model,
    result_type: str,
    slice_size: int = SLICE_SIZE,
) -> Callable[[Column], Column]:
    """The column function that broadcasts ``model`` and maps texts or lists through ``method``."""
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(model)

    def apply(values: pa.Array) -> pa.Array:
        if pa.types.is_large_string(values.type):
            values = values.cast(pa.string())
        return pa.concat_arrays(
            [method(shared.value, part) for part in iter_slices(values, slice_size)]
        )

    apply.__name__ = method.__name__
    return F.arrow_udf(apply, result_type)


@cache
def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable by the session's Python workers, wherever they run.

    Unless the session has a limit of its own, it also gets ``BATCH_BYTES`` as the size of the
    batches that are sent to them. The JVM and each worker hold several copies of a batch.
    """
    if spark.conf.get(_BATCH_BYTES_OPTION, None) is None:
        spark.conf.set(_BATCH_BYTES_OPTION, BATCH_BYTES)
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, source in _iter_source_files(package_files("curbside"), "curbside"):
            archive.writestr(name, source)
    path = f"{new_temp_path(spark, 'library')}.zip"
    write_bytes(spark, path, content.getvalue())
    spark.sparkContext.addPyFile(path)


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
