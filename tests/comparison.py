"""Helpers for comparing Spark results with independently computed rows."""

import io
import math
import os
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from functools import partial

import duckdb
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from curbside.sources.snapshots import DECLARED_SCHEMAS, table_path
from curbside.workspace import run_concurrently

Rows = DataFrame | Iterable[tuple]


def duckdb_query(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` against a snapshot's tables in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in (*DECLARED_SCHEMAS, "yellow_arrivals"):
            path = table_path(data_dir, name)
            source = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    return duckdb_query(data_dir, sql)[1]


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, tolerance: float = 0.0
) -> None:
    columns, expected = duckdb_query(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(df, expected, tolerance)


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 0.0) -> None:
    """Assert that rows match in any order, counting duplicates. Floats are exact by default."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        matches = (
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(matches), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def check_snapshots_concurrently(
    spark: SparkSession, snapshots: Iterable[str], check: Callable[[str], None]
) -> None:
    """Run ``check`` on the snapshots concurrently, annotating any failure with its snapshot."""

    def check_snapshot(snapshot: str) -> None:
        try:
            check(snapshot)
        except Exception as exc:
            exc.add_note(f"on the snapshot {snapshot}")
            raise

    run_concurrently(
        spark, *(partial(check_snapshot, snapshot) for snapshot in snapshots)
    )


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator that counts every row evaluation."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _sort_rows(rows: Rows) -> list[tuple]:
    def nulls_first_key(row: tuple) -> list:
        return [(value is not None, value) for value in row]

    collected = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, collected), key=nulls_first_key)


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance / 1000)
    return a == b
