"""Tests for stored tables, catalog registration and the shared workspace directory."""

import shutil
from dataclasses import replace
from types import SimpleNamespace

import pytest

from curbside.errors import ReconciliationError
from curbside.schemas import INT, TEXT, record
from curbside.sources import files
from curbside.sources.tables import StoredTable
from curbside.workspace import (
    materialize,
    run_concurrently,
    get_shared_root,
    temporary_table,
)
from tests.comparison import assert_same_rows
from tests.interruptions import stopping
from tests.rows import get_data_file_mtimes, make_df

ENTRY_SCHEMA = record(key=INT, value=TEXT, part=INT)
STORED_ROWS = [(1, "a", 1), (2, "b", 1), (3, "c", 2), (None, "d", None)]


def make_entries_df(spark, *rows, schema=ENTRY_SCHEMA):
    return make_df(spark, schema, [dict(zip(schema.names, row)) for row in rows])


@pytest.fixture
def table(spark, lake) -> StoredTable:
    stored_table = lake.table("entries", ENTRY_SCHEMA, "part")
    stored_table.replace(make_entries_df(spark, *STORED_ROWS))
    return stored_table


def test_replace_removes_stale_partitions(spark, table):
    table.replace(make_entries_df(spark, (9, "z", 2)))
    assert_same_rows(table.read(), [(9, "z", 2)])


def test_replace_partitions_does_not_rewrite_other_partitions(spark, table):
    original_mtimes = get_data_file_mtimes(f"{table.path}/part=2")
    table.replace_partitions(make_entries_df(spark, (9, "z", 1)))
    assert_same_rows(table.read(), [(9, "z", 1), *STORED_ROWS[2:]])
    assert get_data_file_mtimes(f"{table.path}/part=2") == original_mtimes


def test_upsert_matches_null_keys_in_null_partition(spark, table):
    original_mtimes = get_data_file_mtimes(f"{table.path}/part=2")
    upsert_rows = [(2, "B", 1), (None, "D", None), (5, "e", 3)]
    table.upsert(make_entries_df(spark, *upsert_rows), ["key"])
    assert_same_rows(table.read(), [(1, "a", 1), (3, "c", 2), *upsert_rows])
    assert get_data_file_mtimes(f"{table.path}/part=2") == original_mtimes


def test_upsert_preserves_unmatched_rows_in_unpartitioned_table(spark, lake):
    table = lake.table("flat", ENTRY_SCHEMA)
    for rows in (STORED_ROWS, [(1, "A", 7)]):
        table.upsert(make_entries_df(spark, *rows), ["key"])
    assert_same_rows(table.read(), [(1, "A", 7), *STORED_ROWS[1:]])


def test_reading_few_partitions_skips_listing_other_partitions(spark, table):
    pruned_df = table.read_partitions_of(
        make_entries_df(spark, (0, "", 2), (0, "", None), (0, "", 9))
    )
    assert len(pruned_df.inputFiles()) == 2
    assert_same_rows(pruned_df, STORED_ROWS[2:])


def test_upsert_handles_escaped_partition_paths(spark, lake):
    table = lake.table("by_text", ENTRY_SCHEMA, "value")
    table.replace(make_entries_df(spark, (1, "a/b=c", 0), (2, "d", 0)))
    table.upsert(make_entries_df(spark, (3, "a/b=c", 0)), ["key"])
    assert_same_rows(table.read(), [(1, "a/b=c", 0), (2, "d", 0), (3, "a/b=c", 0)])


def test_next_write_completes_upsert_interrupted_after_staging(spark, table):
    with stopping(StoredTable, "_publish"):
        table.upsert(make_entries_df(spark, (1, "A", 1)), ["key"])
    assert_same_rows(table.read(), STORED_ROWS)
    table.upsert(make_entries_df(spark, (2, "B", 1)), ["key"])
    table.recover()
    assert_same_rows(table.read(), [(1, "A", 1), (2, "B", 1), *STORED_ROWS[2:]])


def test_recover_detects_missing_partition_after_interrupted_upsert(spark, table):
    with stopping(StoredTable, "_publish"):
        table.upsert(make_entries_df(spark, (1, "A", 1)), ["key"])
    shutil.rmtree(f"{table.path}/part=1")
    with pytest.raises(ReconciliationError, match="part=1"):
        table.recover()


def test_crawl_discovers_tables_and_evolves_schemas_without_rewriting_files(
    spark, lake
):
    root = lake.path("processed")
    spark.sql("SELECT 1 AS x").write.parquet(f"{root}/odd-name/part=a b")
    spark.sql("SELECT 1 AS x").write.parquet(f"{root}/_hidden")
    files.write_text(spark, f"{root}/bare/_SUCCESS", "")
    files.write_text(spark, f"{root}/notes.txt", "")
    (name,) = lake.register_tables()
    assert name == f"{lake.catalog.database}.odd_name"
    spark.sql("SELECT 'new' AS y, 2.5D AS x").write.parquet(f"{root}/odd-name/part=c")
    original_mtimes = get_data_file_mtimes(root)
    for _ in range(2):
        assert lake.register_tables() == [name]
        assert_same_rows(spark.table(name), [(1.0, None, "a b"), (2.5, "new", "c")])
    assert get_data_file_mtimes(root) == original_mtimes


def test_refresh_syncs_added_and_dropped_partitions_without_rewriting_files(
    spark, lake, table
):
    lake.catalog.register(table)
    assert_same_rows(lake.catalog.read(table), STORED_ROWS)
    table.replace(make_entries_df(spark, (1, "a", 1), (7, "g", 7)))
    original_mtimes = get_data_file_mtimes(table.path)
    for _ in range(2):
        lake.catalog.register(table)
        assert_same_rows(lake.catalog.partitions(table), [("part=1",), ("part=7",)])
        assert_same_rows(lake.catalog.read(table), [(1, "a", 1), (7, "g", 7)])
    assert get_data_file_mtimes(table.path) == original_mtimes


def test_refresh_adds_new_columns_from_data_files(spark, lake, table):
    lake.catalog.register(table)
    evolved_table = replace(table, schema=record(ENTRY_SCHEMA, note=TEXT))
    evolved_table.replace(
        make_entries_df(spark, (1, "a", 1, "new"), schema=evolved_table.schema)
    )
    lake.catalog.register(table)
    assert spark.table(lake.catalog.name_of(table)).first().note == "new"


def test_register_rejects_name_already_registered_at_another_location(
    spark, lake, table
):
    lake.catalog.register(table)
    conflicting_table = lake.table("elsewhere/entries", ENTRY_SCHEMA, "part")
    conflicting_table.replace(make_entries_df(spark, (1, "a", 1)))
    with pytest.raises(ValueError, match="already registered"):
        lake.catalog.register(conflicting_table)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    data_files = materialize(spark.range(3)).inputFiles()
    assert data_files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in data_files
    )


def test_temporary_table_is_deleted_on_context_exit(spark):
    with temporary_table(spark.range(3, numPartitions=1)) as table:
        (data_file,) = table.inputFiles()
        assert table.count() == 3
    assert not files.exists(spark, data_file)


def test_get_shared_root_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
