"""Tests for exact deduplication against reference SQL and hand-written expected results."""

import re

import duckdb
import pytest
from pyspark.sql import functions as F

from curbside.llm import joins
from curbside.llm.exact_dedup import (
    EXACT_DUPLICATES_SQL,
    drop_duplicates,
    mark_duplicates,
    md5_bytes,
)
from curbside.llm.queries import exact_copies
from curbside.sources.snapshots import table_path
from tests.comparison import assert_same_rows, physical_plan
from tests.llm.corpus import EDGE_CASE_ROWS, VERY_LONG_TEXT, make_documents_df

ROWS = [
    *EDGE_CASE_ROWS,
    *[(12, "a b"), (11, "ab\v"), (10, "ab"), (None, " ab"), (13, "a\xa0b"), (13, "AB")],
    *[(20, VERY_LONG_TEXT + " "), (21, VERY_LONG_TEXT + ".")],
]


def colliding(content):
    return F.substring(content, 1, 0)


def test_sample_matches_reference_sql(spark, medium):
    table = duckdb.read_parquet(table_path(medium, "documents"))
    marked_df = exact_copies(spark, medium)
    assert_same_rows(
        marked_df, table.query("documents", EXACT_DUPLICATES_SQL).fetchall()
    )
    assert not re.search("Python|Arrow|Window", physical_plan(marked_df))


@pytest.mark.parametrize("content_hash", [md5_bytes, colliding])
def test_edge_cases_match_reference_sql_despite_hash_collisions(spark, content_hash):
    docs_df = make_documents_df(spark, ROWS)
    table = duckdb.from_arrow(docs_df.select("doc_id", "text").toArrow())
    expected = table.query("documents", EXACT_DUPLICATES_SQL).fetchall()
    assert_same_rows(mark_duplicates(docs_df, content_hash), expected)


@pytest.mark.parametrize(
    ("content_hash", "broadcast"), [(md5_bytes, 0), (colliding, 1000)]
)
def test_keeps_full_row_with_longest_text_then_lowest_id(
    spark, monkeypatch, content_hash, broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast)
    docs_df = make_documents_df(spark, ROWS)
    retained_rows = [
        row for row in dict.fromkeys(ROWS) if row[0] in (3, 5, 7, 11, 13, 20, 21)
    ]
    deduplicated_df = drop_duplicates(docs_df, content_hash)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df, make_documents_df(spark, [*retained_rows, EDGE_CASE_ROWS[6]])
    )


def test_empty_input_returns_empty_result(spark):
    docs_df = make_documents_df(spark, [])
    assert mark_duplicates(docs_df).isEmpty() and drop_duplicates(docs_df).isEmpty()
