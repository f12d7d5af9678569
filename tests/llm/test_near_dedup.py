"""Tests for near-duplicate text detection against a brute-force pairwise reference."""

import random
from itertools import combinations, pairwise

import duckdb
import numpy as np
import pytest

from curbside.llm import arrays, joins
from curbside.llm.components import connected_components
from curbside.llm.near_dedup import (
    NEAR_DUPLICATES_SQL,
    drop_near_duplicates,
    mark_near_duplicates,
)
from curbside.llm.queries import near_copies
from curbside.llm.superminhash import compute_signatures
from curbside.schemas import LONG, record
from curbside.sources.snapshots import table_path
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    make_documents_df,
    find_connected_components,
    generate_text,
    smallest_id,
)
from tests.rows import make_df


def brute_force(rows):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets = [get_shingles(text) for _, text in rows]
    pairs = combinations([n for n, shingles in enumerate(shingle_sets) if shingles], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 4 * len(shingle_sets[a] & shingle_sets[b])
        >= 3 * len(shingle_sets[a] | shingle_sets[b])
    ]
    for (doc_id, _), shingles, component in zip(
        rows, shingle_sets, find_connected_components(len(rows), edges)
    ):
        yield doc_id, len(shingles), smallest_id(
            rows, component
        ), doc_id == smallest_id(rows, component)


def test_sample_matches_reference_sql(spark, medium):
    table = duckdb.read_parquet(table_path(medium, "documents"))
    expected = table.query("documents", NEAR_DUPLICATES_SQL).fetchall()
    assert_same_rows(near_copies(spark, medium), expected)


def test_handles_edge_cases_short_texts_and_threshold_boundary(spark):
    words = [f"w{n}" for n in range(104)]
    rows = [
        *EDGE_CASE_ROWS,
        *[
            (10, "Two  WORDS"),
            (11, "two\vwords"),
            (12, "words two"),
            (13, "É"),
            (14, "é"),
        ],
        *[
            (20, " ".join(words)),
            (21, " ".join(words[:79])),
            (22, " ".join(words[26:])),
        ],
        *[
            (30, "a new start " + VERY_LONG_TEXT),
            (None, generate_text(5, 30) + " more"),
            (10, generate_text(9, 20)),
        ],
    ]
    assert_same_rows(
        mark_near_duplicates(make_documents_df(spark, rows)), brute_force(rows)
    )


def test_finds_all_matches_in_large_buckets_spanning_many_tiles(spark):
    rng = random.Random(1)
    base_words = generate_text(1, 120).split()

    def generate_variant():
        return " ".join(
            f"x{rng.randrange(3)}" if rng.random() < 0.04 else w for w in base_words
        )

    texts = [generate_variant() for _ in range(150)]
    texts += [
        f"{generate_text(2, 100)} {generate_text(n, rng.randint(10, 30))}"
        for n in range(100, 160)
    ]
    texts += [
        " ".join(generate_text(3, 500).split()[start : start + 100])
        for start in range(0, 400, 12)
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    assert_same_rows(
        mark_near_duplicates(make_documents_df(spark, rows), block_sets=16),
        brute_force(rows),
    )


def test_keeps_one_complete_row_per_duplicate_group(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    docs = make_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (9, generate_text(5, 30) + " end"),
            (None, generate_text(5, 30)),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df, make_documents_df(spark, dict.fromkeys(EDGE_CASE_ROWS))
    )


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_early_stopping_matches_minimum_of_per_element_signatures():
    elements = arrays.mix64(np.arange(1, 301, dtype=np.uint64))
    element_signatures = compute_signatures(elements, np.arange(301), 64)
    assert (np.sort(element_signatures >> 40, axis=1) == np.arange(64)).all()
    set_signatures = compute_signatures(elements, np.array([0, 3, 300]), 64)
    assert (
        set_signatures
        == [element_signatures[:3].min(axis=0), element_signatures[3:].min(axis=0)]
    ).all()


def test_signatures_estimate_similarity_with_less_variance_than_independent_hashes():
    unions = arrays.mix64(np.arange(1, 40_001, dtype=np.uint64)).reshape(-1, 40)
    offsets = np.arange(len(unions) + 1) * 30
    left, right = (
        compute_signatures(s.ravel(), offsets, 128)
        for s in (unions[:, :30], unions[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.25 / 128


def test_finds_connected_components_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 7)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    chain = random.Random(2).sample(range(100), 100)
    edges = [*pairwise(chain), *((999, n) for n in range(500, 600)), (700, 700)]
    edges_df = make_df(
        session, record(a=LONG, b=LONG), [{"a": a, "b": b} for a, b in edges]
    )
    expected = [(n, 0) for n in range(1, 100)] + [
        (n, 500) for n in [*range(501, 600), 999]
    ]
    assert_same_rows(connected_components(edges_df.repartition(7)), expected)


def test_salted_join_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 8)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = session.range(4_000).selectExpr(
        "id", "if(id < 3, nullif(id, 0), 7) AS pivot"
    )
    lookup_df = session.range(2, 9).selectExpr("id AS pivot", "-id AS value")
    joined_df = joins.salted_join(
        skewed_df, lookup_df, "pivot", spread="id", how="left"
    )
    actual = joined_df.selectExpr(
        "id", "value", "spark_partition_id() AS task"
    ).collect()
    expected = [(0, None), (1, None), (2, -2), *((n, -7) for n in range(3, 4_000))]
    assert_same_rows([row[:2] for row in actual], expected)
    assert np.bincount([row.task for row in actual]).max() < len(actual) / 3
