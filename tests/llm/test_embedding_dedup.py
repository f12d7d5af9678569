"""Tests for near-duplicate embedding detection against a brute-force all-pairs comparison."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.types import ArrayType

from curbside.llm import embedding_dedup
from curbside.llm.cliques import Cliques
from curbside.llm.embedding_dedup import estimate_link_recall, mark_similar_vectors
from curbside.llm.multi_index import MultiIndex
from curbside.llm.queries import similar_embeddings
from curbside.schemas import DOUBLE, LONG, record
from curbside.sources.snapshots import load_with_inferred_schema
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    find_connected_components,
    smallest_id,
    with_conflicting_columns,
)
from tests.rows import make_df


def make_embeddings_df(spark, rows):
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    schema = record(vec_id=LONG, embedding=ArrayType(DOUBLE))
    return with_conflicting_columns(make_df(spark, schema, records))


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_dedup(rows):
    vectors = l2_normalize(np.array([vector for _, vector in rows]))
    adjacency = vectors @ vectors.T >= 0.9
    for (vec_id, _), links, component in zip(
        rows, adjacency, find_connected_components(len(rows), np.argwhere(adjacency))
    ):
        yield vec_id, links.sum() - 1, smallest_id(
            rows, component
        ), vec_id == smallest_id(rows, component)


def test_sample_matches_brute_force(spark, small):
    rows = (
        load_with_inferred_schema(spark, small, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    assert_same_rows(similar_embeddings(spark, small), brute_force_dedup(rows))


def test_recalls_pairs_just_above_threshold_without_false_positives(spark):
    rng = np.random.default_rng(3)
    base = l2_normalize(rng.normal(size=(4_000, 64)))
    orthogonal = rng.normal(size=(4_000, 64))
    orthogonal = l2_normalize(
        orthogonal - base * np.sum(base * orthogonal, axis=1, keepdims=True)
    )
    cosines = np.tile([[0.9001], [0.8999]], (2_000, 1))
    rows = list(
        enumerate(
            np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal])
        )
    )
    input_df = make_embeddings_df(spark, rows)
    marked_df = mark_similar_vectors(input_df)
    actual = np.array([row.n_links for row in sorted(marked_df.collect())])
    expected = np.array([n_links for _, n_links, *_ in brute_force_dedup(rows)])
    assert (actual <= expected).all() and actual.sum() >= 0.95 * expected.sum() > 0
    assert (
        estimate_link_recall(input_df, marked_df, max_queries=len(rows))
        == actual.sum() / expected.sum()
    )


def generate_decaying_variance_vectors(rng, count, width=64):
    """Generate vectors whose variance decays quickly across principal components."""
    rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(width, width)))[0]
    return (rng.normal(size=(count, width)) / np.arange(1, width + 1)) @ rotation


def test_index_recalls_pairs_at_threshold_for_anisotropic_vectors():
    rng = np.random.default_rng(8)
    base = l2_normalize(generate_decaying_variance_vectors(rng, 4_000))
    orthogonal = generate_decaying_variance_vectors(rng, 4_000)
    orthogonal = l2_normalize(
        orthogonal - base * np.sum(base * orthogonal, axis=1, keepdims=True)
    )
    index = MultiIndex.fit(
        pa.array(base.tolist()), 16, min_cosine=0.9, target_recall=0.97
    )
    base_cells, neighbor_cells = map(
        index.nearest_cells, (base, 0.9 * base + math.sqrt(1 - 0.9**2) * orthogonal)
    )
    assert (
        (base_cells == neighbor_cells[:, :1]) | (neighbor_cells == base_cells[:, :1])
    ).any(axis=1).mean() >= 0.96


def test_link_recall_meets_target_for_anisotropic_vectors(spark):
    input_df = make_embeddings_df(
        spark,
        enumerate(
            generate_decaying_variance_vectors(
                np.random.default_rng(9), 8_000, width=256
            )
        ),
    )
    assert (
        0.97
        <= estimate_link_recall(
            input_df, mark_similar_vectors(input_df), max_queries=8_000
        )
        <= 1
    )


def test_out_of_sample_links_increase_underestimated_probe_count(spark, monkeypatch):
    original_fit = MultiIndex.fit
    monkeypatch.setattr(
        MultiIndex, "fit", lambda *args: replace(original_fit(*args), probes=1)
    )
    rng = np.random.default_rng(10)
    base = rng.normal(size=(2_000, 64))
    input_df = make_embeddings_df(
        spark, enumerate([*base, *(base + 0.4 * rng.normal(size=base.shape))])
    )
    marked_df = mark_similar_vectors(input_df, max_sample=1_000)
    assert 0.96 <= estimate_link_recall(input_df, marked_df, max_queries=4_000) <= 1


def test_probes_needed_returns_minimum_to_find_each_pair():
    rng = np.random.default_rng(11)
    first_codebook, second_codebook, points = (
        rng.normal(size=shape) for shape in ((6, 3), (6, 2), (50, 5))
    )
    index, (left, right) = MultiIndex(
        first_codebook, second_codebook, 36
    ), rng.integers(50, size=(2, 300))
    cells = index.nearest_cells(points)
    cell_matches = (cells[left] == cells[right, :1]) | (cells[right] == cells[left, :1])
    assert (
        index.probes_needed(points, points, left, right)
        == cell_matches.argmax(axis=1) + 1
    ).all()


def test_counts_links_once_in_cluster_spanning_many_cells_and_tiles(spark):
    rng = np.random.default_rng(4)
    cluster = 1 + 0.3 * rng.normal(size=(300, 8))
    rows = list(
        enumerate(
            np.vstack([cluster, cluster[:20], cluster[:5], rng.normal(size=(300, 8))])
        )
    )
    marked_df = mark_similar_vectors(
        make_embeddings_df(spark, rows), target_recall=1, block_vectors=32
    )
    assert_same_rows(marked_df, brute_force_dedup(rows))


def test_counts_links_in_dense_cluster_exactly_without_tiling(spark, monkeypatch):
    tile_dfs = []
    original_tiles = embedding_dedup._tiles

    def capture_tiles(*args):
        tile_dfs.append(original_tiles(*args))
        return tile_dfs[-1]

    monkeypatch.setattr(embedding_dedup, "_tiles", capture_tiles)
    rng = np.random.default_rng(6)
    cluster = 1 + 0.02 * rng.normal(size=(800, 8))
    outliers = 1 + 0.5 * rng.normal(size=(6, 8))
    rows = list(enumerate(np.vstack([cluster, cluster[:9], outliers])))
    marked_df = mark_similar_vectors(
        make_embeddings_df(spark, rows), target_recall=1, block_vectors=8
    )
    assert_same_rows(marked_df, brute_force_dedup(rows))
    assert tile_dfs[0].count() < 4 * len(rows)


@pytest.mark.parametrize("min_cosine", [0.0, 0.9, 0.99])
def test_all_pairs_in_clique_meet_cosine_threshold(min_cosine):
    rng = np.random.default_rng(7)
    noise = 2 * math.acos(min_cosine) * rng.random((900, 1)) * rng.normal(size=(900, 3))
    points = rng.normal(size=(3, 3)).repeat(300, axis=0) + noise
    vectors = pa.array([*points.tolist(), [*points[0], 0.0]])
    *clique_ids, wrong_dim_clique_id = (
        Cliques.fit(vectors, min_cosine).assign(vectors).to_numpy(False)
    )
    same_clique = np.equal.outer(clique_ids, clique_ids)
    assert np.isnan(wrong_dim_clique_id) and same_clique.sum() > 10 * len(points)
    assert (l2_normalize(points) @ l2_normalize(points).T)[
        same_clique
    ].min() >= min_cosine


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    singleton_rows = [
        *enumerate(invalid_vectors * 2),
        (12, [1.0, 0.0, 0.0]),
        (13, [-1.0, 0.0]),
    ]
    similar_rows = [
        (21, [1.0, 0.0]),
        (21, [1.0, -0.0]),
        (None, [1e-300, 0.0]),
        (20, [1e300, 1e299]),
    ]
    high_dim_rows = [(30, [1.0] * 50_000), (31, [2.0] * 50_000)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in singleton_rows]
    expected += [(vec_id, 3, 20, vec_id == 20) for vec_id, _ in similar_rows]
    expected += [(30, 1, 30, True), (31, 1, 30, False)]
    assert_same_rows(
        mark_similar_vectors(
            make_embeddings_df(spark, singleton_rows + similar_rows + high_dim_rows)
        ),
        expected,
    )


def test_empty_input_returns_empty_result(spark):
    assert mark_similar_vectors(make_embeddings_df(spark, [])).isEmpty()


@pytest.mark.parametrize("probes", [1, 4, 36])
def test_probes_cells_in_order_of_distance(probes):
    rng = np.random.default_rng(5)
    first_codebook, second_codebook, points = (
        rng.normal(size=shape) for shape in ((6, 3), (6, 2), (50, 5))
    )
    centroids = np.array(
        [[*left, *right] for left in first_codebook for right in second_codebook]
    )
    expected_order = np.linalg.norm(points[:, None] - centroids, axis=2).argsort(axis=1)
    assert (
        MultiIndex(first_codebook, second_codebook, probes).nearest_cells(points)
        == expected_order[:, :probes]
    ).all()
