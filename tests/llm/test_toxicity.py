"""Tests for toxicity scoring and the block-max index. All insults are synthetic."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbside.llm.arrays import SparseRows, lengths_to_offsets
from curbside.llm.block_max import BlockMaxIndex
from curbside.llm.queries import toxicity_scores
from curbside.llm.toxicity import score_toxicity, train_toxicity_model
from curbside.sources.snapshots import load_with_inferred_schema
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_labels_df,
    generate_text,
)

INSULTS = ["grobwit", "zibberfool", "drenchgoblin"]


def to_sparse_rows(matrix):
    mask = matrix > 0
    return SparseRows(
        lengths_to_offsets(mask.sum(axis=1)), np.nonzero(mask)[1], matrix[mask]
    )


def test_held_out_scores_are_accurate_and_calibrated(spark, medium):
    labels = load_with_inferred_schema(spark, medium, "labels")
    rows = (
        toxicity_scores(spark, medium)
        .where("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    scores = rows.score.to_numpy()
    is_toxic = rows.toxic.to_numpy() == 1
    assert (rows.predicted == (scores >= 0.5)).all() and (
        rows.predicted == is_toxic
    ).mean() >= 0.93
    assert np.mean((scores - is_toxic) ** 2) <= 0.5 * is_toxic.var()


def test_scores_include_evidence_and_edge_cases_are_non_toxic(spark):
    labels = [(n, int(n % 4 == 0)) for n in range(100, 300)]
    examples = [
        (n, generate_text(n, 40) + f" {INSULTS[n % 3]}" * 2 * is_toxic)
        for n, is_toxic in labels
    ]
    toxic_doc = (9, generate_text(9, 40) + " GROBWIT,grobwit!")
    docs = make_documents_df(spark, [*EDGE_CASE_ROWS, toxic_doc, *examples])
    edge_case_labels = [(1, 0), (5, 0), (5, 0), (4, None), (None, 1), (999, 1)]
    model = train_toxicity_model(
        docs, make_labels_df(spark, "toxic", labels + edge_case_labels)
    )

    scored_df = score_toxicity(
        make_documents_df(spark, [*EDGE_CASE_ROWS, toxic_doc]), model
    )
    expected = [(doc_id, False) for doc_id, _ in EDGE_CASE_ROWS] + [(9, True)]
    assert_same_rows(scored_df.select("doc_id", F.col("score") >= 0.5), expected)
    toxic_row = scored_df.where("doc_id = 9").first()
    assert "grobwit" in toxic_row.terms and len(toxic_row.evidence) == 3
    assert all(
        neighbor.toxic and "grobwit" in dict(examples)[neighbor.doc_id]
        for neighbor in toxic_row.evidence
    )
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()


def test_detecting_inflected_insult_requires_multiple_examples(spark):
    def generate_inflected_text(seed, stem):
        return generate_text(seed, 40) + "".join(
            f" {stem}{seed}{suffix}" for suffix in "abcde"
        )

    texts = [generate_text(n, 40) + " grobwit" * (n < 30) for n in range(300)]
    texts += [
        generate_inflected_text(300, "zibber"),
        generate_inflected_text(301, "zibber"),
        generate_inflected_text(302, "harbour"),
    ]
    labels = [(n, int(n < 30 or n >= 300)) for n in range(len(texts))]
    model = train_toxicity_model(
        make_documents_df(spark, enumerate(texts)),
        make_labels_df(spark, "toxic", labels),
    )
    unseen_df = make_documents_df(
        spark,
        [
            (1, generate_inflected_text(400, "Zibber")),
            (2, generate_inflected_text(401, "harbour")),
        ],
    )
    actual_df = score_toxicity(unseen_df, model).select("doc_id", F.col("score") >= 0.5)
    assert_same_rows(actual_df, [(1, True), (2, False)])


def test_retains_all_predictive_terms_in_large_vocabulary(spark):
    # Generate 1,500 synthetic insults, each with two unique stems.
    insults = ["".join(prefix) + "wump" for prefix in product("jkqvwxz", repeat=4)][
        :1_500
    ]
    toxic_texts = [
        " ".join(insults[start : start + 10]) for start in range(0, len(insults), 10)
    ]
    texts = toxic_texts * 8 + [generate_text(n, 40) for n in range(3_000)]
    docs = make_documents_df(
        spark, [(n, f"{text} {generate_text(n, 5)}") for n, text in enumerate(texts)]
    )
    labels = [(n, int(n < 8 * len(toxic_texts))) for n in range(len(texts))]
    model = train_toxicity_model(docs, make_labels_df(spark, "toxic", labels))
    scored_rows = score_toxicity(
        make_documents_df(spark, enumerate(toxic_texts)), model
    ).collect()
    assert sum(row.score >= 0.5 for row in scored_rows) == len(toxic_texts)
    assert len({term for row in scored_rows for term in row.terms}) == 3 * len(insults)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_scores_are_zero_without_training_examples(spark, rows):
    docs = make_documents_df(spark, rows)
    scored_df = score_toxicity(
        docs, train_toxicity_model(docs, make_labels_df(spark, "toxic", []))
    )
    assert [row.score for row in scored_df.collect()] == [0] * len(rows)


@pytest.mark.parametrize("block_rows", [1, 8, 1000])
def test_index_returns_exact_top_k_with_stable_tie_breaking(block_rows):
    rng = np.random.default_rng(3)
    matrix = rng.integers(1, 4, (540, 30)) * (rng.random((540, 30)) < 0.1) / 4
    index = BlockMaxIndex(to_sparse_rows(matrix[:500]), 30, block_rows)
    queries = matrix[500:]
    for query_id, dot_products in enumerate(queries @ matrix[:500].T):
        expected_ids = np.argsort(-dot_products, kind="stable")[
            : min(7, np.count_nonzero(dot_products))
        ]
        row_ids, scores = index.search(*to_sparse_rows(queries).row(query_id), 7)
        assert (
            row_ids.tolist() == expected_ids.tolist()
            and scores.tolist() == dot_products[expected_ids].tolist()
        )


def test_search_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = BlockMaxIndex(
        to_sparse_rows(np.arange(1.0, 1001)[:, None]), 1, block_rows=10
    )
    scored_runs = []
    original_score = index._score

    def score_spy(runs, *args):
        scored_runs.extend(runs)
        return original_score(runs, *args)

    monkeypatch.setattr(index, "_score", score_spy)
    assert index.search(np.array([0]), np.array([1.0]), 2)[0].tolist() == [999, 998]
    assert len(scored_runs) <= 4
