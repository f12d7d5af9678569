"""Tests for the ordinal quality model: held-out accuracy, multiple grades and edge cases."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbside.llm.arrays import SparseRows
from curbside.llm.quality import (
    QualityModel,
    fit_ordinal,
    grade_quality,
    keep_quality,
    train_quality_model,
)
from curbside.llm.queries import quality_grades
from curbside.sources.snapshots import load_with_inferred_schema
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_labels_df,
    generate_text,
)

GRADES = (1, 3, 5)


def generate_text_for_grade(seed: int, grade: int) -> str:
    """Generate text with more injected noise for lower grades."""
    words = generate_text(seed, 40).split()
    return " ".join(word + "$$$" * (n % 4 >= grade - 1) for n, word in enumerate(words))


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    labels = [(n, GRADES[n % 3]) for n in range(100, 250)]
    docs = make_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            *((n, generate_text_for_grade(n, grade)) for n, grade in labels),
        ],
    )
    edge_case_labels = [(1, 1), (5, 1), (5, 5), (4, None), (None, 9), (999, 9)]
    return train_quality_model(
        docs,
        make_labels_df(spark, "quality", labels + edge_case_labels),
        max_examples=120,
    )


def test_classifies_held_out_documents_accurately(spark, medium):
    labeled_df = quality_grades(spark, medium).join(
        load_with_inferred_schema(spark, medium, "labels"), "doc_id"
    )
    is_correct = (F.col("kept").cast("int") == F.col("quality")).cast("int")
    assert labeled_df.filter("held_out").agg(F.avg(is_correct)).first()[0] >= 0.97


def test_three_grades_share_weights_and_have_ordered_thresholds(spark, model):
    assert (
        model.grades.tolist() == list(GRADES)
        and model.thresholds[0] < model.thresholds[1]
    )
    docs = make_documents_df(
        spark, [(grade, generate_text_for_grade(grade, grade)) for grade in GRADES]
    )
    graded_df = grade_quality(docs, model, min_grade=4)
    actual_df = graded_df.select(
        "doc_id", F.round("expected_grade"), F.round("tail_probability")
    )
    assert_same_rows(actual_df, [(1, 1.0, 0.0), (3, 3.0, 0.0), (5, 5.0, 1.0)])
    assert_same_rows(keep_quality(docs, model), docs.filter("doc_id >= 3"))


def test_fit_ordinal_recovers_true_parameters():
    rng = np.random.default_rng(2)
    num_samples = 20_000
    inputs = rng.normal(size=(num_samples, 2))
    weights = [1.5, -0.5]
    thresholds = [-1.0, 0.3, 2.0]
    levels = np.searchsorted(
        thresholds, inputs @ weights + rng.logistic(size=num_samples)
    )
    features = SparseRows(
        2 * np.arange(num_samples + 1), np.tile([0, 1], num_samples), inputs.ravel()
    )
    fitted_params = np.hstack(fit_ordinal(features, levels, 2, penalty=0.1))
    assert fitted_params == pytest.approx(weights + thresholds, abs=0.06)


def test_blank_texts_get_lowest_grade_and_other_edge_cases_pass_filter(spark, model):
    docs = make_documents_df(spark, EDGE_CASE_ROWS[:-1])
    blank_df = grade_quality(docs, model).filter("doc_id <= 3")
    assert_same_rows(blank_df, [(n, 1.0, 0.0) for n in (1, 2, 3)])
    assert_same_rows(
        keep_quality(docs, model), make_documents_df(spark, EDGE_CASE_ROWS[3:-1])
    )
    assert grade_quality(make_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize("ratings", [[], [(5, 1)]])
def test_keeps_all_rows_with_fewer_than_two_grades(spark, ratings):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    untrained_model = train_quality_model(
        docs, make_labels_df(spark, "quality", ratings)
    )
    assert keep_quality(docs, untrained_model).count() == len(EDGE_CASE_ROWS)
