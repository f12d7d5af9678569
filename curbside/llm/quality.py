"""A quality classifier: ordinal cumulative-link regression on hashed text features.

All grades share one weight vector w and differ only in their ordered thresholds:
P(grade > grade_k) = sigmoid(w . x - threshold_k). With two grades this is logistic regression.

Executors vectorize a bounded sample of the rated documents, and the weights are fitted on the
driver. The weights are broadcast, so scoring takes a single pass without a shuffle.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm import arrays
from curbside.llm.arrays import SPARSE_VECTOR, SparseRows
from curbside.llm.batches import make_batch_udf
from curbside.llm.expressions import sanitize_text
from curbside.llm.fitting import labelled_sample, minimize, sigmoid
from curbside.llm.strings import Characters, code_points_in, hash_strings, split_words

PREDICTION_SCHEMA = "struct<expected_grade: double, above: array<double>>"


@dataclass(frozen=True)
class TextHasher:
    """Hashes three features of every word into ``dimensions`` columns.

    The features are the lowercased word, its shape (``Aa,`` for ``Hello,``), and whether it
    repeats each of the two preceding words. Values are the square root of the feature count
    divided by the word count, so that text length does not determine the grade.
    """

    dimensions: int = 1 << 15

    def features(self, texts: pa.Array) -> SparseRows:
        words = split_words(texts)
        row_ids = arrays.offsets_to_segment_ids(words.offsets)
        repeat_flags = np.zeros(len(row_ids), np.int64)
        for lag in (1, 2):
            is_repeat = (words.codes[lag:] == words.codes[:-lag]) & (
                row_ids[lag:] == row_ids[:-lag]
            )
            repeat_flags[lag:] += lag * is_repeat
        hashes = hash_strings(pc.utf8_lower(words.distinct)), _hash_word_shapes(
            words.distinct
        )
        # The first four columns are reserved for the repetition features.
        columns = [
            (4 + h % (self.dimensions - 4)).view(np.int64)[words.codes] for h in hashes
        ]
        counts = SparseRows.counting(
            np.tile(row_ids, 3), np.hstack([repeat_flags, *columns]), len(texts)
        )
        lengths = np.diff(words.offsets).repeat(np.diff(counts.offsets))
        return counts._replace(values=np.sqrt(counts.values / lengths))

    def vectors(self, texts: pa.Array) -> pa.Array:
        return self.features(texts).to_arrow()


@dataclass(frozen=True)
class QualityModel:
    """An ordinal model with ascending ``grades``, separated by thresholds on one linear score."""

    hasher: TextHasher
    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def grade(self, texts: pa.Array) -> pa.Array:
        """Predict each text's expected grade and P(grade > g) for every grade g but the highest."""
        features = self.hasher.features(texts)
        prob_above = sigmoid(features.dot(self.weights)[:, None] - self.thresholds)
        prob_above[np.diff(features.offsets) == 0] = 0
        expected = self.grades[0] + prob_above @ np.diff(self.grades)
        return arrays.to_struct(
            expected_grade=expected, above=arrays.matrix_to_lists(prob_above)
        )


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    rating_column: str = "quality",
    max_examples: int = 8_000,
    penalty: float = 0.1,
    hasher: TextHasher = TextHasher(),
) -> QualityModel:
    """Train on the full text of at most ``max_examples`` rated documents, sampled by ID hash.

    Grades can be any numeric values. Null ratings and ratings with no matching document are
    ignored. Ratings are deduplicated by ID, keeping the highest. If there are no ratings, the
    model's only grade is 0.
    """
    sample_df = labelled_sample(docs, ratings, rating_column, max_examples)
    vectorize_udf = make_batch_udf(
        docs.sparkSession, TextHasher.vectors, hasher, SPARSE_VECTOR
    )
    vectors_df = sample_df.select(
        "doc_id", "label", vectorize_udf(F.col("text")).alias("vector")
    )
    examples = vectors_df.toArrow().sort_by("doc_id")
    grades, levels = np.unique(examples["label"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        single_grade = grades if len(grades) else np.zeros(1)
        return QualityModel(
            hasher, single_grade, np.zeros(hasher.dimensions), np.zeros(0)
        )
    features = SparseRows.from_arrow(examples["vector"].combine_chunks())
    return QualityModel(
        hasher, grades, *fit_ordinal(features, levels, hasher.dimensions, penalty)
    )


def grade_quality(
    docs: DataFrame, model: QualityModel, min_grade: float | None = None
) -> DataFrame:
    """Return doc_id, expected_grade and tail_probability for each input row.

    The tail probability is P(grade >= ``min_grade``). ``min_grade`` defaults to the middle grade,
    or the higher of the two middle grades. Null, empty or blank texts get the lowest grade with
    probability 1. Scoring uses only ``text``, without truncation. Empty input returns an empty
    DataFrame.
    """
    predictions_df = docs.select("doc_id", _predict_grades(docs, model).alias("graded"))
    tail_prob = _tail_probability(F.col("graded"), model, min_grade)
    return predictions_df.select(
        "doc_id", "graded.expected_grade", tail_prob.alias("tail_probability")
    )


def keep_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: float | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Filter to rows with a tail probability of at least ``min_probability``; keep all columns."""
    return docs.filter(
        _tail_probability(_predict_grades(docs, model), model, min_grade)
        >= min_probability
    )


def fit_ordinal(
    features: SparseRows, levels: np.ndarray, dimensions: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and ordered thresholds by maximum likelihood, with an L2 penalty on the weights.

    The thresholds are parameterized as the first threshold and the log gaps to keep them ordered.
    """
    n_thresholds = levels.max()
    nnz_per_row = np.diff(features.offsets)

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        increments = np.append(
            params[dimensions], np.exp(params[dimensions + 1 :].clip(max=10))
        )
        return params[:dimensions], increments.cumsum()

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack(params)
        bounds = np.hstack([-np.inf, thresholds, np.inf])
        scores = features.dot(weights)
        prob_ge = sigmoid(scores - bounds[levels])
        prob_gt = sigmoid(scores - bounds[levels + 1])
        likelihood = np.maximum(prob_ge - prob_gt, 1e-300)
        lower = prob_ge * (1 - prob_ge) / likelihood
        upper = prob_gt * (1 - prob_gt) / likelihood
        grad_terms = features.values * (upper - lower).repeat(nnz_per_row)
        weight_grad = (
            np.bincount(features.columns, grad_terms, dimensions) + penalty * weights
        )
        threshold_grad = (
            np.bincount(levels, lower)[1:] - np.bincount(levels, upper)[:-1]
        )
        increment_grad = threshold_grad[::-1].cumsum()[::-1] * np.append(
            1, np.diff(thresholds)
        )
        loss = penalty * weights @ weights / 2 - np.log(likelihood).sum()
        return loss, np.append(weight_grad, increment_grad)

    return unpack(minimize(objective, np.zeros(dimensions + n_thresholds)))


def _predict_grades(docs: DataFrame, model: QualityModel) -> Column:
    return make_batch_udf(
        docs.sparkSession, QualityModel.grade, model, PREDICTION_SCHEMA
    )(sanitize_text())


def _tail_probability(
    prediction: Column, model: QualityModel, min_grade: float | None
) -> Column:
    grade_index = (
        len(model.grades) // 2
        if min_grade is None
        else np.sum(model.grades < min_grade)
    )
    tail_probs = F.concat(F.array(F.lit(1.0)), prediction["above"], F.array(F.lit(0.0)))
    return tail_probs[int(grade_index)]


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash each word's shape, collapsing each uppercase, lowercase or digit run to one symbol."""
    characters = Characters(words)
    symbols = _shape_symbol_table().take(characters.codes)
    is_run_start = np.ones(len(symbols), bool)
    is_run_start[1:] = (symbols[1:] != symbols[:-1]) | ~np.isin(
        symbols[1:], list(b"Aa0")
    )
    is_run_start[characters.offsets[:-1]] = True
    offsets = arrays.lengths_to_offsets(is_run_start)[characters.offsets]
    positions = arrays.concat_ranges(
        np.zeros(len(words), np.int64), np.diff(offsets)
    ).view(np.uint64)
    return arrays.segment_sums(
        arrays.combine_hashes(positions, symbols[is_run_start]), offsets
    )


@cache
def _shape_symbol_table() -> np.ndarray:
    class_masks = [
        code_points_in(pattern) for pattern in (r"\p{Lu}", r"[\p{L}\p{M}]", r"\p{N}")
    ]
    return np.select(class_masks, list(b"Aa0"), np.arange(len(class_masks[0]))).astype(
        np.uint32
    )
