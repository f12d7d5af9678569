"""Shared training utilities for small models: bounded sampling, optimization and calibration."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.expressions import sanitize_text
from curbside.workspace import materialize

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by lowest hash of the unique ``key``. Scans ``df`` twice."""
    hash_range = 1 << 48
    key_hash = F.pmod(F.xxhash64(key), F.lit(hash_range))
    # Prefilter with a generous margin so the single task that sorts by hash receives few rows.
    candidates_df = df.filter(
        key_hash / hash_range < (2 * max_rows + 100) / max(df.count(), 1)
    )
    return candidates_df.orderBy(key_hash, key).limit(max_rows)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_ids: int
) -> DataFrame:
    """Return (doc_id, label, text) for up to ``max_ids`` labelled documents, sampled by id hash.

    Null labels and labels without a matching document are ignored. Duplicate ids are reduced to
    one row with the maximum label and the maximum text in byte order.
    """
    valid_labels_df = labels.select(
        "doc_id", F.col(label_col).cast("double").alias("label")
    ).dropna()
    deduped_df = valid_labels_df.groupBy("doc_id").agg(F.max("label").alias("label"))
    matched_df = materialize(
        deduped_df.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_df = F.broadcast(bounded_sample(matched_df, "doc_id", max_ids))
    texts_df = docs.select("doc_id", "text").join(sampled_df, "doc_id")
    return texts_df.groupBy("doc_id", "label").agg(F.max(sanitize_text()).alias("text"))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    objective: Objective, initial_point: np.ndarray, max_steps: int = 100
) -> np.ndarray:
    """Minimize a smooth function with L-BFGS. ``objective`` returns its value and gradient."""
    point, (value, gradient) = initial_point, objective(initial_point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        for _ in range(40):
            new_value, new_gradient = objective(point + direction)
            if new_value <= value + 1e-4 * gradient @ direction:
                break
            direction /= 2
        if not value - new_value > 1e-7 * abs(value):
            break
        if direction @ (new_gradient - gradient) > 0:
            history.append((direction, new_gradient - gradient))
        point = point + direction
        value = new_value
        gradient = new_gradient
    return point


class Calibration(NamedTuple):
    """Platt scaling: a logistic curve that maps raw scores to probabilities."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit on scores of held-out examples that the scoring model was not trained on."""
        num_positive = np.count_nonzero(labels)
        num_negative = np.count_nonzero(labels == 0)
        targets = np.where(
            labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
        )

        def log_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            logits = params[0] * scores + params[1]
            errors = sigmoid(logits) - targets
            loss = np.sum(np.logaddexp(0, logits) - targets * logits)
            return loss, np.array([errors @ scores, errors.sum()])

        return cls(*minimize(log_loss, np.zeros(2)).tolist())

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.intercept)
