"""A NumPy bidirectional LSTM for batched sequence labelling."""

from typing import NamedTuple

import numpy as np

from curbside.llm import arrays
from curbside.llm.arrays import SparseRows
from curbside.llm.fitting import sigmoid

Weights = dict[str, np.ndarray]

_DIRECTIONS = ("forward", "backward")


class Sequences(NamedTuple):
    """A sequence batch with sparse features to embed (``bags``) and dense ones (``measures``)."""

    offsets: np.ndarray
    bags: dict[str, SparseRows]
    measures: np.ndarray


class _DirectionalPass:
    """A batched LSTM pass in one direction that caches activations for backpropagation."""

    def __init__(
        self, weights: Weights, direction: str, inputs: np.ndarray, offsets: np.ndarray
    ):
        self._order, step_offsets = arrays.time_major_order(offsets)
        if direction == "backward":
            endpoint_sums = (offsets[:-1] + offsets[1:] - 1).repeat(np.diff(offsets))
            self._order = endpoint_sums[self._order] - self._order
        self._steps = [
            (
                slice(start, stop),
                slice(prev_start, prev_start + stop - start) if start else None,
            )
            for prev_start, start, stop in zip(
                [0, *step_offsets], step_offsets, step_offsets[1:]
            )
        ]
        self._from_input = weights[direction]
        self._from_state = weights[f"{direction} state"]
        self._inputs, hidden_size = inputs[self._order], len(self._from_state)
        # Gate order: input, forget, output, candidate cell state.
        self._gates = (self._inputs @ self._from_input).reshape(-1, 4, hidden_size)
        self._memory, self._states = np.zeros(
            (2, len(inputs), hidden_size), inputs.dtype
        )
        for curr, prev in self._steps:
            gates = self._gates[curr]
            if prev:
                gates += (self._states[prev] @ self._from_state).reshape(gates.shape)
            np.tanh(gates, out=gates)
            gates[:, :3] = (gates[:, :3] + 1) / 2
            retained_cell = gates[:, 1] * self._memory[prev] if prev else 0
            self._memory[curr] = retained_cell + gates[:, 0] * gates[:, 3]
            self._states[curr] = gates[:, 2] * np.tanh(self._memory[curr])

    def states(self) -> np.ndarray:
        return self._in_given_order(self._states)

    def backward(
        self, grad_state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the gradients with respect to the inputs, input weights and recurrent weights."""
        grad_state = grad_state[self._order]
        grad_cell = np.zeros_like(self._memory)
        cell_tanh = np.tanh(self._memory)
        prev_states = np.zeros_like(self._states)
        grad_gates = 2 * self._gates * (1 - self._gates)
        grad_gates[:, 3] = 1 - self._gates[:, 3] ** 2
        for curr, prev in reversed(self._steps):
            gates = self._gates[curr]
            grad_step = grad_gates[curr]
            grad_cell_total = grad_cell[curr] + grad_state[curr] * gates[:, 2] * (
                1 - cell_tanh[curr] ** 2
            )
            grad_step[:, 0] *= grad_cell_total * gates[:, 3]
            grad_step[:, 1] *= grad_cell_total * self._memory[prev] if prev else 0
            grad_step[:, 2] *= grad_state[curr] * cell_tanh[curr]
            grad_step[:, 3] *= grad_cell_total * gates[:, 0]
            if prev:
                grad_cell[prev], prev_states[curr] = (
                    grad_cell_total * gates[:, 1],
                    self._states[prev],
                )
                grad_state[prev] += (
                    grad_step.reshape(len(grad_step), -1) @ self._from_state.T
                )
        grad_flat = grad_gates.reshape(len(grad_gates), self._from_state.shape[1])
        grad_input = self._in_given_order(grad_flat @ self._from_input.T)
        return grad_input, self._inputs.T @ grad_flat, prev_states.T @ grad_flat

    def _in_given_order(self, rows: np.ndarray) -> np.ndarray:
        restored = np.empty_like(rows)
        restored[self._order] = rows
        return restored


def init_weights(
    bag_sizes: dict[str, int], n_dense: int, hidden_size: int, seed: int = 0
) -> Weights:
    """Initialize random weights, using ``hidden_size`` for both embeddings and hidden states."""
    rng = np.random.default_rng(seed)
    shapes = {name: (size, hidden_size) for name, size in bag_sizes.items()} | {
        "output": (2 * hidden_size,)
    }
    for direction in _DIRECTIONS:
        shapes[direction] = (
            len(bag_sizes) * hidden_size + n_dense + 1,
            4 * hidden_size,
        )
        shapes[f"{direction} state"] = (hidden_size, 4 * hidden_size)
    return {
        name: rng.normal(0, 0.1, shape).astype(np.float32)
        for name, shape in shapes.items()
    }


def predict_logits(weights: Weights, batch: Sequences) -> np.ndarray:
    """Return each element's positive-class logit, conditioned on its full sequence."""
    inputs = _embed(weights, batch)
    states = [
        _DirectionalPass(weights, direction, inputs, batch.offsets).states()
        for direction in _DIRECTIONS
    ]
    return np.hstack(states) @ weights["output"]


def compute_gradients(
    weights: Weights, batch: Sequences, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean logistic loss by backpropagation through time."""
    inputs = _embed(weights, batch)
    passes = [
        _DirectionalPass(weights, direction, inputs, batch.offsets)
        for direction in _DIRECTIONS
    ]
    states = np.hstack([lstm_pass.states() for lstm_pass in passes])
    grad_logits = ((sigmoid(states @ weights["output"]) - labels) / len(labels)).astype(
        inputs.dtype
    )
    grads = {"output": grad_logits @ states}
    grad_input_total = 0
    for direction, lstm_pass, w_out in zip(
        _DIRECTIONS, passes, np.split(weights["output"], 2)
    ):
        grad_input, grads[direction], grads[f"{direction} state"] = lstm_pass.backward(
            np.outer(grad_logits, w_out)
        )
        grad_input_total = grad_input_total + grad_input
    for i, (name, bag) in enumerate(batch.bags.items()):
        n_features, embed_dim = weights[name].shape
        dense = np.zeros((len(labels), n_features), inputs.dtype)
        dense[arrays.offsets_to_segment_ids(bag.offsets), bag.columns] = bag.values
        grads[name] = dense.T @ grad_input_total[:, i * embed_dim : (i + 1) * embed_dim]
    return grads


def train(
    weights: Weights,
    batches: list[tuple[Sequences, np.ndarray]],
    steps: int,
    lr: float = 0.02,
) -> None:
    """Update ``weights`` in place using Adam with weight decay and linear learning rate decay."""
    exp_avg = {name: np.zeros_like(values) for name, values in weights.items()}
    exp_avg_sq = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, steps + 1 if batches else 0):
        step_lr = lr * (1 - (step - 1) / steps)
        for name, gradient in compute_gradients(
            weights, *batches[step % len(batches)]
        ).items():
            exp_avg[name] += 0.1 * (gradient - exp_avg[name])
            exp_avg_sq[name] += 0.01 * (gradient**2 - exp_avg_sq[name])
            denom = np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-6
            weights[name] -= step_lr * (
                exp_avg[name] / (1 - 0.9**step) / denom + 0.05 * weights[name]
            )


def _embed(weights: Weights, batch: Sequences) -> np.ndarray:
    dtype = weights["output"].dtype
    embeddings = [
        arrays.segment_sums(
            weights[name][columns] * values[:, None].astype(dtype), offsets
        )
        for name, (offsets, columns, values) in batch.bags.items()
    ]
    return np.hstack(
        [*embeddings, batch.measures, np.ones((len(batch.measures), 1))], dtype=dtype
    )
