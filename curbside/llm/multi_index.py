"""An inverted multi-index (Babenko and Lempitsky, 2012) over L2-normalized vectors."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from curbside.llm import arrays

_KMEANS_STEPS = 10
_TRIAL_PAIRS = 4_000
_DISTANCE_BATCH_SIZE = 1 << 21
# Cells whose distances differ only by rounding error may be probed in either order.
_TIE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MultiIndex:
    """An index with one codebook per vector half. Each pair of centroids defines a grid cell."""

    first: np.ndarray
    second: np.ndarray
    probes: int = 1

    @classmethod
    def fit(
        cls, sample: pa.Array, n_centroids: int, min_cosine: float, target_recall: float
    ) -> "MultiIndex":
        """Fit the codebooks and find the fewest probes that meet ``target_recall`` on trial pairs.

        A trial pair is a sample vector and a synthetic neighbour with cosine similarity exactly
        ``min_cosine``. The target must be met separately for perturbations in random directions
        and along differences of sample vectors. The latter cross more cells when a few directions
        account for most of the variance. Real pairs can be harder than both; use ``reaching`` to
        increase the probe count for them.
        """
        rng = np.random.default_rng(0)
        modal_length = np.bincount(sample.value_lengths().to_numpy()).argmax()
        points = to_unit_vectors(sample, max(2, modal_length))
        halves = np.array_split(points, 2, axis=1)
        index = cls(*(_kmeans(half, n_centroids, rng) for half in halves))

        anchors, sample_a, sample_b = points[
            rng.integers(len(points), size=(3, _TRIAL_PAIRS))
        ]
        for noise in (rng.standard_normal(anchors.shape), sample_a - sample_b):
            orthogonal = _l2_normalize(
                noise - anchors * np.sum(noise * anchors, axis=1, keepdims=True)
            )
            neighbours = min_cosine * anchors + np.sqrt(1 - min_cosine**2) * orthogonal
            valid_ids = np.flatnonzero(orthogonal.any(axis=1))
            required_probes = index.probes_needed(
                anchors, neighbours, valid_ids, valid_ids
            )
            index = index.reaching(target_recall, required_probes)
        return index

    def reaching(
        self,
        target_recall: float,
        required_probes: np.ndarray,
        weights: np.ndarray | None = None,
    ) -> "MultiIndex":
        """Return a copy with ``probes`` increased, if necessary, to meet ``target_recall``.

        ``required_probes`` holds the number of probes needed to find each pair.
        """
        cumulative_hits = np.cumsum(np.bincount(required_probes, weights, minlength=1))
        min_probes = np.searchsorted(
            cumulative_hits, min(target_recall, 1) * cumulative_hits[-1]
        )
        return replace(self, probes=max(self.probes, int(min_probes)))

    def probes_needed(
        self,
        points: np.ndarray,
        neighbours: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Return the probes needed for either vector of each pair to reach the other's cell.

        Pairs are formed element-wise from ``points[left]`` and ``neighbours[right]``.
        """
        single_probe = replace(self, probes=1)
        forward_ranks = self._ranks(
            points, left, single_probe.nearest_cells(neighbours)[right, 0]
        )
        reverse_ranks = self._ranks(
            neighbours, right, single_probe.nearest_cells(points)[left, 0]
        )
        return np.minimum(forward_ranks, reverse_ranks)

    @property
    def width(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def probe(self, vectors: pa.Array) -> pa.Array:
        """Return the cells to search for each vector, starting with the cell it is stored in."""
        return arrays.matrix_to_lists(
            self.nearest_cells(to_unit_vectors(vectors, self.width))
        )

    def nearest_cells(self, points: np.ndarray) -> np.ndarray:
        """Return each point's ``probes`` nearest cells in order, by multi-sequence traversal.

        With both codebooks sorted by distance, the next nearest cell is always on the frontier,
        which pairs each first-half centroid with its next unvisited second-half centroid.
        """
        depth = min(self.probes, len(self.first))
        left, right = np.array_split(points, 2, axis=1)
        rows, row_distances = _find_nearest_centroids(left, self.first, depth)
        columns, column_distances = _find_nearest_centroids(right, self.second, depth)
        column_distances = np.pad(
            column_distances, ((0, 0), (0, 1)), constant_values=np.inf
        )
        frontier = row_distances + column_distances[:, :1]
        cursors = np.zeros_like(rows)
        cells = np.empty((len(points), self.probes), np.int64)
        point_ids = np.arange(len(points))
        for step in range(self.probes):
            row = frontier.argmin(axis=1)
            column = cursors[point_ids, row]
            cells[:, step] = (
                rows[point_ids, row] * len(self.second) + columns[point_ids, column]
            )
            cursors[point_ids, row] += 1
            frontier[point_ids, row] = (
                row_distances[point_ids, row] + column_distances[point_ids, column + 1]
            )
        return cells

    def _ranks(
        self, points: np.ndarray, query_ids: np.ndarray, cells: np.ndarray
    ) -> np.ndarray:
        """Count the cells at least as close to ``points[query_ids[i]]`` as ``cells[i]`` is."""
        ranks = np.empty(len(cells), np.int64)
        order = np.argsort(query_ids)
        offsets = arrays.run_offsets(query_ids[order])
        half_dim = self.first.shape[1]
        row_sq_norms = np.sum(self.first**2, axis=1)
        column_sq_norms = np.sum(self.second**2, axis=1)
        for start, stop in zip(offsets[:-1], offsets[1:]):
            point = points[query_ids[order[start]]]
            positions = order[start:stop]
            row_dists = row_sq_norms - 2 * (self.first @ point[:half_dim])
            col_dists = column_sq_norms - 2 * (self.second @ point[half_dim:])
            targets, inverse = np.unique(cells[positions], return_inverse=True)
            cutoffs = (
                row_dists[targets // len(col_dists)]
                + col_dists[targets % len(col_dists)]
                + _TIE_TOLERANCE
            )
            counts = np.searchsorted(np.sort(col_dists), cutoffs[:, None] - row_dists)
            ranks[positions] = counts.sum(axis=1)[inverse]
        return ranks


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, truncating or zero-padding each row to ``dim``.

    Each row is scaled by a power of two, which is exact and keeps its squared norm within range.
    """
    values, offsets = arrays.from_lists(vectors)
    lengths = np.minimum(np.diff(offsets), dim)
    matrix = np.zeros((len(lengths), dim))
    matrix[np.arange(dim) < lengths[:, None]] = values[
        arrays.concat_ranges(offsets[:-1], lengths)
    ]
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def to_unit_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    return _l2_normalize(as_matrix(vectors, dim))


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's ``k`` nearest centroids in order, and their squared distances.

    The distances omit the point's own squared norm, which is constant across centroids.
    """
    results = []
    sq_norms = np.sum(centroids**2, axis=1)
    for batch in np.array_split(
        points, len(points) * len(centroids) // _DISTANCE_BATCH_SIZE + 1
    ):
        distances = sq_norms - 2 * batch @ centroids.T
        order = distances.argmin(1, keepdims=True) if k == 1 else distances.argsort(1)
        results.append(
            (order[:, :k].copy(), np.take_along_axis(distances, order[:, :k], 1))
        )
    return tuple(map(np.vstack, zip(*results)))


def _kmeans(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centroids = points[rng.choice(len(points), k, replace=False)]
    for _ in range(_KMEANS_STEPS):
        assignments = _find_nearest_centroids(points, centroids, 1)[0].ravel()
        sizes = np.bincount(assignments, minlength=k)[:, None]
        sums = np.column_stack(
            [np.bincount(assignments, coords, k) for coords in points.T]
        )
        centroids = np.where(sizes, sums / np.maximum(sizes, 1), centroids)
    return centroids
