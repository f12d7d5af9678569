"""Clique detection: dense clusters of vectors in which every pair meets the cosine threshold."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from curbside.llm.multi_index import to_unit_vectors

NO_CLIQUE = -1

# Maximum number of sample vectors to search, and the minimum needed to form a cluster.
_SEARCHED, _MIN_MEMBERS = 2_000, 8
# Tolerance so that rounding error cannot push a pair of members below the threshold.
_EPSILON = 1e-9


@dataclass(frozen=True)
class Cliques:
    """Cones around ``centres``, densest first, with a radius of half the threshold angle.

    By the triangle inequality on angles, any two vectors in one cone are linked, so their links
    can be counted without comparing them. Clusters missed by the sample are compared as usual.
    """

    centres: np.ndarray
    min_cosine: float

    @classmethod
    def fit(cls, sample: pa.Array, min_cosine: float) -> "Cliques":
        """Fit a cone to each dense cluster in a shuffled sample (most common dimension only)."""
        lengths = sample.value_lengths().to_numpy()
        dim = max(1, np.bincount(lengths, minlength=1).argmax())
        points = to_unit_vectors(sample.filter(lengths == dim)[:_SEARCHED], dim)
        adjacency = points @ points.T >= min_cosine
        centres = []
        degrees = adjacency.sum(axis=1)
        unassigned = np.ones(len(points), bool)
        while degrees.max(initial=0) >= _MIN_MEMBERS:
            members = adjacency[degrees.argmax()] & unassigned
            centres.append(points[members].sum(axis=0))
            degrees -= adjacency[:, members].sum(axis=1)
            unassigned &= ~members
        return cls(
            to_unit_vectors(pa.array(centres, pa.list_(pa.float64())), dim), min_cosine
        )

    def assign(self, vectors: pa.Array) -> pa.Array:
        """Return the index of the first cone that contains each vector, or null if none does."""
        dim = self.centres.shape[1]
        points = to_unit_vectors(vectors, dim)
        labels = np.full(len(vectors), NO_CLIQUE, np.int32)
        cos_half_angle = np.sqrt((1 + self.min_cosine) / 2) + _EPSILON
        for clique_id in reversed(range(len(self.centres))):
            labels[points @ self.centres[clique_id] >= cos_half_angle] = clique_id
        unassigned = (labels == NO_CLIQUE) | (vectors.value_lengths().to_numpy() != dim)
        return pa.array(labels, mask=unassigned)
