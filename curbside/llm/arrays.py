"""NumPy helpers for ragged arrays, stored as flat values with offsets delimiting each segment."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# SplitMix64 generator constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix with full avalanche, to uint64 values."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-sensitive hash."""
    return mix64(first * GOLDEN_GAMMA + second)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets delimiting runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis; empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    nonempty_segments = np.flatnonzero(np.diff(offsets))
    sums[nonempty_segments] = np.add.reduceat(
        values, offsets[nonempty_segments], axis=0
    )
    return sums


def time_major_order(offsets: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Compute a time-major ordering for vectorizing a recurrence across all sequences.

    Returns element indices and the offsets of each time step within them. Step t holds element t
    of every sequence that has one, longest sequence first, so the active sequences at each step
    are a prefix of those at the previous step.
    """
    lengths = np.diff(offsets)
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = lengths_to_offsets(batch_sizes)
    starts = offsets[np.argsort(-lengths, kind="stable")]
    return (
        starts[concat_ranges(np.zeros_like(batch_sizes), batch_sizes)]
        + offsets_to_segment_ids(step_offsets),
        step_offsets.tolist(),
    )


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list column, treating null lists as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list column from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Build an Arrow list column with one list per row of ``matrix``."""
    return to_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_struct(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct column from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class SparseRows(NamedTuple):
    """A sparse matrix in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, rows: np.ndarray, columns: np.ndarray, n_rows: int
    ) -> "SparseRows":
        """Build a count matrix from (row, column) pairs; column indices must be below 2**32."""
        packed_keys = np.sort(rows << 32 | columns)
        run_boundaries = run_offsets(packed_keys)
        packed_keys = packed_keys[run_boundaries[:-1]]
        offsets = np.searchsorted(packed_keys, np.arange(n_rows + 1) << 32)
        return cls(offsets, packed_keys & 0xFFFFFFFF, np.diff(run_boundaries))

    @classmethod
    def from_arrow(cls, vectors: pa.Array) -> "SparseRows":
        columns, offsets = from_lists(vectors.field("columns"))
        return cls(
            offsets, columns.astype(np.int64), from_lists(vectors.field("values"))[0]
        )

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow struct column matching the Spark type ``SPARSE_VECTOR``."""
        return to_struct(
            columns=to_lists(self.columns.astype(np.int32), self.offsets),
            values=to_lists(self.values.astype(np.float32), self.offsets),
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return segment_sums(self.values * weights[self.columns], self.offsets)

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        entries = slice(self.offsets[index], self.offsets[index + 1])
        return self.columns[entries], self.values[entries]

    def take(self, rows: np.ndarray) -> "SparseRows":
        lengths = np.diff(self.offsets)[rows]
        entries = concat_ranges(self.offsets[rows], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.columns[entries], self.values[entries]
        )


SPARSE_VECTOR = "struct<columns: array<int>, values: array<float>>"
