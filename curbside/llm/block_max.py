"""Exact nearest neighbours of sparse vectors from a block-max inverted index (Ding, Suel 2011)."""

import numpy as np

from curbside.llm import arrays
from curbside.llm.arrays import SparseRows

# Tolerance so that rounding error cannot push a block's upper bound below one of its scores.
_EPSILON = 1e-9


class BlockMaxIndex:
    """Inverted index of non-negative row vectors that stores each term's max weight per block.

    The max weights give an upper bound on the score of every row in a block, so a search scans
    blocks in descending bound order and stops once no remaining block can change the result.
    Bounds are tighter when neighbouring rows are similar.
    """

    def __init__(self, rows: SparseRows, n_terms: int, block_rows: int = 64):
        self._block_rows = block_rows
        self._n_blocks = (len(rows.offsets) - 1) // block_rows + 1
        order = np.argsort(rows.columns, kind="stable")
        blocks, self._places = np.divmod(
            arrays.offsets_to_segment_ids(rows.offsets)[order], block_rows
        )
        self._weights = rows.values[order]
        # A run is the part of a term's postings that lies in one block.
        self._runs = arrays.run_offsets(rows.columns[order] * self._n_blocks + blocks)
        run_starts = self._runs[:-1]
        self._run_blocks = blocks[run_starts]
        self._run_maxima = np.maximum.reduceat(self._weights, run_starts)
        self._term_runs = np.searchsorted(
            rows.columns[order][run_starts], np.arange(n_terms + 1)
        )

    def search(
        self, terms: np.ndarray, weights: np.ndarray, top_k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``top_k`` rows with the highest positive dot products, and their scores.

        Ties are broken by lowest row index.
        """
        lengths = self._term_runs[terms + 1] - self._term_runs[terms]
        runs = arrays.concat_ranges(self._term_runs[terms], lengths)
        query_weights = weights.repeat(lengths)
        blocks = self._run_blocks[runs]
        bounds = np.bincount(
            blocks, query_weights * self._run_maxima[runs], self._n_blocks
        )
        pending = np.argsort(-bounds)[: np.count_nonzero(bounds)]
        rows = np.zeros(0, np.int64)
        scores = np.zeros(0)
        batch_size = 4
        while len(pending):
            slots = np.full(self._n_blocks, -1)
            slots[pending[:batch_size]] = np.arange(len(pending[:batch_size]))
            mask = slots[blocks] >= 0
            indices, new_scores = self._score(
                runs[mask], query_weights[mask], slots[blocks[mask]]
            )
            slot, row_offset = np.divmod(indices, self._block_rows)
            rows = np.append(rows, pending[slot] * self._block_rows + row_offset)
            scores = np.append(scores, new_scores)
            best = np.lexsort((rows, -scores))[:top_k]
            rows, scores = rows[best], scores[best]
            pending = pending[batch_size:]
            batch_size = batch_size * 4
            if len(rows) == top_k:
                pending = pending[bounds[pending] + _EPSILON >= scores[-1]]
        return rows, scores

    def _score(
        self, runs: np.ndarray, query_weights: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sum scores by (block slot, row offset); return the non-zero flat indices and sums."""
        lengths = self._runs[runs + 1] - self._runs[runs]
        postings = arrays.concat_ranges(self._runs[runs], lengths)
        indices = slots.repeat(lengths) * self._block_rows + self._places[postings]
        sums = np.bincount(
            indices, self._weights[postings] * query_weights.repeat(lengths)
        )
        nonzero = np.flatnonzero(sums)
        return nonzero, sums[nonzero]
