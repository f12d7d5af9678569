"""Word shingling, SuperMinHash signatures (Ertl, 2017) and exact set intersection sizes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from curbside.llm import arrays
from curbside.llm.strings import split_words

SKETCH_SCHEMA = "struct<n_shingles: long, digest: binary, buckets: array<long>>"

_UNSET = np.iinfo(np.uint64).max
# Limits memory use: each element in a batch holds its own permutation of the signature slots.
_ELEMENT_BATCH_SIZE = 1 << 17
_COLUMN_BATCH_SIZE = 2048


@dataclass(frozen=True)
class Sketcher:
    """Converts texts to shingle sets and assigns each set one LSH bucket per signature band.

    With the defaults, the false negative rate at Jaccard similarity 0.75 is about 1 in 50,000.
    """

    shingle_words: int = 5
    bands: int = 40
    band_rows: int = 5

    def shingle_sets(self, texts: pa.Array) -> pa.Array:
        """Return each text's sorted, distinct 64-bit shingle hashes, after ASCII lowercasing.

        A text shorter than the shingle size yields one shingle; a text with no words yields none.
        """
        words = split_words(pc.ascii_lower(texts))
        lengths = np.diff(words.offsets)
        # Zero padding completes short shingles and stops shingles from spanning adjacent texts.
        starts = words.offsets + np.arange(len(words.offsets)) * self.shingle_words
        padded = np.zeros(starts[-1] + self.shingle_words, np.uint64)
        padded[arrays.concat_ranges(starts[:-1], lengths)] = words.hashes()
        hashes = padded[: starts[-1]]
        for shift in range(1, self.shingle_words):
            hashes = arrays.combine_hashes(hashes, padded[shift : starts[-1] + shift])
        counts = np.maximum(lengths - self.shingle_words + 1, lengths > 0)
        shingles = hashes[arrays.concat_ranges(starts[:-1], counts)].view(np.int64)
        offsets = arrays.lengths_to_offsets(counts)
        for start, stop in zip(offsets[:-1], offsets[1:]):
            shingles[start:stop].sort()
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = shingles[1:] != shingles[:-1]
        is_first[offsets[:-1][counts > 0]] = True
        return arrays.to_lists(
            shingles[is_first], arrays.lengths_to_offsets(is_first)[offsets]
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return the size, 128-bit digest and LSH buckets of each text's shingle set."""
        shingles, offsets = arrays.from_lists(self.shingle_sets(texts))
        signatures = compute_signatures(
            shingles.view(np.uint64), offsets, self.bands * self.band_rows
        )
        buckets = np.tile(np.arange(self.bands, dtype=np.uint64), (len(texts), 1))
        for row in range(self.band_rows):
            buckets = arrays.combine_hashes(
                buckets, signatures[:, row :: self.band_rows]
            )
        digests = [
            xxhash.xxh3_128_digest(shingle_set)
            for shingle_set in np.split(shingles, offsets[1:-1])
        ]
        return arrays.to_struct(
            n_shingles=np.diff(offsets),
            digest=pa.array(digests, pa.binary()),
            buckets=arrays.matrix_to_lists(buckets.view(np.int64)),
        )


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, n_slots: int
) -> np.ndarray:
    """Compute a SuperMinHash signature with ``n_slots`` slots for each set of hashed elements.

    Each element seeds a random permutation of the slots and gives the slot at rank j the candidate
    value j plus a random fraction; each slot keeps its minimum. An element therefore determines
    few slots, which gives lower variance than independent hash functions. All elements advance one
    rank at a time, and a set terminates early once the next rank cannot lower any of its slots.
    """
    signatures = np.full((len(offsets) - 1, n_slots), _UNSET, np.uint64)
    set_ids = arrays.offsets_to_segment_ids(offsets)
    for start in range(0, len(elements), _ELEMENT_BATCH_SIZE):
        batch = slice(start, start + _ELEMENT_BATCH_SIZE)
        _update_signature_slots(signatures, elements[batch], set_ids[batch])
    return signatures


def _update_signature_slots(
    signatures: np.ndarray, rng_states: np.ndarray, set_ids: np.ndarray
) -> None:
    n_slots = signatures.shape[1]
    permutations = np.tile(
        np.arange(n_slots, dtype=np.min_scalar_type(n_slots)), len(rng_states)
    )
    perm_offsets = np.arange(len(rng_states)) * n_slots
    is_active = np.zeros(len(signatures), bool)
    is_active[set_ids] = True
    for rank in range(n_slots):
        rng_states = rng_states + arrays.GOLDEN_GAMMA
        random_bits = arrays.mix64(rng_states)
        swap_indices = (
            perm_offsets
            + rank
            + ((random_bits >> 40) * (n_slots - rank) >> 24).view(np.int64)
        )
        slot_indices = permutations[swap_indices]
        permutations[swap_indices] = permutations[perm_offsets + rank]
        np.minimum.at(
            signatures.ravel(),
            set_ids * n_slots + slot_indices,
            random_bits & (1 << 40) - 1 | rank << 40,
        )
        is_active[is_active] = signatures[is_active].max(axis=1) >> 40 > rank
        mask = is_active[set_ids]
        rng_states = rng_states[mask]
        set_ids = set_ids[mask]
        perm_offsets = perm_offsets[mask]
        if not len(rng_states):
            return


def compute_intersection_sizes(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the matrix of pairwise set intersection sizes. The diagonal is not meaningful.

    Elements that occur in exactly the same sets, such as the shingles of a shared passage, are
    merged into one weighted column of the incidence matrix. Elements in only one set are skipped.
    """
    n_sets = len(offsets) - 1
    order = np.argsort(elements)
    set_ids = arrays.offsets_to_segment_ids(offsets)[order]
    run_offsets = arrays.run_offsets(elements[order])
    membership_hashes = arrays.segment_sums(
        arrays.mix64(set_ids.view(np.uint64) + arrays.GOLDEN_GAMMA), run_offsets
    )
    shared = np.flatnonzero(np.diff(run_offsets) > 1)
    _, first_indices, weights = np.unique(
        membership_hashes[shared], return_index=True, return_counts=True
    )
    starts = run_offsets[shared[first_indices]]
    lengths = np.diff(run_offsets)[shared[first_indices]]
    intersection_sizes = np.zeros((n_sets, n_sets))
    for batch_start in range(0, len(starts), _COLUMN_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _COLUMN_BATCH_SIZE)
        incidence = np.zeros((n_sets, len(starts[batch])))
        rows = set_ids[arrays.concat_ranges(starts[batch], lengths[batch])]
        incidence[
            rows,
            arrays.offsets_to_segment_ids(arrays.lengths_to_offsets(lengths[batch])),
        ] = 1
        intersection_sizes += (incidence * weights[batch]) @ incidence.T
    return intersection_sizes.astype(np.int64)
