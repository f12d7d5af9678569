"""Vectorized utilities for splitting Arrow string columns into characters and words."""

import sys
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash

from curbside.llm.arrays import lengths_to_offsets

NUM_CODE_POINTS = sys.maxunicode + 1


def raw_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous data buffer and value offsets of a string or binary column."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and value offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each value that is deterministic across machines."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def all_unicode_chars() -> str:
    """Return all Unicode characters in code point order, with surrogates replaced by U+FFFD."""
    return (
        np.arange(NUM_CODE_POINTS, dtype="<u4").tobytes().decode("utf-32-le", "replace")
    )


@cache
def code_points_in(character_class: str) -> np.ndarray:
    """Return a boolean mask of the code points that match a regex character class."""
    mask = np.zeros(NUM_CODE_POINTS, bool)
    for match in regex.finditer(f"{character_class}+", all_unicode_chars()):
        mask[match.start() : match.end()] = True
    return mask


class Characters:
    """The flattened code points of a batch of texts, with ``offsets`` marking text boundaries."""

    def __init__(self, texts: pa.Array):
        self._data, byte_offsets = raw_bytes(texts)
        self._positions = np.flatnonzero(np.append(self._data & 0xC0 != 0x80, True))
        self.codes = code_points(str(self._data, "utf-8"))
        self.offsets = np.searchsorted(self._positions, byte_offsets)

    def run_edges(self, classes: np.ndarray) -> np.ndarray:
        """Return the positions of text boundaries and character class changes."""
        is_boundary = np.zeros(len(classes) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        is_boundary[self.offsets] = True
        return np.flatnonzero(is_boundary)

    def cut(self, boundaries: np.ndarray) -> pa.Array:
        """Return the UTF-8 byte slices between consecutive character positions."""
        return to_binary_array(self._data, self._positions[boundaries])


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts; ``codes`` index into ``distinct``."""

    offsets: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(
            offsets, encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of each word, in text order."""
        return hash_strings(self.distinct)[self.codes]


def split_words(texts: pa.Array) -> Words:
    """Split each text on ASCII whitespace, dropping empty strings."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    offsets = lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()]
    return Words.of(words if is_nonempty.all() else words.filter(is_nonempty), offsets)


def alphanumeric_words(texts: pa.Array) -> Words:
    """Extract runs of letters, combining marks and digits from each text."""
    characters = Characters(texts)
    is_word_char = code_points_in(r"[\p{L}\p{M}\p{N}]").take(characters.codes)
    boundaries = characters.run_edges(is_word_char)
    word_runs = np.flatnonzero(is_word_char[boundaries[:-1]])
    offsets = np.searchsorted(boundaries[word_runs], characters.offsets)
    return Words.of(characters.cut(boundaries).take(word_runs), offsets)
