"""Vectorized pre-tokenization, matching the split used to train byte-level BPE vocabularies."""

from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken

from curbside.llm.strings import (
    NUM_CODE_POINTS,
    Characters,
    Words,
    all_unicode_chars,
    code_points,
)

# The regex that ``split_pieces`` implements, and the contraction suffixes it splits off.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)


def split_pieces(texts: pa.Array) -> Words:
    """Split each text into the matches of ``SPLIT_PATTERN``, returned as UTF-8 bytes.

    Match boundaries depend only on nearby characters, so they can all be found by comparing
    shifted arrays. This is several times faster than running the regex.
    """
    characters = Characters(texts)
    codes = characters.codes
    offsets = characters.offsets
    classes = _char_class_table().take(codes)
    is_text_boundary = np.zeros(len(codes) + 1, bool)
    is_text_boundary[offsets] = True

    is_whitespace = classes == _BLANK
    is_last_whitespace = (
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]
    )
    is_leading_space = is_last_whitespace & (codes[:-1] == ord(" "))
    is_start = is_text_boundary.copy()
    is_start[1:-1] |= (classes[1:] != classes[:-1]) & ~is_leading_space
    is_start[:-2] |= is_last_whitespace

    apostrophes = np.flatnonzero((codes == ord("'")) & is_start[:-1])
    remaining_chars = (
        offsets[np.searchsorted(offsets, apostrophes, "right")] - apostrophes - 1
    )
    for suffix in CONTRACTIONS:
        matches = apostrophes[remaining_chars >= len(suffix)]
        for i, letter in enumerate(suffix, 1):
            matches = matches[codes[matches + i] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True

    boundaries = np.flatnonzero(is_start)
    return Words.of(characters.cut(boundaries), np.searchsorted(boundaries, offsets))


@cache
def _char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class, as classified by tiktoken.

    Python, the regex module and the tokenizer libraries use different Unicode versions, so they
    disagree on whether thousands of recently added characters are letters.
    """
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    classes = np.full(NUM_CODE_POINTS, _OTHER, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\p{L}",
        _NUMBER: r"\p{N}",
        _BLANK: r"\s",
    }.items():
        encoding = tiktoken.Encoding(
            "sieve", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        classes[
            code_points(bytes(encoding.encode_ordinary(all_unicode_chars())).decode())
        ] = char_class
    return classes
