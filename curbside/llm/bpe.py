"""Byte-level BPE encoding and decoding on padded NumPy matrices.

Each task splits its texts into pieces and encodes each distinct piece once. Pieces of similar
length are batched into a matrix, and each step merges the leftmost lowest-rank pair in every row.
No shuffle is needed, and the vocabulary (a few megabytes) is broadcast.
"""

import base64
import heapq
import json
import os
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.arrays import (
    GOLDEN_GAMMA,
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    to_lists,
)
from curbside.llm.batches import SLICE_SIZE, make_batch_udf
from curbside.llm.expressions import sanitize_text
from curbside.llm.pretokenize import split_pieces
from curbside.llm.strings import to_binary_array, raw_bytes

NO_MERGE = np.iinfo(np.int32).max
# Matrix merging is quadratic in width, so pieces longer than the largest width use a heap.
WIDTHS = np.array([2, 4, 6, 8, 10, 12, 14, 16, 20, 24, 32, 48, 64, 128, 256])
# Larger slices have a lower fraction of distinct pieces, so deduplication saves more work.
ENCODING_SLICE = 2 * SLICE_SIZE


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return Path(directory, filename)


class PairTable:
    """An open-addressing hash table from token pair to merge rank, with vectorized probing."""

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray):
        self._bits = (4 * len(ranks) + 1).bit_length()
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._ranks = np.full(1 << self._bits, NO_MERGE, np.int32)
        keys, slots = self._locate(left, right)
        while len(keys):
            free = self._keys[slots] < 0
            self._keys[slots[free]] = keys[free]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = ranks[inserted]
            keys = keys[~inserted]
            ranks = ranks[~inserted]
            slots = self._next(slots[~inserted])

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the rank of each pair, returning ``NO_MERGE`` for unknown pairs."""
        keys, slots = self._locate(left.ravel(), right.ravel())
        stored = self._keys[slots]
        pending = np.flatnonzero((stored != keys) & (stored >= 0))
        while len(pending):
            slots[pending] = next_slots = self._next(slots[pending])
            stored = self._keys[next_slots]
            pending = pending[(stored != keys[pending]) & (stored >= 0)]
        return self._ranks[slots].reshape(left.shape)

    def as_dict(self) -> dict[int, int]:
        """Return the ranks keyed by ``left << 32 | right``."""
        occupied = self._keys >= 0
        return dict(zip(self._keys[occupied].tolist(), self._ranks[occupied].tolist()))

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        return keys, (keys.view(np.uint64) * GOLDEN_GAMMA >> 64 - self._bits).view(
            np.int64
        )

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)


class Vocabulary:
    """A mapping from token bytes to ids, with merges as (left id, right id, rank, merged id).

    If ``whole_pieces`` is set, a piece that is already a token is emitted without merging.
    """

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[int, int, int, int]],
        whole_pieces: bool,
    ):
        id_to_token = {token_id: token for token, token_id in ids.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._padding = len(self._tokens)
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        left, right, ranks, merged = np.array(merges, np.int32).reshape(-1, 4).T
        self._pairs = PairTable(left, right, ranks)
        self._merged = np.zeros(ranks.max(initial=0) + 1, np.int32)
        self._merged[ranks] = merged
        self._whole_pieces = whole_pieces

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> "Vocabulary":
        """Build a vocabulary where tokens merge if their concatenation is a token; id = rank."""
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank, rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        return cls(ranks, merges, whole_pieces=True)

    @classmethod
    def from_rank_file(cls, path: str | Path) -> "Vocabulary":
        """Load a ``.tiktoken`` file. Encoding matches the tiktoken library."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )

    @classmethod
    def from_tokenizer_file(cls, path: str | Path) -> "Vocabulary":
        """Load a byte-level ``tokenizer.json``. Encoding matches the tokenizers library."""
        config = json.loads(Path(path).read_bytes())
        model = config["model"]
        splitter = config["pre_tokenizer"] or {}
        plain_split = splitter.get("use_regex", True) and not splitter.get(
            "add_prefix_space"
        )
        if (
            splitter.get("type") != "ByteLevel"
            or not plain_split
            or config["normalizer"]
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = model["vocab"]
        char_to_byte = _unicode_to_bytes()
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (vocab[a], vocab[b], rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        ]
        ids = {
            bytes(map(char_to_byte.get, token)): token_id
            for token, token_id in vocab.items()
        }
        return cls(ids, merges, whole_pieces=model.get("ignore_merges", False))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids, treating special tokens as ordinary text."""
        pieces = split_pieces(texts)
        ids, offsets = from_lists(
            self._encode_pieces(pieces.distinct).take(pieces.codes)
        )
        return to_lists(ids, offsets[pieces.offsets])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(in_range, ids, None))
        if tokens.null_count:
            raise ValueError(
                f"id {ids.filter(tokens.is_null())[0]} is not in the vocabulary"
            )
        data, offsets = raw_bytes(tokens)
        return to_binary_array(data, offsets[from_lists(id_lists)[1]])

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces by overwriting their byte ids in place with merged ids and padding."""
        data, offsets = raw_bytes(pieces)
        ids = self._byte_ids[data]
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        buckets = np.searchsorted(WIDTHS, lengths)
        if self._whole_pieces:
            piece_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
            in_vocab = piece_ids >= 0
            ids[concat_ranges(starts[in_vocab], lengths[in_vocab])] = self._padding
            ids[starts[in_vocab]] = piece_ids[in_vocab]
            buckets[in_vocab] = -1
        for bucket, width in enumerate(WIDTHS):
            selected = np.flatnonzero(buckets == bucket)
            positions = concat_ranges(starts[selected], lengths[selected])
            mask = np.arange(width) < lengths[selected, None]
            matrix = np.full(mask.shape, self._padding, np.int32)
            matrix[mask] = ids[positions]
            ids[positions] = self._merge_rows(matrix)[mask]
        if (oversized := np.flatnonzero(buckets == len(WIDTHS))).size:
            ranks = self._pairs.as_dict()
            for piece in oversized:
                positions = slice(offsets[piece], offsets[piece + 1])
                ids[positions] = self._merge_with_heap(ids[positions].tolist(), ranks)
        is_token = ids != self._padding
        return to_lists(ids[is_token], lengths_to_offsets(is_token)[offsets])

    def _merge_rows(self, tokens: np.ndarray) -> np.ndarray:
        """Apply all merges to each row. Each step drops finished rows and removes one column."""
        result = np.full_like(tokens, self._padding)
        rows = np.arange(len(tokens))
        # Pad both sides so that a merged token always has two neighbours to look up.
        tokens = np.pad(tokens, ((0, 0), (1, 1)), constant_values=self._padding)
        ranks = self._pairs.ranks(tokens[:, :-1], tokens[:, 1:])
        while len(rows):
            pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(rows)), pos]
            active = min_ranks != NO_MERGE
            if not active.all():
                result[rows[~active], : tokens.shape[1] - 2] = tokens[~active, 1:-1]
                rows = rows[active]
                pos = pos[active]
                min_ranks = min_ranks[active]
                tokens, ranks = tokens[active], ranks[active]
            before = np.arange(ranks.shape[1]) < pos[:, None]
            tokens = np.where(before, tokens[:, :-1], tokens[:, 1:])
            ranks = np.where(before[:, :-1], ranks[:, :-1], ranks[:, 1:])
            row_idx = np.arange(len(rows))
            merged = self._merged[min_ranks]
            tokens[row_idx, pos] = merged
            ranks[row_idx, pos - 1] = self._pairs.ranks(
                tokens[row_idx, pos - 1], merged
            )
            ranks[row_idx, pos] = self._pairs.ranks(merged, tokens[row_idx, pos + 1])
        return result

    def _merge_with_heap(self, tokens: list[int], ranks: dict[int, int]) -> list[int]:
        """Merge one very long piece in O(n log n), in the same order as ``_merge_rows``."""
        tokens = [self._padding, *tokens, self._padding]
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(tokens) - 1))

        def rank_at(pos: int) -> int:
            return ranks.get(tokens[pos] << 32 | tokens[next_pos[pos]], NO_MERGE)

        heap = [rank_at(pos) << 32 | pos for pos in range(len(tokens) - 1)]
        heapq.heapify(heap)
        while heap[0] >> 32 != NO_MERGE:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if rank == rank_at(pos):
                right_pos = next_pos[pos]
                tokens[pos], tokens[right_pos] = int(self._merged[rank]), self._padding
                next_pos[pos] = next_pos[right_pos]
                prev_pos[next_pos[pos]] = pos
                for changed in (prev_pos[pos], pos):
                    heapq.heappush(heap, rank_at(changed) << 32 | changed)
        return tokens[1:-1]


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return doc_id and the token ``ids`` of the full text for each row of ``docs``.

    Null or empty text yields no tokens. Document ids may be null or duplicated, other columns are
    ignored, and empty input gives an empty result. On rank ties, the leftmost pair merges first.
    """
    encode_udf = make_batch_udf(
        docs.sparkSession, Vocabulary.encode, vocabulary, "array<int>", ENCODING_SLICE
    )
    return docs.select("doc_id", encode_udf(sanitize_text()).alias("ids"))


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Invert ``encode``, returning doc_id, the exact ``bytes`` and the decoded ``text``.

    A null list decodes to empty text, and ids that end mid-character produce a replacement
    character in ``text``. Out-of-vocabulary ids raise an error.
    """
    decode_udf = make_batch_udf(
        encoded_df.sparkSession, Vocabulary.decode, vocabulary, "binary"
    )
    decoded_df = encoded_df.select("doc_id", decode_udf(F.col("ids")).alias("bytes"))
    return decoded_df.withColumn("text", sanitize_text("bytes"))


def _unicode_to_bytes() -> dict[str, int]:
    """Map tokenizer file characters to bytes. Space and non-printable bytes use U+0100 onwards."""
    escaped = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    printable = {chr(byte): byte for byte in range(256) if byte not in escaped}
    return printable | {chr(256 + offset): byte for offset, byte in enumerate(escaped)}
