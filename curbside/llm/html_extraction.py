"""Extract the main text of web pages by sequence labelling their text blocks.

A page is a sequence of text blocks. Each block's features are the in-vocabulary tags and class
words of its ancestors and its own hashed words. A bidirectional LSTM reads the sequence, so every
block is classified in the context of the whole page (Leonhardt et al., 2020).

The model is trained on a bounded number of pages, has a fixed size and is broadcast; extraction
runs in a single pass without a shuffle.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from curbside.llm import arrays, lstm
from curbside.llm.arrays import SparseRows
from curbside.llm.batches import make_batch_udf
from curbside.llm.expressions import sanitize_text
from curbside.llm.fitting import bounded_sample
from curbside.llm.html_blocks import Blocks
from curbside.llm.html_examples import generate_example_pages
from curbside.llm.strings import hash_strings, split_words

BLOCK_SEPARATOR = "\n\n"

_NUM_BUCKETS = 1 << 18
# Only the most frequent buckets get an embedding, and each must occur in at least _MIN_BLOCKS blocks.
_MAX_EMBEDDINGS, _MIN_BLOCKS = 1_000, 20
_HIDDEN_SIZE = 16
_NUM_DENSE_FEATURES = 4
_BATCH_PAGES = 24
_TRAINING_STEPS = 600


@dataclass(frozen=True)
class Extractor:
    """Network weights and the embedding indices for path words and hashed text words.

    Buckets without an embedding map to -1. Path words are looked up by name because, with hashing,
    some of the hundreds of unknown class words would collide with informative ones.
    """

    path_rows: dict[str, int]
    word_rows: np.ndarray
    weights: lstm.Weights

    @classmethod
    def fit(cls, examples: Sequence[tuple[str, str]]) -> "Extractor":
        """Train on (HTML, main text) pairs, with text blocks joined by ``BLOCK_SEPARATOR``."""
        batches = []
        path_word_counts = Counter()
        bucket_counts = np.zeros(_NUM_BUCKETS)
        for start in range(0, len(examples), _BATCH_PAGES):
            pages, texts = zip(*examples[start : start + _BATCH_PAGES])
            blocks, target_blocks = Blocks(pages), [
                set(text.split(BLOCK_SEPARATOR)) for text in texts
            ]
            block_page_pairs = zip(
                blocks.texts.to_pylist(), arrays.offsets_to_segment_ids(blocks.offsets)
            )
            if labels := [
                block in target_blocks[page_idx] for block, page_idx in block_page_pairs
            ]:
                batches.append((blocks, np.array(labels)))
                path_word_counts.update(blocks.path_word_uses())
                np.add.at(bucket_counts, _word_frequencies(blocks).columns, 1)
        path_rows = _index_frequent_names(path_word_counts)
        word_rows = _index_frequent_buckets(bucket_counts)
        vocab_sizes = {
            "path": len(set(path_rows.values())),
            "words": word_rows.max() + 1,
        }
        model = cls(
            path_rows,
            word_rows,
            lstm.init_weights(vocab_sizes, _NUM_DENSE_FEATURES, _HIDDEN_SIZE),
        )
        training_batches = [
            (model._described(blocks), labels) for blocks, labels in batches
        ]
        lstm.train(model.weights, training_batches, _TRAINING_STEPS)
        return model

    def main_text(self, pages: pa.Array) -> pa.Array:
        blocks = Blocks(pages.to_pylist())
        is_main = lstm.predict_logits(self.weights, self._described(blocks)) > 0
        main_blocks = arrays.to_lists(
            blocks.texts.filter(is_main),
            arrays.lengths_to_offsets(is_main)[blocks.offsets],
        )
        return pc.binary_join(main_blocks, BLOCK_SEPARATOR)

    def _described(self, blocks: Blocks) -> lstm.Sequences:
        """Build the network's input features, mapping hash buckets to embedding rows."""
        offsets, buckets, frequencies = _word_frequencies(blocks)
        embedding_rows = self.word_rows[buckets]
        in_vocab = embedding_rows >= 0
        words = SparseRows(
            arrays.lengths_to_offsets(in_vocab)[offsets],
            embedding_rows[in_vocab],
            frequencies[in_vocab],
        )
        bags = {"path": _path_counts(blocks, self.path_rows), "words": words}
        return lstm.Sequences(blocks.offsets, bags, _dense_features(blocks))


@cache
def default_extractor() -> Extractor:
    """Return a model trained on the built-in synthetic pages, for crawls without annotations."""
    return Extractor.fit(generate_example_pages())


def train_extractor(annotated_df: DataFrame, max_pages: int = 2_000) -> Extractor:
    """Train on at most ``max_pages`` distinct pairs of ``html`` and main ``text``."""
    examples_df = annotated_df.select(
        sanitize_text("html").alias("html"), sanitize_text().alias("text")
    ).distinct()
    return Extractor.fit(bounded_sample(examples_df, "html", max_pages).collect())


def extract_main_text(pages: DataFrame, model: Extractor) -> DataFrame:
    """Return ``pages`` with ``text`` set to the main text of each full ``html`` document.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. Null pages, empty pages and pages without an article yield an empty string;
    blocks with a probability of exactly 0.5 are dropped. Malformed markup is parsed best-effort.
    Rows are processed independently, other columns are preserved, and empty input stays empty.
    """
    extract_udf = make_batch_udf(
        pages.sparkSession, Extractor.main_text, model, "string"
    )
    return pages.withColumn("text", extract_udf(sanitize_text("html")))


def _path_counts(blocks: Blocks, vocab: dict[str, int]) -> SparseRows:
    """Count the embedding rows for each block's innermost tag and all its ancestors' words.

    The network ignores out-of-vocabulary words, so they are not propagated to descendants. This
    keeps each path's word set small regardless of depth.
    """
    path_words: list[frozenset[str]] = []
    for parent_id, _, words in blocks.paths:
        inherited = path_words[parent_id] if path_words else frozenset()
        new_words = [word for word in words - inherited if word in vocab]
        path_words.append(inherited.union(new_words) if new_words else inherited)

    path_ids, inverse_indices = np.unique(blocks.path_numbers, return_inverse=True)
    bag_to_id: dict[tuple[str, frozenset[str]], int] = {}
    bag_ids = [
        bag_to_id.setdefault(
            (blocks.paths[path_id][1], path_words[path_id]), len(bag_to_id)
        )
        for path_id in path_ids
    ]
    embedding_rows = [
        [vocab[name] for name in (tag, *words) if name in vocab]
        for tag, words in bag_to_id
    ]
    columns, offsets = arrays.from_lists(pa.array(embedding_rows, pa.list_(pa.int64())))
    counts = SparseRows.counting(
        arrays.offsets_to_segment_ids(offsets), columns, len(bag_to_id)
    )
    return counts.take(np.array(bag_ids, np.int64)[inverse_indices])


def _word_frequencies(blocks: Blocks) -> SparseRows:
    words = split_words(blocks.texts)
    buckets = _hash_to_buckets(pc.utf8_trim(pc.utf8_lower(words.distinct), ".,:;!?"))[
        words.codes
    ]
    counts = SparseRows.counting(
        arrays.offsets_to_segment_ids(words.offsets), buckets, len(blocks.texts)
    )
    lengths = np.diff(words.offsets)
    return counts._replace(
        values=counts.values / lengths.repeat(np.diff(counts.offsets))
    )


def _dense_features(blocks: Blocks) -> np.ndarray:
    last_chars = pc.utf8_slice_codeunits(blocks.texts, -1)
    is_sentence = pc.is_in(last_chars, pa.array(list(".!?。"))).to_numpy(
        zero_copy_only=False
    )
    num_bytes = pc.binary_length(blocks.texts).to_numpy()
    return np.column_stack(
        [
            2 * num_bytes / (num_bytes + 100),
            blocks.link_shares,
            is_sentence,
            blocks.entered.clip(max=4) - 1,
        ]
    )


def _hash_to_buckets(strings: pa.Array) -> np.ndarray:
    return (hash_strings(strings) % _NUM_BUCKETS).view(np.int64)


def _index_frequent_names(name_counts: Counter[str]) -> dict[str, int]:
    buckets = _hash_to_buckets(pa.array(list(name_counts), pa.string()))
    embedding_rows = _index_frequent_buckets(
        np.bincount(buckets, list(name_counts.values()), _NUM_BUCKETS)
    )[buckets]
    return {
        name: row for name, row in zip(name_counts, embedding_rows.tolist()) if row >= 0
    }


def _index_frequent_buckets(bucket_counts: np.ndarray) -> np.ndarray:
    top_buckets = np.argsort(-bucket_counts, kind="stable")[
        : min(_MAX_EMBEDDINGS, np.sum(bucket_counts >= _MIN_BLOCKS))
    ]
    embedding_rows = np.full(_NUM_BUCKETS, -1, np.int16)
    embedding_rows[top_buckets] = np.arange(len(top_buckets))
    return embedding_rows
