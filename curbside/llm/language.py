"""Document-level language identification, with per-language spans for mixed-language texts.

A word is a run of letters in a single script. The script restricts its candidate languages, which
are then scored by character n-grams. Viterbi decoding finds the highest-scoring label sequence
over all words, with a penalty for each language switch.

Training pre-aggregates n-gram counts in each task and shuffles only the partial sums. The model
has a fixed size per language and is broadcast, so inference needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm import arrays
from curbside.llm.batches import (
    SLICE_SIZE,
    make_batch_udf,
    prepare_workers,
    iter_slices,
)
from curbside.llm.expressions import sanitize_text
from curbside.llm.strings import Characters, Words, code_points_in

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# The Unicode blocks of each script. Letters outside these ranges share one catch-all script.
SCRIPT_RANGES = {
    "Latin": [(0x41, 0x36F), (0x1D00, 0x1EFF), (0xA720, 0xA7FF), (0xFB00, 0xFB06)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F), (0xA640, 0xA69F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Oriya": [(0xB00, 0xB7F)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Sinhala": [(0xD80, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Lao": [(0xE80, 0xEFF)],
    "Tibetan": [(0xF00, 0xFFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)],
}
# Script 0 is reserved for non-word characters.
_NUM_SCRIPTS = len(SCRIPT_RANGES) + 2
# A script is associated with a language if more than this fraction of its words use it.
MIN_SCRIPT_SHARE = 0.02

MAX_NGRAM = 4
_BUCKET_BITS = 17
_NUM_BUCKETS = 1 << _BUCKET_BITS
# In nats. A single word can outweigh the switch penalty only if it is in a foreign script.
MAX_WORD_EVIDENCE = 6.0
SWITCH_PENALTY = 10.0
FOREIGN_SCRIPT = 50.0

PREDICTION_SCHEMA = (
    "struct<lang_pred: string, score: double,"
    " spans: array<struct<start: long, end: long, lang: string>>>"
)


class ScriptRuns:
    """The words in a batch of texts, with their start and exclusive end character offsets."""

    def __init__(self, texts: pa.Array):
        characters = Characters(texts)
        scripts = _script_table().take(characters.codes)
        boundaries = characters.run_edges(scripts)
        is_letter = code_points_in(r"\p{L}").take(characters.codes)
        word_runs = np.flatnonzero(arrays.segment_sums(is_letter, boundaries))
        self.starts = boundaries[word_runs]
        self.ends = boundaries[word_runs + 1]
        self.scripts = scripts[self.starts]
        self.text_starts = characters.offsets[:-1]
        offsets = np.searchsorted(self.starts, characters.offsets)
        self.words = Words.of(characters.cut(boundaries).take(word_runs), offsets)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language n-gram log-probabilities and scripts, most frequent language first."""

    languages: list[str]
    log_probabilities: np.ndarray
    written_in: np.ndarray
    switch_penalty: float = SWITCH_PENALTY

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return a ``PREDICTION_SCHEMA`` struct for each text."""
        runs = ScriptRuns(texts)
        scores = self._word_scores(runs)
        labels = viterbi(scores, runs.words.offsets, self.switch_penalty)
        word_text_ids = arrays.offsets_to_segment_ids(runs.words.offsets)
        span_offsets = arrays.run_offsets(word_text_ids * len(self.languages) + labels)
        text_ids = word_text_ids[span_offsets[:-1]]
        lang_ids = labels[span_offsets[:-1]]

        odds = arrays.segment_sums(scores, span_offsets).astype(np.float64)
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        confidence = odds[np.arange(len(odds)), lang_ids] / odds.sum(axis=1)
        lengths = runs.ends - runs.starts
        known_letters = arrays.segment_sums(
            lengths * self.written_in.any(axis=1)[runs.scripts], span_offsets
        )
        support = np.zeros((len(texts), len(self.languages)))
        np.add.at(support, (text_ids, lang_ids), known_letters * confidence)
        n_letters = arrays.segment_sums(lengths, runs.words.offsets)

        lang_names = pa.array([*self.languages, UNDETERMINED])
        spans = arrays.to_struct(
            start=runs.starts[span_offsets[:-1]] - runs.text_starts[text_ids],
            end=runs.ends[span_offsets[1:] - 1] - runs.text_starts[text_ids],
            lang=lang_names.take(lang_ids),
        )
        return arrays.to_struct(
            lang_pred=lang_names.take(
                np.where(n_letters, support.argmax(axis=1), len(self.languages))
            ),
            score=np.minimum(support.max(axis=1) / np.maximum(n_letters, 1), 1),
            spans=arrays.to_lists(
                spans, np.searchsorted(text_ids, np.arange(len(texts) + 1))
            ),
        )

    def _word_scores(self, runs: ScriptRuns) -> np.ndarray:
        """Return each word's log-likelihood score per language, relative to its best language."""
        words = runs.words
        scores = np.zeros((len(words.distinct), len(self.languages)), np.float32)
        for buckets, offsets in _iter_ngram_hashes(words.distinct):
            scores += arrays.segment_sums(
                self.log_probabilities.take(buckets, axis=0), offsets
            )
        scripts = np.zeros(len(scores), np.uint8)
        scripts[words.codes] = runs.scripts
        is_candidate = self.written_in[scripts]
        best_scores = np.where(is_candidate, scores, -np.inf).max(axis=1, keepdims=True)
        # Divide by MAX_NGRAM because each character is counted once per n-gram length.
        evidence = np.maximum((scores - best_scores) / MAX_NGRAM, -MAX_WORD_EVIDENCE)
        script_penalty = -FOREIGN_SCRIPT * is_candidate.any(axis=1, keepdims=True)
        return (
            np.where(is_candidate, evidence, script_penalty)
            .astype(np.float32)
            .take(words.codes, axis=0)
        )


def train_language_model(
    examples: DataFrame, switch_penalty: float = SWITCH_PENALTY
) -> LanguageModel:
    """Train a model on the full ``text`` of every row with a non-null ``lang``.

    If there are no such rows, the model labels every text as undetermined.
    """
    labelled = examples.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna()
    lang_counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    languages = [row.lang for row in lang_counts.take(MAX_LANGUAGES + 1)] or [
        UNDETERMINED
    ]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    prepare_workers(examples.sparkSession)
    partial_counts = labelled.mapInArrow(
        partial(_count_features, languages), "cell long, n double"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), _NUM_BUCKETS + _NUM_SCRIPTS))
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    ngram_counts = counts[:, :_NUM_BUCKETS].T
    script_counts = counts[:, _NUM_BUCKETS:].T
    # Use the same smoothing term for all languages so that unseen n-grams favour none of them.
    frequencies = (
        ngram_counts / np.maximum(ngram_counts.sum(axis=0), 1) + 0.05 / _NUM_BUCKETS
    )
    return LanguageModel(
        languages,
        np.ascontiguousarray(np.log(frequencies), np.float32),
        script_counts > MIN_SCRIPT_SHARE * script_counts.sum(axis=0),
        switch_penalty,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, lang_pred, score and language ``spans`` for each row of ``docs``.

    ``score`` is the fraction of letters assigned to ``lang_pred``, weighted by span confidence.
    A span covers its first through last letter, as code point offsets with an exclusive end.
    A null text or one without letters gets ``und``, score 0 and no spans. Ties resolve to the
    language with the most training rows. A text entirely in unknown scripts also gets that
    language, with score 0. Predictions use only ``text``, without truncation. Empty input returns
    an empty result.
    """
    # Limit the slice size because the score matrix grows with words times languages.
    slice_size = min(2 * SLICE_SIZE, 16 * SLICE_SIZE // len(model.languages))
    identify_udf = make_batch_udf(
        docs.sparkSession, LanguageModel.identify, model, PREDICTION_SCHEMA, slice_size
    )
    return docs.select("doc_id", identify_udf(sanitize_text()).alias("found")).select(
        "doc_id", "found.*"
    )


def viterbi(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Decode each sequence's highest-scoring label path, subtracting ``penalty`` per switch."""
    order, step_offsets = arrays.time_major_order(offsets)
    # Score of the best path ending in each state, relative to the best path overall.
    path_scores = np.ascontiguousarray(scores.take(order, axis=0).T)
    for prev_start, start, stop in zip(
        [0, *step_offsets], step_offsets, step_offsets[1:]
    ):
        step_scores = path_scores[:, start:stop]
        if start:
            step_scores += np.maximum(
                path_scores[:, prev_start : prev_start + stop - start], -penalty
            )
        step_scores -= np.maximum.reduce(step_scores)
    path = path_scores.argmax(axis=0)
    no_switch = path_scores >= -penalty
    positions = np.arange(len(order))
    for prev_start, start, stop in reversed(
        list(zip(step_offsets, step_offsets[1:], step_offsets[2:]))
    ):
        prev = slice(prev_start, prev_start + stop - start)
        next_labels = path[start:stop]
        np.copyto(
            path[prev], next_labels, where=no_switch[next_labels, positions[prev]]
        )
    labels = np.empty_like(path)
    labels[order] = path
    return labels


def _iter_ngram_hashes(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, yield n-gram hash buckets and offsets for the lowercased, space-padded words."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(words.cast(pa.string())), " ", ""
    )
    characters = Characters(padded)
    codes = characters.codes.astype(np.uint64)
    offsets = characters.offsets
    hashes = np.zeros(len(codes), np.uint64)
    in_bounds = np.ones(len(codes), bool)
    for shift in range(MAX_NGRAM):
        hashes = (hashes + np.roll(codes, -shift)) * arrays.GOLDEN_GAMMA
        buckets = (hashes[in_bounds] >> 64 - _BUCKET_BITS).view(np.int64)
        yield buckets, offsets - shift * np.arange(len(offsets))
        in_bounds[np.maximum(offsets[1:] - 1 - shift, offsets[:-1])] = False


def _count_features(
    languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count n-grams and words per script in one partition, as sparse (flat index, count) rows."""
    counts = np.zeros((len(languages), _NUM_BUCKETS + _NUM_SCRIPTS))
    for batch in batches:
        for language in batch["lang"].unique():
            row = counts[languages.index(language.as_py())]
            texts = (
                batch["text"]
                .filter(pc.equal(batch["lang"], language))
                .cast(pa.string())
            )
            for runs in map(ScriptRuns, iter_slices(texts)):
                word_counts = np.bincount(runs.words.codes).astype(np.float64)
                for buckets, offsets in _iter_ngram_hashes(runs.words.distinct):
                    row[:_NUM_BUCKETS] += np.bincount(
                        buckets, word_counts.repeat(np.diff(offsets)), _NUM_BUCKETS
                    )
                row[_NUM_BUCKETS:] += np.bincount(runs.scripts, minlength=_NUM_SCRIPTS)
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "n": counts.flat[cells]})


@cache
def _script_table() -> np.ndarray:
    """Build a lookup table from code point to script id for letters and combining marks."""
    scripts = np.ones(len(code_points_in(r"\p{L}")), np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 2):
        for first, last in blocks:
            scripts[first : last + 1] = script_id
    return scripts * code_points_in(r"[\p{L}\p{M}]")
