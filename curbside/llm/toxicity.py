"""Toxicity scoring with exact k-nearest-neighbour search on TF-IDF cosine similarity.

With a full vocabulary, nearest neighbours match on topic rather than toxicity. The vectors
therefore have one column per word or stem associated with the toxic label, plus a single
out-of-vocabulary (OOV) column so that cosine similarity still reflects toxic term density.

The vocabulary and training examples come from a bounded sample of labelled documents; document
frequencies come from the whole corpus. The example index is broadcast, so scoring takes one pass
without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm import arrays
from curbside.llm.arrays import SPARSE_VECTOR, SparseRows
from curbside.llm.batches import make_batch_udf, prepare_workers, iter_slices
from curbside.llm.block_max import BlockMaxIndex
from curbside.llm.expressions import sanitize_text
from curbside.llm.fitting import Calibration, labelled_sample
from curbside.llm.strings import Words, alphanumeric_words
from curbside.schemas import LONG, TEXT, record
from curbside.workspace import temporary_table

STEM_LENGTHS = (4, 6)
CALIBRATION_EXAMPLES = 2_000
MAX_EVIDENCE_EXAMPLES = 3
# Smoothing added to the cosine distance before inversion, so no single neighbour dominates.
_NEAREST = 0.1

PREDICTION_SCHEMA = (
    "struct<score: double, terms: array<string>,"
    " evidence: array<struct<doc_id: long, similarity: double, toxic: boolean>>>"
)
# Term counts over all examples and over toxic ones, and the maximum in any one toxic example.
_TERM_COUNTS_SCHEMA = record(
    term=TEXT, total=LONG, toxic=LONG, most=LONG, toxic_examples=LONG
)


@dataclass(frozen=True)
class TermCounter:
    """Count vectorizer over ``terms``, with a final column for out-of-vocabulary words."""

    terms: pa.Array

    def counts(self, texts: pa.Array) -> SparseRows:
        words = alphanumeric_words(texts)
        matches = [pc.index_in(form, self.terms) for form in _term_forms(words)]
        columns = np.array([indices.fill_null(-1).to_numpy() for indices in matches])
        oov_columns = np.where((columns < 0).all(axis=0), len(self.terms), -1)
        return _count_columns(words, np.vstack([columns, oov_columns]))

    def vectors(self, texts: pa.Array) -> pa.Array:
        return self.counts(texts).to_arrow()


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN classifier over an index of labelled TF-IDF vectors."""

    counter: TermCounter
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    toxic: np.ndarray
    neighbours: int
    calibration: Calibration = Calibration(0.0, -np.inf)

    def vote(self, rows: np.ndarray, similarities: np.ndarray) -> float:
        """Return the fraction of toxic neighbours, weighted by inverse distance."""
        weights = similarities / (1 - similarities + _NEAREST)
        return weights @ self.toxic[rows] / (weights.sum() + 1)

    def score(self, texts: pa.Array) -> pa.Array:
        """Return a ``PREDICTION_SCHEMA`` struct for each text."""
        vectors = tf_idf(self.counter.counts(texts), self.idf)
        cache, results = {}, []
        for terms, weights in map(vectors.row, range(len(texts))):
            cache_key = terms.tobytes() + weights.tobytes()
            if cache_key not in cache:
                rows, similarities = self.index.search(terms, weights, self.neighbours)
                cache[cache_key] = (
                    self.vote(rows, similarities),
                    rows[:MAX_EVIDENCE_EXAMPLES],
                    similarities[:MAX_EVIDENCE_EXAMPLES],
                )
            results.append(cache[cache_key])
        votes, nearest, similarities = zip(*results)
        rows = np.concatenate(nearest)
        in_vocabulary = vectors.columns < len(self.counter.terms)
        evidence = arrays.to_struct(
            doc_id=self.example_ids[rows],
            similarity=np.concatenate(similarities),
            toxic=self.toxic[rows],
        )
        terms = self.counter.terms.take(vectors.columns[in_vocabulary])
        return arrays.to_struct(
            score=self.calibration.probability(np.array(votes)),
            terms=arrays.to_lists(
                terms, arrays.lengths_to_offsets(in_vocabulary)[vectors.offsets]
            ),
            evidence=arrays.to_lists(
                evidence, arrays.lengths_to_offsets(list(map(len, nearest)))
            ),
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    max_examples: int = 20_000,
    neighbours: int = 9,
) -> ToxicityModel:
    """Index up to ``max_examples`` labelled documents by all their discriminative terms.

    A label above 0 means toxic. Null labels and labels without a matching document are ignored.
    Examples are deduplicated by id and by text, keeping the highest label. With no examples,
    every score is 0.
    """
    prepare_workers(docs.sparkSession)
    by_text = labelled_sample(docs, labels, label_column, max_examples).groupBy("text")
    deduplicated = by_text.agg(F.min("doc_id").cast("long"), F.max("label") > 0)
    with temporary_table(deduplicated.toDF("text", "doc_id", "toxic")) as train_df:
        vocabulary = _select_discriminative_terms(train_df)
        counter = TermCounter(vocabulary["term"].combine_chunks())
        count_udf = make_batch_udf(
            docs.sparkSession, TermCounter.vectors, counter, SPARSE_VECTOR
        )
        examples = train_df.select(
            "doc_id", "toxic", count_udf(F.col("text")).alias("counts")
        ).toArrow()

    idf = _inverse_document_frequencies(
        docs, count_udf(sanitize_text()), len(counter.terms) + 1
    )
    counts = SparseRows.from_arrow(examples["counts"].combine_chunks())
    ids = examples["doc_id"].to_numpy()
    toxic = examples["toxic"].to_numpy()
    order = _order_by_top_term(tf_idf(counts, idf), ids, other_words=len(counter.terms))
    index = BlockMaxIndex(tf_idf(counts.take(order), idf), len(idf))
    model = ToxicityModel(counter, idf, index, ids[order], toxic[order], neighbours)
    if not len(order):
        return model
    is_marginal = np.append(vocabulary["marginal"].to_numpy(), False)
    return replace(
        model, calibration=_calibrate(model, counts.take(order), is_marginal)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id, score, matched vocabulary ``terms`` and ``evidence`` for each row of ``docs``.

    ``score`` is the calibrated probability that the text is toxic, and ``evidence`` lists its
    nearest neighbours. A text that is null, empty or has no words has no neighbours and is scored
    as if all were non-toxic. Similarity ties are broken deterministically by a hash of the example
    ids. Scoring uses only ``text``, without truncation. Empty input gives an empty result.
    """
    score_udf = make_batch_udf(
        docs.sparkSession, ToxicityModel.score, model, PREDICTION_SCHEMA
    )
    return docs.select("doc_id", score_udf(sanitize_text()).alias("scored")).select(
        "doc_id", "scored.*"
    )


def tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Return L2-normalized TF-IDF vectors, using square-root term frequencies."""
    values = np.sqrt(counts.values, dtype=np.float64) * idf[counts.columns]
    norms = np.sqrt(arrays.segment_sums(values**2, counts.offsets))
    return counts._replace(values=values / norms.repeat(np.diff(counts.offsets)))


def _term_forms(words: Words) -> list[pa.Array]:
    """Return the lowercased distinct words and their prefix stems, which end in an asterisk."""
    lower = pc.utf8_lower(words.distinct.cast(pa.string()))
    stems = (pc.utf8_slice_codeunits(lower, 0, length) for length in STEM_LENGTHS)
    return [lower, *(pc.binary_join_element_wise(stem, "*", "") for stem in stems)]


def _count_columns(words: Words, columns: np.ndarray) -> SparseRows:
    """Count terms per text. Each row of ``columns`` maps distinct words to columns (-1 if none)."""
    text_indices = arrays.offsets_to_segment_ids(words.offsets)
    positions = [np.flatnonzero((row >= 0)[words.codes]) for row in columns]
    term_ids = np.concatenate(
        [row[words.codes[pos]] for row, pos in zip(columns, positions)]
    )
    return SparseRows.counting(
        text_indices[np.concatenate(positions)], term_ids, len(words.offsets) - 1
    )


def _aggregate_term_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for is_toxic in (False, True):
            texts = (
                batch["text"]
                .filter(pc.equal(batch["toxic"], is_toxic))
                .cast(pa.string())
            )
            for chunk in iter_slices(texts):
                terms, counts = _count_terms(chunk)
                totals, max_counts = np.zeros((2, len(terms)), np.int64)
                np.add.at(totals, counts.columns, counts.values)
                np.maximum.at(max_counts, counts.columns, counts.values)
                toxic_stats = (
                    stat * is_toxic
                    for stat in (totals, max_counts, np.bincount(counts.columns))
                )
                yield pa.record_batch(
                    [terms, totals, *toxic_stats], _TERM_COUNTS_SCHEMA.names
                )


def _count_terms(texts: pa.Array) -> tuple[pa.Array, SparseRows]:
    """Return all terms and, per text, the number of distinct words matching each term."""
    words = alphanumeric_words(pc.utf8_lower(texts))
    word_counts = SparseRows.counting(
        arrays.offsets_to_segment_ids(words.offsets), words.codes, len(texts)
    )
    forms = _term_forms(words)
    terms = pa.concat_arrays(forms).dictionary_encode()
    columns = terms.indices.to_numpy().reshape(len(forms), len(words.distinct))
    unique_words = Words(word_counts.offsets, word_counts.columns, words.distinct)
    return terms.dictionary, _count_columns(unique_words, columns)


def _select_discriminative_terms(examples: DataFrame) -> pa.Table:
    """Select terms significantly overrepresented in toxic examples, ranked by log-likelihood ratio.

    A stem is counted once per distinct matching word in an example, so inflected forms help
    identify toxic terms in languages with few examples. The toxic example with the highest count
    is capped at one, so that a single example cannot qualify a term. A ``marginal`` term would not
    have qualified with one fewer toxic example.
    """
    partial_counts = examples.mapInArrow(_aggregate_term_counts, _TERM_COUNTS_SCHEMA)
    sums = [F.sum(name).alias(name) for name in ("total", "toxic", "toxic_examples")]
    with temporary_table(
        partial_counts.groupBy("term").agg(*sums, F.max("most").alias("most"))
    ) as terms:
        totals = terms.agg(*sums).first()
        base_rate = ((totals.toxic or 0) + 1) / ((totals.total or 0) + 2)
        # Require a log-likelihood ratio above ln(n + 1), and odds several times the baseline.
        min_llr = np.log(examples.count() + 1)
        min_rate = 6 * base_rate / (1 + 5 * base_rate)

        def log_likelihood_ratio(toxic: Column, total: Column) -> Column:
            """Return the log-likelihood ratio (LLR) of a term's toxic rate versus ``base_rate``."""
            rate = F.try_divide(toxic, total)
            non_toxic_llr = F.coalesce(
                (total - toxic) * F.ln((1 - rate) / (1 - base_rate)), F.lit(0)
            )
            return F.when(
                rate >= min_rate, toxic * F.ln(rate / base_rate) + non_toxic_llr
            ).otherwise(0)

        def llr_excluding(count: Column) -> Column:
            return log_likelihood_ratio(terms.toxic - count, terms.total - count)

        excess_count = terms.most - 1
        mean_count = F.try_divide(terms.toxic, terms.toxic_examples)
        is_marginal = (terms.toxic_examples <= 2) | (
            llr_excluding(excess_count + mean_count) <= min_llr
        )
        selected = (
            terms.filter("toxic_examples > 1")
            .select(
                "term",
                llr_excluding(excess_count).alias("evidence"),
                is_marginal.alias("marginal"),
            )
            .filter(F.col("evidence") > min_llr)
        )
        return selected.orderBy(F.desc("evidence"), "term").toArrow()


def _inverse_document_frequencies(
    docs: DataFrame, counts: Column, n_columns: int
) -> np.ndarray:
    doc_terms = docs.select(F.explode(counts["columns"]).alias("column"))
    doc_counts = doc_terms.groupBy("column").count().toArrow()
    frequencies = np.zeros(n_columns)
    frequencies[doc_counts["column"].to_numpy()] = doc_counts["count"].to_numpy()
    return 1 + np.log((1 + docs.count()) / (1 + frequencies))


def _order_by_top_term(
    vectors: SparseRows, ids: np.ndarray, other_words: int
) -> np.ndarray:
    """Argsort the examples by their top-weighted vocabulary term to tighten block-max bounds."""

    def get_top_term(row: int) -> int:
        terms, weights = vectors.row(row)
        return (
            terms[np.argmax(weights * (terms != other_words))]
            if len(terms)
            else other_words
        )

    return np.lexsort(
        (arrays.mix64(ids.view(np.uint64)), list(map(get_top_term, range(len(ids)))))
    )


def _calibrate(
    model: ToxicityModel, counts: SparseRows, is_marginal: np.ndarray
) -> Calibration:
    """Fit the calibration curve on leave-one-out scores for a sample of the examples."""
    sample_indices = np.argsort(arrays.mix64(model.example_ids.view(np.uint64)))[
        :CALIBRATION_EXAMPLES
    ]
    votes = []
    for held_out in sample_indices:
        terms, term_counts = counts.row(held_out)
        mask = ~(is_marginal[terms] & model.toxic[held_out])
        query = tf_idf(
            SparseRows(np.array([0, mask.sum()]), terms[mask], term_counts[mask]),
            model.idf,
        )
        rows, similarities = model.index.search(*query.row(0), model.neighbours + 1)
        neighbours = np.flatnonzero(rows != held_out)[: model.neighbours]
        votes.append(model.vote(rows[neighbours], similarities[neighbours]))
    return Calibration.fit(np.array(votes), model.toxic[sample_indices])
