"""Queries that run each corpus operator on full snapshot tables with production settings.

Large outputs such as token IDs are reduced to digests to make runs easy to compare.
"""

import hashlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm import arrays, bpe, packing, pii
from curbside.llm.batches import make_batch_udf
from curbside.llm.embedding_dedup import mark_similar_vectors
from curbside.llm.exact_dedup import mark_duplicates
from curbside.llm.html_extraction import default_extractor, extract_main_text
from curbside.llm.language import identify_languages, train_language_model
from curbside.llm.near_dedup import mark_near_duplicates
from curbside.llm.pii_candidates import GENERATORS, KINDS
from curbside.llm.quality import grade_quality, train_quality_model
from curbside.llm.toxicity import score_toxicity, train_toxicity_model
from curbside.sources.snapshots import load_with_inferred_schema as load

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "byte_bpe_50k.json"


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, holding out a third of the documents from training."""
    docs = load(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    languages_df = identify_languages(
        docs, train_language_model(docs.filter(~held_out))
    )
    n_spans = F.size("spans").alias("n_spans")
    return languages_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_spans
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained by exact deduplication, ignoring whitespace."""
    return mark_duplicates(load(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    vocabulary = _load_vocabulary(bpe.resolve_tokenizer_path(MULTILINGUAL_RANKS))
    digest_schema = "struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>"
    digest_udf = make_batch_udf(spark, _decode_and_digest, vocabulary, digest_schema)
    encoded_df = bpe.encode(load(spark, data_dir, "documents"), vocabulary)
    return encoded_df.select("doc_id", digest_udf(F.col("ids")).alias("both")).select(
        "doc_id", "both.*"
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's cluster and its number of neighbors at cosine similarity >= 0.9."""
    return mark_similar_vectors(load(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(load(spark, data_dir, "pages"), default_extractor())
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in packed 1,024-token training sequences."""
    return build_packing_plan(load(spark, data_dir, "documents"))


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into sequences, replacing each piece's token IDs with a checksum."""
    vocabulary = _load_vocabulary(
        bpe.resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    pieces = packing.split_into_pieces(docs, vocabulary)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (five-word shingle similarity >= 0.75)."""
    return mark_near_duplicates(load(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of its base spans."""
    spans_df = pii.detect_pii(
        load(spark, data_dir, "documents"), pii.default_model(spark)
    )
    base_spans = F.filter("spans", lambda span: span.base)

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    return spans_df.select(
        "doc_id",
        *(
            count_base_spans(gen.kind).alias(f"n_{gen.kind}")
            for gen in GENERATORS
            if gen.base
        ),
        F.sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each document's quality, holding out a fifth of the ratings from training."""
    docs = load(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = train_quality_model(docs, load(spark, data_dir, "labels").filter(~held_out))
    return grade_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "expected_grade",
        "tail_probability",
        (F.col("tail_probability") >= 0.5).alias("kept"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    docs = load(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = train_toxicity_model(
        docs, load(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.get("evidence", 0)["doc_id"].alias("nearest_example"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether doc_id hashes to ``fold`` out of ``of`` folds. Null IDs are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


@cache
def _load_vocabulary(path: Path) -> bpe.Vocabulary:
    if path.suffix == ".json":
        return bpe.Vocabulary.from_tokenizer_file(path)
    return bpe.Vocabulary.from_rank_file(path)


def _decode_and_digest(vocabulary: bpe.Vocabulary, id_lists: pa.Array) -> pa.Array:
    ids, offsets = arrays.from_lists(id_lists)
    id_arrays = np.split(ids.astype("<u4"), offsets[1:-1])
    decoded = vocabulary.decode(id_lists)
    return arrays.to_struct(
        n_tokens=np.diff(offsets),
        ids_sha256=pa.array(
            hashlib.sha256(token_ids).hexdigest() for token_ids in id_arrays
        ),
        decoded_sha256=pa.array(
            hashlib.sha256(text).hexdigest() for text in decoded.to_pylist()
        ),
    )


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, sorted by kind and then start."""

    def with_sort_key(span: Column) -> Column:
        rank = F.array_position(F.lit(list(KINDS)), span.kind)
        formatted = F.concat_ws(":", span.kind, span.start, span.end)
        return F.struct(
            rank.alias("rank"), span.start.alias("start"), formatted.alias("written")
        )

    return F.array_join(F.sort_array(F.transform(spans, with_sort_key))["written"], ",")
