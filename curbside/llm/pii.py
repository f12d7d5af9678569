"""PII detection and redaction using regex candidate generators and gradient-boosted trees.

Well-formed email addresses, IPv4 addresses, card numbers and international phone numbers are
always detected; these are the *base* spans. Looser patterns generate additional candidates:
obfuscated emails, IPv6 addresses, short or adjacent card numbers, national phone numbers and IDs,
IBANs and secrets. The trees score these on format and context features, and the calibrated
probability is compared with a threshold.

The trees are compiled into a SQL expression, so detection and redaction use only built-in
functions and run in a single pass without a shuffle.
"""

import json
from collections.abc import Mapping
from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.boosting import BoostedTrees
from curbside.llm.expressions import let, exclusive_scan, sanitize_text
from curbside.llm.fitting import Calibration
from curbside.llm.pii_candidates import (
    FEATURES,
    KINDS,
    candidates,
    features,
    passes_base_check,
)
from curbside.llm.pii_examples import generate_annotated_sentences

ANNOTATED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, end: int>>"
)

# Minimum probability for redacting a span. Lower for kinds where a leak does more harm.
THRESHOLDS = dict.fromkeys(KINDS, 0.5) | dict.fromkeys(
    ("national_id", "iban", "secret"), 0.4
)

_WIDE, _BYTES = "UTF-32", 4


class PiiModel(NamedTuple):
    trees: BoostedTrees
    calibration: Calibration
    thresholds: Mapping[str, float] = THRESHOLDS


def train_pii_model(annotated_df: DataFrame, max_candidates: int = 50_000) -> PiiModel:
    """Train a PII model on texts and their ground-truth spans, given in ``ANNOTATED_SCHEMA``.

    At most ``max_candidates`` candidates are sampled by hash. Three quarters are used to fit the
    trees and the rest are held out for calibration.
    """
    candidates_df = annotated_df.select(
        "spans", F.explode(let(sanitize_text(), candidates)).alias("found")
    )
    candidate = F.col("found")
    span = F.struct("found.kind", "found.start", "found.end")
    is_pii = F.coalesce(F.array_contains("spans", span), F.lit(False)).cast("int")
    sample_df = (
        candidates_df.filter(~candidate.base)
        .orderBy(F.xxhash64(candidate), candidate)
        .limit(max_candidates)
    )
    rows = sample_df.select(
        is_pii.alias("label"), features(candidate).alias("features")
    ).collect()
    feature_matrix = np.array([row.features for row in rows], int).reshape(
        -1, len(FEATURES)
    )
    labels = np.array([row.label for row in rows], int)
    held_out = np.arange(len(feature_matrix)) % 4 == 0
    trees = BoostedTrees.fit(FEATURES, feature_matrix[~held_out], labels[~held_out])
    return PiiModel(
        trees,
        Calibration.fit(trees.margins(feature_matrix[held_out]), labels[held_out]),
    )


@cache
def default_model(spark: SparkSession) -> PiiModel:
    """Train a model on the built-in synthetic sentences, for corpora without annotations."""
    records = F.from_json(
        F.lit(json.dumps(generate_annotated_sentences())),
        f"array<struct<{ANNOTATED_SCHEMA}>>",
    )
    return train_pii_model(spark.range(1, numPartitions=1).select(F.inline(records)))


def detect_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return doc_id and PII ``spans`` (start, end, kind, base, probability) for each input row.

    Spans are sorted by start. Offsets are zero-based code point positions with an exclusive end.
    All base spans are returned, even if they overlap; other spans are dropped if earlier spans
    cover them. Spans with identical offsets are ordered base first, then by descending
    probability. Null or empty texts have no spans. Detection uses only ``text``, without
    truncation. Empty input returns an empty DataFrame.
    """
    return _with_spans(docs.select("doc_id", "text"), model).select(
        "row.doc_id", "spans"
    )


def redact(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Null texts, texts without PII and all other columns are left unchanged.
    """
    spans_df = _with_spans(docs, model)
    redacted_text = F.when(
        F.size("spans") > 0, _redact_spans(F.col("text"), F.col("spans"))
    )
    row = F.col("row").withField("text", redacted_text.otherwise(F.col("row.text")))
    return spans_df.select(row.alias("row")).select("row.*")


def _with_spans(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return each input row as a ``row`` struct, with its sanitized ``text`` and PII ``spans``."""
    slope, intercept = model.calibration
    probability_sql = (
        f"1 / (1 + exp(-({slope!r}D * {model.trees.sql('each')} + {intercept!r}D)))"
    )
    thresholds = F.create_map(
        *(F.lit(item) for pair in model.thresholds.items() for item in pair)
    )

    def featurize(candidate: Column) -> Column:
        fields = (
            candidate[name].alias(name) for name in ("start", "end", "kind", "base")
        )
        return F.struct(
            F.struct(*fields).alias("span"), features(candidate).alias("features")
        )

    valid_candidates = F.filter(
        candidates(F.col("text")), lambda c: ~c.base | passes_base_check(c)
    )
    scored = F.zip_with(
        F.col("found.span"),
        F.expr(f"transform(found.features, each -> {probability_sql})"),
        lambda span, prob: span.withField(
            "probability", F.when(span.base, 1).otherwise(prob)
        ),
    )
    accepted = F.filter(
        scored, lambda span: span.base | (span.probability >= thresholds[span.kind])
    )
    return (
        docs.select(F.struct("*").alias("row"), sanitize_text().alias("text"))
        .withColumn("found", F.transform(valid_candidates, featurize))
        .select(
            "row",
            "text",
            let(_sort_spans(accepted), _drop_covered_spans).alias("spans"),
        )
    )


def _sort_spans(spans: Column) -> Column:
    def with_sort_key(span: Column) -> Column:
        sort_key = F.struct(span.start, -span.end, ~span.base, -span.probability)
        return F.struct(sort_key.alias("order"), span.alias("span"))

    return F.sort_array(F.transform(spans, with_sort_key))["span"]


def _running_max_end(spans: Column) -> Column:
    """For each span, return the maximum end offset of the preceding spans."""
    return let(
        spans["end"], lambda ends: exclusive_scan(ends, lambda a, b: F.greatest(a, b))
    )


def _drop_covered_spans(spans: Column) -> Column:
    def filter_spans(prev_max_ends: Column) -> Column:
        return F.filter(
            spans, lambda span, i: span.base | (span.end > prev_max_ends[i])
        )

    return let(_running_max_end(spans), filter_spans)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, using a fixed-width encoding for constant-time indexing."""

    def build_redacted_text(encoded: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            chunk = F.substring(
                encoded, start * _BYTES + 1, F.greatest(end - start, F.lit(0)) * _BYTES
            )
            # The decoder strips a leading BOM, so prepend one to preserve any BOM in the text.
            return F.decode(F.concat(F.lit("\ufeff".encode("utf-32-be")), chunk), _WIDE)

        def redact_span(span: Column, prev_max_end: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            return F.when(
                span.end > prev_max_end,
                F.concat(decode_slice(prev_max_end, span.start), placeholder),
            )

        prefix = F.array_join(
            F.zip_with(spans, _running_max_end(spans), redact_span), ""
        )
        return F.concat(prefix, decode_slice(F.array_max(spans["end"]), F.length(text)))

    return let(F.encode(text, _WIDE), build_redacted_text)
