"""Tests for PII detection and redaction. All addresses, numbers and secrets are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbside.llm.pii import PiiModel, default_model, detect_pii, redact
from curbside.llm.pii_candidates import FEATURES
from curbside.llm.pii_examples import generate_annotated_sentences
from curbside.llm.queries import personal_data
from curbside.sources.snapshots import load_with_inferred_schema, table_path
from tests.comparison import assert_same_rows, physical_plan
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df

BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def base_spans(text):
    def is_valid(kind, value):
        digits = list(map(int, re.findall("[0-9]", value)))[::-1]
        luhn_sum = sum(digits[0::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, pattern in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


@pytest.fixture
def model(spark) -> PiiModel:
    return default_model(spark)


def test_base_spans_match_reference_regexes(spark, small, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"@@..  -+(_a7\n😀٣",
        "0255",
        "256",
        "1.2.",
        "+1 555",
        "b.c",
        "4111 1111 1111 1111",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(600)] + [
        None,
        "a@b.c_d@e.f",
    ]
    texts += [
        row.text
        for row in load_with_inferred_schema(spark, small, "documents").collect()
    ]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    pii_df = personal_data(spark, str(tmp_path))
    assert not re.search("Python|Arrow|Exchange", physical_plan(pii_df))
    for row, spans in zip(
        sorted(pii_df.collect()), map(base_spans, texts), strict=True
    ):
        counts = [
            sum(span.startswith(kind) for span in spans) for kind in BASE_PATTERNS
        ]
        assert row[1:6] == (
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert [span for span in row.spans.split(",") if span in spans] == spans


def test_redacts_additional_pii_based_on_format_and_context(spark, model):
    redactions = {
        "\ufeff😀 write to jo@mail.example.": "\ufeff😀 write to [EMAIL].",
        "jo [at] mail [dot] org is mine": "[EMAIL] is mine",
        "Please call 555-0134 today": "Please call [PHONE] today",
        "at (212) 555-0134 or 2001:db8::7334": "at [PHONE] or [IP]",
        "4111111111111111 4111111111111111": "[CARD] [CARD]",
        "pay to GB82WEST12345698765432 now": "pay to [IBAN] now",
        "SSN: 000-12-3456": "SSN: [NATIONAL_ID]",
        'token = "0123456789abcdef0123456789abcdef"': 'token = "[SECRET]"',
        "+1 555 0134@mail.example, 10.0.0.1@mail.example": "[PHONE][EMAIL], [EMAIL]",
    }
    non_pii_texts = [
        "order no. 555-0134 has shipped",
        "commit 0123456789abcdef0123456789abcdef",
        "on 2024-01-15 at 12:30:45, licensed under version 4.0.",
        "we met at noon. Then 4111111111111112 stars shone",
    ]
    cases = redactions | dict(zip(non_pii_texts, non_pii_texts))
    redacted_df = redact(make_documents_df(spark, enumerate(cases)), model)
    assert_same_rows(redacted_df, make_documents_df(spark, enumerate(cases.values())))


def test_precision_and_recall_on_unseen_sentences(spark, model):
    sentences = generate_annotated_sentences(1_000, seed=1)
    docs = make_documents_df(
        spark, enumerate(sentence["text"] for sentence in sentences)
    )
    spans = detect_pii(docs, model).select("doc_id", F.inline("spans"))
    predicted = set(
        map(tuple, spans.select("doc_id", "kind", "start", "end").collect())
    )
    expected = {
        (n, *span.values())
        for n, sentence in enumerate(sentences)
        for span in sentence["spans"]
    }
    assert len(predicted & expected) >= 0.96 * max(len(predicted), len(expected))


def test_sql_compiled_trees_match_fitted_trees(spark, model):
    features = np.random.default_rng(2).choice(
        [0, 0, 1, 1, 9, 16, 40], (200, len(FEATURES))
    )
    features_df = spark.createDataFrame(features.tolist(), list(FEATURES)).select(
        F.struct("*").alias("r")
    )
    margins = [
        margin for (margin,) in features_df.selectExpr(model.trees.sql("r")).collect()
    ]
    assert margins == pytest.approx(model.trees.margins(features))


def test_edge_cases_and_long_repetitive_texts_are_unchanged(spark, model):
    repetitive_texts = [
        "1" * 200_000,
        "@" + "a" * 200_000,
        "1-" * 100_000,
        "x " + "a." * 100_000 + " dot ",
    ]
    docs = make_documents_df(spark, [*EDGE_CASE_ROWS, *enumerate(repetitive_texts)])
    assert redact(docs, model).columns == docs.columns
    assert_same_rows(redact(docs, model), docs)
    assert detect_pii(make_documents_df(spark, []), model).isEmpty()


def test_redacts_thousands_of_spans_in_one_document(spark, model):
    docs = make_documents_df(
        spark, [(1, "é a@b.c, 1.2.3.4; " * 2_560 + "a@" + "b." * 50_000 + "c")]
    )
    assert redact(docs, model).first().text == "é [EMAIL], [IP]; " * 2_560 + "[EMAIL]"
