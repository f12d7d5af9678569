"""Tests for language identification: held-out accuracy, spans and scripts.

The languages are synthetic.
"""

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from curbside.llm import arrays
from curbside.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
    viterbi,
)
from curbside.llm.queries import document_languages
from curbside.schemas import TEXT, record
from curbside.sources.snapshots import load_with_inferred_schema, table_path
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    make_documents_df,
    generate_text,
)
from tests.rows import make_df

SYLLABLES = {
    "aa": "ka lo mi ne ru ta shi po",
    "bb": "ed wyn och ög ux",
    "cc": "да ни жу ко вы",
}
EXAMPLE_SCHEMA = record(lang=TEXT, text=TEXT)


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    languages = ["aa", "aa", "bb", "cc"]
    rows = [
        {"lang": lang, "text": generate_text(n, 900, SYLLABLES[lang])}
        for n, lang in enumerate(languages)
    ]
    rows_with_nulls = [{"lang": None, "text": "αβγ"}, {"lang": "aa", "text": None}]
    return train_language_model(make_df(spark, EXAMPLE_SCHEMA, rows + rows_with_nulls))


def test_identifies_held_out_documents_without_label_leakage(spark, medium, tmp_path):
    docs_df = load_with_inferred_schema(spark, medium, "documents")
    predictions_df = document_languages(spark, medium)
    is_correct = (F.col("lang") == F.col("lang_pred")).cast("int")
    assert (
        predictions_df.filter("held_out")
        .join(docs_df, "doc_id")
        .agg(F.avg(is_correct))
        .first()[0]
        >= 0.98
    )
    assert predictions_df.filter("NOT score BETWEEN 0 AND 1").isEmpty()

    mislabelled_df = docs_df.withColumn(
        "lang", F.expr("if(crc32(string(doc_id)) % 3 = 1, 'xx', lang)")
    )
    mislabelled_df.write.parquet(table_path(str(tmp_path), "documents"))
    assert_same_rows(document_languages(spark, str(tmp_path)), predictions_df)


def test_splits_mixed_text_into_spans_ignoring_single_foreign_word(model):
    expected_spans = [
        ("aa", f"{generate_text(7, 20)} edwyn {generate_text(8, 20)}"),
        ("bb", generate_text(9, 12, SYLLABLES["bb"])),
        ("cc", "ъ"),
    ]
    text = "😀 " + "; 12 ".join(span_text for _, span_text in expected_spans) + "."
    prediction = model.identify(pa.array(["ed", text]))[1].as_py()
    assert [
        (span["lang"], text[span["start"] : span["end"]])
        for span in prediction["spans"]
    ] == expected_spans
    assert prediction["lang_pred"] == "aa" and 0.6 < prediction["score"] < 0.9


def test_handles_edge_case_rows(spark, model):
    rows = [
        *EDGE_CASE_ROWS[:-1],
        (8, "12 ... \u0301"),
        (9, "αβγ"),
        (10, "ed " * 300 + VERY_LONG_TEXT[:9999]),
    ]
    predictions_df = identify_languages(make_documents_df(spark, rows), model)
    expected = [(n, "und", 0.0) for n in (1, 2, 3, 8)] + [(9, "aa", 0.0)]
    expected += [(n, "aa", 1.0) for n in (4, 5, 5, None, 10)]
    assert_same_rows(
        predictions_df.select("doc_id", "lang_pred", F.round("score")), expected
    )
    assert identify_languages(make_documents_df(spark, []), model).isEmpty()


def test_predicts_undetermined_without_training_data(spark):
    untrained_model = train_language_model(make_df(spark, EXAMPLE_SCHEMA, []))
    predictions = untrained_model.identify(pa.array(["some words", ""])).to_pylist()
    assert [(row["lang_pred"], row["score"]) for row in predictions] == [("und", 0)] * 2
    assert untrained_model.identify(pa.array([""]))[0].as_py()["spans"] == []


def test_viterbi_matches_brute_force():
    offsets = arrays.lengths_to_offsets([3, 0, 7, 1, 7, 5])
    scores = np.random.default_rng(1).normal(size=(offsets[-1], 3))

    def find_best_path(emissions):
        def score_path(path):
            return emissions[
                range(len(emissions)), path
            ].sum() - 0.8 * np.count_nonzero(np.diff(path))

        return max(product(range(3), repeat=len(emissions)), key=score_path)

    expected = [
        state
        for start, stop in pairwise(offsets)
        for state in find_best_path(scores[start:stop])
    ]
    assert viterbi(scores, offsets, 0.8).tolist() == expected
