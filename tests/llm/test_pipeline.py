"""End-to-end corpus pipeline tests. The email address and low-quality texts are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from curbside.sources.snapshots import table_path
from curbside.workspace import materialize
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_labels_df,
    generate_text,
)
from tests.llm.test_packing import count_sequences, expected_pieces

CLEAN_DOCS = [(n, generate_text(n, 60)) for n in range(100, 130)]
LOW_QUALITY_DOCS = [
    (n, generate_text(n, 60).upper().replace(" ", "!! ")) for n in range(200, 215)
]
PII_TEXT = generate_text(300, 60) + " jo@mail.example"
PII_AND_DUPLICATE_DOCS = [
    (300, PII_TEXT),
    (301, CLEAN_DOCS[0][1] + "  "),
    (302, CLEAN_DOCS[1][1] + " more"),
]


@pytest.fixture
def corpus(spark, tmp_path):
    """Return a function that writes documents and quality labels to a snapshot directory."""

    def write_corpus(rows):
        docs = make_documents_df(spark, rows).withColumn(
            "n_chars", F.length("text").cast("long")
        )
        docs.write.parquet(table_path(str(tmp_path), "documents"))
        labels = [
            (doc_id, int(doc_id < 200))
            for doc_id, _ in CLEAN_DOCS[:20] + LOW_QUALITY_DOCS[:10]
        ]
        make_labels_df(spark, "quality", labels).write.parquet(
            table_path(str(tmp_path), "labels")
        )
        return docs, str(tmp_path)

    return write_corpus


def test_each_stage_processes_previous_stage_output(spark, corpus):
    docs, snapshot_dir = corpus(
        EDGE_CASE_ROWS[:-1] + CLEAN_DOCS + LOW_QUALITY_DOCS + PII_AND_DUPLICATE_DOCS
    )
    quality_filtered = EDGE_CASE_ROWS[3:-1] + CLEAN_DOCS + PII_AND_DUPLICATE_DOCS
    exact_deduped = [
        row for row in dict.fromkeys(quality_filtered) if row != CLEAN_DOCS[0]
    ]
    near_deduped = exact_deduped[:-1]
    redacted = [
        (doc_id, text.replace("jo@mail.example", "[EMAIL]"))
        for doc_id, text in near_deduped
    ]

    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    input_dtypes = docs.dtypes
    for (_, stage), expected in zip(
        cleaning_stages,
        [quality_filtered, exact_deduped, near_deduped, redacted],
        strict=True,
    ):
        docs = materialize(stage(spark, docs, snapshot_dir))
        assert (
            docs.dtypes == input_dtypes
            and docs.filter("n_chars != length(text)").isEmpty()
        )
        assert_same_rows(docs.select("doc_id", "text"), expected)
    packed_rows = packing_stage(spark, docs, snapshot_dir).collect()
    assert_same_rows([row[:5] for row in packed_rows], expected_pieces(redacted))
    count_sequences(packed_rows)


def test_failed_run_resumes_after_last_completed_stage(
    spark, corpus, tmp_path, monkeypatch, capsys
):
    executed_stages = []

    def make_filter_stage(name, condition):
        def stage(spark, docs, sf_dir):
            executed_stages.append(name)
            return docs.filter(condition)

        return name, stage

    args = [corpus(CLEAN_DOCS)[1], str(tmp_path / "output")]
    even_stage = make_filter_stage("even", "doc_id % 2 = 0")
    failing_stage = make_filter_stage("low", "assert_true(doc_id < 110) IS NULL")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [even_stage, failing_stage])
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.main(args, spark)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [even_stage, make_filter_stage("low", "doc_id < 110")],
    )
    for _ in range(2):
        corpus_pipeline.main(args, spark)
    stage_counts = [
        line.split("\t")[:2] for line in capsys.readouterr().out.splitlines()
    ]
    assert (
        executed_stages == ["even", "low", "low"]
        and stage_counts == [["even", "15"], ["low", "5"]] * 2
    )


def test_empty_corpus_produces_no_sequences(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([])[1]).isEmpty()
