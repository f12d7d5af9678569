"""Build packed training sequences from raw documents: filter, deduplicate, redact and pack.

Each stage takes (spark, docs, data_dir), where ``data_dir`` is the snapshot directory, and
processes the full output of the previous stage. Every stage except the last returns the
``documents`` columns and passes through any extra columns, regardless of name. All stages read
untruncated text, accept nulls in every column, and return an empty result for empty input.

Run it with ``spark-submit corpus_pipeline.py SNAPSHOT OUTPUT``.
"""

import argparse
import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm import pii
from curbside.llm.exact_dedup import drop_duplicates
from curbside.llm.near_dedup import drop_near_duplicates
from curbside.llm.quality import keep_quality, train_quality_model
from curbside.llm.queries import build_packing_plan
from curbside.session import build_session
from curbside.sources import files
from curbside.sources.snapshots import load_with_inferred_schema, table_path
from curbside.workspace import new_temp_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows rejected by a quality model trained on ``labels``, including null and blank texts.

    Scores depend only on the text, so duplicate rows get the same result. Rows with a probability
    of exactly 0.5 are kept. With fewer than two distinct label values, no rows are dropped.
    """
    return keep_quality(
        docs,
        train_quality_model(docs, load_with_inferred_schema(spark, data_dir, "labels")),
    )


def remove_exact_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate rows whose texts differ only in whitespace, including fully identical rows.

    Keeps the longest text, breaking ties by smallest id (nulls last). Null text counts as empty.
    """
    return drop_duplicates(docs)


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicate texts.

    Identical rows are deduplicated and null ids sort last. Texts with no words never match.
    """
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped.

    Rows are processed independently. Null text stays null and gets a null ``n_chars``.
    """
    redacted = pii.redact(docs, pii.default_model(spark))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a 1,024-token sequence.

    Null or empty text becomes one end-of-document token. Duplicate rows are each packed.
    """
    return build_packing_plan(docs)


STAGES = [
    ("quality", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def write_stages(spark: SparkSession, data_dir: str, output: str) -> dict[str, str]:
    """Write each stage's result as Parquet under ``output`` and return the paths by stage name.

    An interrupted run resumes after its last committed stage. Each attempt writes to a new
    directory keyed by a hash of its input path, so nothing is overwritten and results are reused
    only for the same input path. Use a new ``output`` if the snapshot's files have changed.
    """
    input_path = files.qualify_path(spark, table_path(data_dir, "documents"))
    stage_paths = {}
    for name, stage in STAGES:
        prefix = (
            f"{output}/{name}/{hashlib.sha256(input_path.encode()).hexdigest()[:16]}"
        )
        committed_paths = files.list_committed_folders(spark, f"{prefix}-*")
        if committed_paths:
            stage_paths[name] = committed_paths[0]
        else:
            stage_paths[name] = files.qualify_path(
                spark, f"{prefix}-{uuid.uuid4().hex}"
            )
            result = stage(spark, spark.read.parquet(input_path), data_dir)
            files.writer_with_success_marker(result).parquet(stage_paths[name])
        input_path = stage_paths[name]
    return stage_paths


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing each result as Parquet on shared storage."""
    *_, final_path = write_stages(
        spark, data_dir, new_temp_path(spark, "corpus")
    ).values()
    return spark.read.parquet(final_path)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run or resume the pipeline and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "snapshot", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="folder for the results; name it again to resume"
    )
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine with so many cores"
    )
    args = parser.parse_args(argv)
    spark = spark or build_session(args.local_cores)
    for name, path in write_stages(spark, args.snapshot, args.output).items():
        print(name, spark.read.parquet(path).count(), path, sep="\t")


if __name__ == "__main__":
    main()
