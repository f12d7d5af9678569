"""Run one corpus operator on the tables in a snapshot directory."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from curbside.llm import queries
from curbside.session import build_session

JOBS = (
    queries.page_texts,
    queries.document_languages,
    queries.quality_grades,
    queries.toxicity_scores,
    queries.exact_copies,
    queries.near_copies,
    queries.similar_embeddings,
    queries.personal_data,
    queries.token_round_trip,
    queries.packed_sequences,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected job and write its result to Parquet. Job docstrings serve as help text."""
    parser = argparse.ArgumentParser(prog="python -m curbside.llm", description=__doc__)
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine with so many cores"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        job_parser.add_argument("snapshot")
        job_parser.add_argument("output", help="a new Parquet folder")
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(spark or build_session(args.local_cores), args.snapshot).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
