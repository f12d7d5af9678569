"""Tests for running corpus operators from the command line."""

import pytest

from curbside.llm.__main__ import JOBS, main
from curbside.llm.queries import exact_copies
from tests.comparison import assert_same_rows


def test_job_writes_full_result(spark, small, tmp_path):
    output_path = str(tmp_path / "copies")
    main(["exact_copies", small, output_path], spark)
    assert_same_rows(spark.read.parquet(output_path), exact_copies(spark, small))


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)
