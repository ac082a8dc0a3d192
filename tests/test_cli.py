"""Tests for the command-line interface."""

import pytest

from riskloom.cli import discover_jobs, main


def test_options_are_passed_to_job(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "audit")
    options = ["--size", "4", "--no-include-fraud", "--save", output_path]
    assert main(["prediction_audit", small_dir, *options]) == 0
    assert [row.actual for row in spark.read.parquet(output_path).collect()] == [
        False,
        False,
    ]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_jobs())
