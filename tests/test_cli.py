"""The command-line runner: job lookup and a run that writes its result."""

from __future__ import annotations

import pytest

from logtally import cli
from logtally.runtime import fresh_dir


def test_job_lookup():
    names = cli.job_names()
    assert "daily_top_keywords" in names and "word_count" in names
    assert cli.find_job("word_count").__name__ == "run_word_count"
    with pytest.raises(KeyError):
        cli.find_job("no_such_job")


def test_run_writes_the_result(spark, sf001):
    out = fresh_dir(spark, "test-cli")
    assert cli.main(["searches_per_city", "--root", sf001, "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["city", "n_rows"]
    assert written.groupBy().sum("n_rows").first()[0] == spark.read.parquet(
        f"{sf001}/search_log.parquet").count()
