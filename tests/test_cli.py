"""The command-line runner."""

from __future__ import annotations

from searchlens.__main__ import main
from searchlens.plans import JOBS


def test_lists_jobs(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert names == sorted(JOBS) and "top_keywords" in names


def test_runs_a_job_and_writes_parquet(spark, sf0001, tmp_path):
    out = tmp_path / "top"
    assert main(["top_keywords", sf0001, str(out)]) == 0
    written = spark.read.parquet(str(out))
    assert written.columns == ["rank", "keyword", "occurrences"]
    assert written.count() == 50


def test_passes_job_parameters(spark, sf0001, tmp_path):
    out = tmp_path / "top10"
    assert main(["top_keywords", sf0001, str(out), "--set", "k=10"]) == 0
    assert spark.read.parquet(str(out)).count() == 10
    found = tmp_path / "found"
    assert main(["lookup_keyword", sf0001, str(found), "--set", "keyword=of"]) == 0
    assert {r["keyword"] for r in spark.read.parquet(str(found)).collect()} == {"of"}
