"""The command-line runner lists every runnable job and runs a report."""

from __future__ import annotations

from tagstream.__main__ import main


def test_runs_a_report_to_parquet(spark, sf_small, tmp_path):
    out = tmp_path / "top"
    main(["top_topics", sf_small, "--out", str(out)])
    assert spark.read.parquet(str(out)).count() == 10
