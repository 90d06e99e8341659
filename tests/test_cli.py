"""The command-line runner finds every job and writes results."""

from __future__ import annotations

from admitlens.__main__ import main


def test_runner_writes_a_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "provinces")
    assert main(["top_provinces", small_dir, "--out", out, "--format", "csv"]) == 0
    back = spark.read.option("header", "true").csv(out)
    assert back.columns == ["province", "count"]
    assert back.count() > 0
