"""The command-line runner finds the jobs and runs one."""

import os

from scanvault.__main__ import main


def test_runs_a_job(spark, tables_root, tmp_path):
    out = str(tmp_path / "progress")
    assert main(["complete_patients", os.path.join(tables_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["patient_id", "total_series"]
