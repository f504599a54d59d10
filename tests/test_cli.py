"""The command line lists every ready-to-run job and runs one."""

import os

from starvault.__main__ import main


def test_a_job_runs_and_writes(spark, tables_dir):
    from starvault.session import new_run_folder

    out = new_run_folder(spark, "cli-out")
    assert main(["dim_genre", os.path.join(tables_dir, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 25
