"""The command line lists every job and runs one."""

import os
import tempfile

from adtide.__main__ import main


def test_runs_a_job_to_parquet(spark, tiny):
    out = os.path.join(tempfile.mkdtemp(prefix="adtide-cli-"), "isp")
    assert main(["isp_kpi_report", tiny, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
