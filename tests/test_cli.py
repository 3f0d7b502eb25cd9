"""The command-line entry point."""

from __future__ import annotations

import datetime as dt
import glob
import tempfile

from table_checks import SMALL, rows_of
from ledgerlens.__main__ import available_jobs, main
from ledgerlens.plans import reports


def test_lists_and_runs_jobs(spark, capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "kpi_summary" in listed and "nightly_refresh" in listed and len(listed) == len(available_jobs()) + 1
    folder = tempfile.mkdtemp(prefix="ledgerlens-cli-") + "/out"
    assert main(["monthly_trend", SMALL, "--output", folder]) == 0
    assert rows_of(spark.read.parquet(folder)) == rows_of(reports.monthly_trend(spark, SMALL))
