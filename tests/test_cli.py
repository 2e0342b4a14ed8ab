"""The command line finds every job and runs one."""

from __future__ import annotations

from arcflow.__main__ import available_jobs, main


def test_jobs_are_listed():
    names = set(available_jobs())
    assert {"total_flow", "snapshot_conversion", "traffic_report", "incremental_snapshot_append"} <= names
    assert len(names) >= 50


def test_runs_a_job(spark, sf_dir, capsys):
    main(["peak_minutes", sf_dir, "--show", "3"])
    out = capsys.readouterr().out
    assert "mean_state" in out and "|1   |" in out
