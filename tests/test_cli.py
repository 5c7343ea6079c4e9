"""The command-line entry lists every job and runs one."""

from __future__ import annotations

from quarry.__main__ import available_jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "pricing_summary:" in out and "trip_cleanup:" in out
    assert all(fn.__doc__ for fn in available_jobs().values())


def test_runs_a_job(spark, folder, capsys):
    assert main(["revenue_change", folder]) == 0
    assert "revenue" in capsys.readouterr().out
