"""The command line runs one job and writes its result to a new folder."""

from __future__ import annotations

import pytest

from tillflow.__main__ import jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "category_breakdown" in listed and "stream_ingest" in listed
    assert set(listed) == set(jobs())


def test_runs_a_job_into_a_new_folder(spark, sf0001, scratch):
    out = f"{scratch}/top_users"
    assert main(["top_users", sf0001, "--show", "0", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10
    with pytest.raises(Exception):
        main(["top_users", sf0001, "--show", "0", "--out", out])


def test_report_goes_out_as_text(spark, sf0001, scratch):
    out = f"{scratch}/report"
    assert main(["report_markdown", sf0001, "--show", "0", "--out", out]) == 0
    assert spark.read.text(out, wholetext=True).first().value.startswith("# Sales up to")
