"""The command line finds every job and runs one."""

from __future__ import annotations

import inspect

from terracarbon.__main__ import available, main

from .conftest import data_root


def test_every_job_is_listed_and_described():
    jobs = available()
    assert len(jobs) >= 70
    assert "landscape_inventory" in jobs and "survey_stream_farm_acreage" in jobs
    assert all(inspect.getdoc(fn) for fn in jobs.values())


def test_run_writes_the_result(spark, tmp_path):
    out = str(tmp_path / "potential")
    assert main(["run", "practice_potential", "--root", data_root("sf0.001"), "--write", out]) == 0
    assert spark.read.parquet(out).count() > 0
