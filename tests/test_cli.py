"""The command line lists jobs and runs one into a new folder."""

from __future__ import annotations

import os

from placelens.__main__ import jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = {line.split(":", 1)[0] for line in capsys.readouterr().out.splitlines()}
    assert {"place_summary", "nearby_places", "enrich_review_stream"} <= listed
    assert listed == set(jobs())


def test_runs_a_job_into_a_folder(spark, sf_small, scratch):
    out = os.path.join(scratch, "summary")
    assert main(["place_summary", sf_small, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1
