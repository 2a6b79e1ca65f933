"""The command-line runner."""

import os

from donorlens.__main__ import job_names, main
from tests.conftest import data_dir


def test_lists_jobs_and_building_blocks():
    names = job_names()
    assert {"build_donors", "refresh_all_tables", "filter_not_in", "join_unnest"} <= set(names)


def test_writes_a_job_result(spark, scratch):
    out = os.path.join(scratch, "keys")
    main(["qa_voter_keys", data_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() == 1
