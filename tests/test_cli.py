"""The command-line runner finds jobs by name and writes their result."""

import pytest


def test_shared_dir_follows_the_session(spark):
    from comptoir.session import new_run_dir, shared_dir
    base = shared_dir(spark)
    assert base and spark.sparkContext.getCheckpointDir()
    run = new_run_dir(spark, "job")
    assert run.startswith(f"{base}/comptoir/job/")
    assert new_run_dir(spark, "job") != run
