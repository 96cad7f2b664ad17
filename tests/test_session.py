"""Test that intermediate results use the shared checkpoint directory, which clusters require."""

from unittest.mock import Mock

import pytest

from cartledger.session import materialize, scratch_path, run_concurrently
from cartledger.sources.database import Database


def mock_unconfigured_cluster_session() -> Mock:
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    return session


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(3), "numbers")

    assert df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in df.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(mock_unconfigured_cluster_session(), "numbers")


def test_cluster_requires_jdbc_url():
    with pytest.raises(RuntimeError, match="jdbc.url"):
        Database.embedded(mock_unconfigured_cluster_session())


def test_run_concurrently_preserves_order_and_job_tags(spark):
    sc = spark.sparkContext
    sc.addJobTag("nightly")
    try:
        results = run_concurrently(
            spark, lambda item: (item, set(sc.getJobTags())), "ab"
        )
    finally:
        sc.removeJobTag("nightly")

    assert results == [("a", {"nightly"}), ("b", {"nightly"})]
