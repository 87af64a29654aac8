"""Tests that jobs return the same rows after repeated executor loss."""

import pytest

from acclaim.learning.blocks import Blocks
from acclaim.learning.trees.growth import TreeGrower
from acclaim.plans import classifiers, text
from tests.comparing import assert_same_rows


def simulate_executor_loss(spark):
    """Drop all cached blocks and shuffle outputs to simulate losing the only executor."""
    spark_env = spark._jsc.sc().env()
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize("job", [text.tfidf_vocabulary, classifiers.softmax_regression])
def test_job_recovers_from_executor_loss_before_each_pass_and_final_collect(
    spark, sample, job, monkeypatch
):
    def with_executor_loss(func):
        return lambda *args: simulate_executor_loss(spark) or func(*args)

    expected = job(spark, sample).toArrow()
    monkeypatch.setattr(Blocks, "collect", with_executor_loss(Blocks.collect))
    monkeypatch.setattr(
        TreeGrower, "_grow_level", with_executor_loss(TreeGrower._grow_level)
    )
    result = job(spark, sample)
    simulate_executor_loss(spark)
    assert_same_rows(result.toArrow(), expected)
