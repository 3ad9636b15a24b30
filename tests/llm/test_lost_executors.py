"""Tests that jobs using checkpoints or random ordering are deterministic under task retries."""

import pytest

from panelspark.llm import jobs
from tests.comparison import assert_same_rows
from tests.jobs.test_lost_executors import simulate_executor_loss


@pytest.mark.parametrize(
    "job", [jobs.near_duplicate_classes, jobs.source_mix, jobs.embedding_neighbours]
)
def test_result_is_unchanged_after_executor_loss(spark, tiny_dir, job):
    result_df = job(spark, tiny_dir)
    expected = result_df.toArrow()
    simulate_executor_loss(spark)

    assert_same_rows(result_df, expected)
