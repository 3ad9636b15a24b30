"""Tests that jobs using sampling, salting or row numbers are deterministic under task retries."""

import pytest

from panelspark.plans.catalog import discover_all_jobs
from tests.comparison import assert_same_rows


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle output and cached blocks, leaving only shared storage."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name",
    [
        "applicant_cohorts",
        "grade_label_counts",
        "monthly_drift",
        "nearest_donor_grades",
        "nearest_rows_imputation",
        "stratified_client_split",
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, odd_dir, name):
    result_df = discover_all_jobs()[name](spark, odd_dir)
    expected = result_df.toArrow()
    simulate_executor_loss(spark)

    assert_same_rows(result_df, expected)
