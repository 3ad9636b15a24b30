"""Tests that concurrent model fits stay within the cluster's memory."""

import threading
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array_repeat, lit

from panelspark.runtime import run_fits


def make_feature_matrix(spark, width):
    num_cores = spark.sparkContext.defaultParallelism
    features = array_to_vector(array_repeat(lit(1.0), width)).alias("features")
    return spark.range(0, 100_000 * num_cores, 1, num_cores).select(features)


def runs_one_by_one(rows):
    return set(run_fits(rows, [threading.current_thread] * 2)) == {
        threading.current_thread()
    }


def test_fits_on_wide_rows_run_sequentially_even_with_few_partitions(spark):
    assert runs_one_by_one(make_feature_matrix(spark, 600))
    assert not runs_one_by_one(make_feature_matrix(spark, 8))


def test_nested_fits_split_parent_memory_budget(spark):
    features_df = make_feature_matrix(spark, 300)

    assert run_fits(features_df, [partial(runs_one_by_one, features_df)] * 2) == [
        True,
        True,
    ]
    assert not runs_one_by_one(features_df)
