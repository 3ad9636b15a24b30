import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, rand, spark_partition_id, when
from panelspark.operators.metrics import roc_auc
from panelspark.operators.ordering import (
    BUCKET,
    add_asof_neighbours,
    asof_lookup,
    sort_with_index,
    with_range_bucket,
)
from panelspark.runtime import create_local_df


def test_range_buckets_are_ordered_and_balanced_on_skewed_data(spark):
    df = spark.range(40_000).select(exp(col("id") / 1000).alias("x"))
    bucketed_df, _ = with_range_bucket(df, [], "x")
    buckets = sorted(
        bucketed_df.groupBy(BUCKET).agg(F.min("x"), F.max("x"), count("*")).collect()
    )

    assert len(buckets) == 32 and max(size for *_, size in buckets) < 2_500
    assert all(lower[2] < upper[1] for lower, upper in zip(buckets, buckets[1:]))


def test_asof_neighbours_propagate_across_empty_buckets(spark):
    values = [700, 701, 9_000]
    df = spark.range(10_000).withColumn("mark", when(col("id").isin(values), col("id")))

    for row in add_asof_neighbours(df, "id", "mark").collect():
        assert row.below == max(
            (value for value in values if value <= row.id), default=None
        )
        assert row.above == min(
            (value for value in values if value >= row.id), default=None
        )


@pytest.mark.parametrize("max_asked", [7, 8], ids=["many asked", "few asked"])
def test_asof_lookup_is_independent_of_query_count_threshold(spark, max_asked):
    values = range(0, 9_000, 3)
    query_keys = [-5, 0, 1, 2, 3, 4_000, 8_997, 9_500]
    lookup_df = spark.range(0, 9_000, 3).withColumn("mark", col("id"))
    query_df = create_local_df(spark, zip(query_keys * 2), "id long")

    assert sorted(
        asof_lookup(query_df, lookup_df, "id", "mark", max_asked).collect()
    ) == [
        (
            key,
            max((value for value in values if value <= key), default=None),
            min((value for value in values if value >= key), default=None),
        )
        for key in query_keys
    ]


def test_row_index_is_contiguous_across_partitions(spark):
    unsorted_df = spark.range(300_000).select(
        (col("id") * 7 % 300_000).alias("x"), rand(1)
    )
    indexed_df = sort_with_index(unsorted_df, ["x"], "index")

    assert indexed_df.select(spark_partition_id()).distinct().count() > 1
    assert indexed_df.toArrow()["index"].to_pylist() == list(range(300_000))
    assert indexed_df.filter("index != x").isEmpty()


def test_roc_auc_counts_ties_as_half(spark):
    scores = [0.05, 0.1, 0.1, 0.2, 0.3, 0.3, 0.6, 0.5, 0.8, 0.9]
    df = create_local_df(
        spark, zip([0, 0, 0, 0, 0, 1, 0, 1, 1, 1], scores), "y int, p double"
    )
    assert roc_auc(df, "y", "p").first() == (4, 6, pytest.approx(0.895833, abs=1e-6))
