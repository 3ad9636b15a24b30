import threading
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from panelspark import batches
from panelspark.runtime import (
    cached,
    collect_bounded,
    run_concurrently,
    materialize_lookup,
    partition_by,
    run_fits,
    get_shared_dir,
)
from tests.comparison import assert_same_rows


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(("max_rows", "is_local"), [(10, True), (9, False)])
def test_only_small_lookups_are_collected_to_driver(spark, capsys, max_rows, is_local):
    lookup_df = materialize_lookup(spark.range(10), max_rows)
    lookup_df.explain()

    assert ("LocalTableScan" in capsys.readouterr().out) == is_local
    assert_same_rows(lookup_df, spark.range(10))


def test_collect_bounded_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="at most 3 things"):
        collect_bounded(spark.range(4), "things", 3)


def test_nested_cache_persists_until_outermost_context_exits(spark):
    df = spark.range(17)
    with cached(df):
        with cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])


@pytest.mark.parametrize(("partitions_per_core", "one_by_one"), [(1, False), (3, True)])
def test_fits_run_concurrently_only_on_small_tables(
    spark, partitions_per_core, one_by_one
):
    df = spark.range(
        0, 99, 1, partitions_per_core * spark.sparkContext.defaultParallelism
    )
    threads = run_fits(df, [threading.current_thread] * 2)
    assert (set(threads) == {threading.current_thread()}) == one_by_one


@pytest.mark.parametrize(("before", "after"), [(1, 1), (3, 15)])
def test_partition_count_scales_with_row_width_only_for_large_tables(
    spark, before, after
):
    cores = spark.sparkContext.defaultParallelism
    partitioned_df = partition_by(spark.range(0, 99, 1, before * cores), "id", growth=5)
    assert partitioned_df.rdd.getNumPartitions() == after * cores


def test_partition_size_is_bounded_for_underpartitioned_input(spark):
    cores = spark.sparkContext.defaultParallelism
    for num_rows in (3_000 * cores, 9_000 * cores):
        partitioned_df = partition_by(
            spark.range(0, num_rows, 1, cores), "id", growth=2_000
        )
        assert num_rows / partitioned_df.rdd.getNumPartitions() <= 1_500


@pytest.mark.parametrize("partitions", [2, 70])
def test_batch_sums_are_independent_of_partition_count(spark, partitions):
    def count_and_sum(batch: pa.RecordBatch) -> np.ndarray:
        return np.array([len(batch), batch["id"].to_numpy().sum()])

    df = spark.range(0, 1_000, 1, partitions).select(col("id").cast("double"))
    assert batches.sum_over_batches(df, count_and_sum, 2).tolist() == [1_000, 499_500]


def test_grouped_columns_yields_each_non_null_value_once(monkeypatch):
    monkeypatch.setattr(batches, "_CHUNK_BYTES", 200)
    groups = [None, "a", "b"] * 10
    table = pa.table(
        {"g": groups, "x": [[row, None if row % 2 else -row] for row in range(30)]}
    )
    chunks = {}
    for group, position, values in batches.grouped_columns(table.to_batches(4)):
        chunks.setdefault((group.as_py(), position), []).append(values.tolist())

    assert len(chunks["a", 0]) > 1
    assert sum(chunks["a", 0], []) == list(range(1, 30, 3))
    assert sum(chunks[None, 1], []) == list(range(0, -30, -6))
