"""Tests that building a feature table uses little disk space beyond its distinct values."""

import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from panelspark.runtime import checkpoint_columnar
from panelspark.sources.tables import write_features
from tests.comparison import assert_same_rows


def test_only_low_cardinality_features_are_dictionary_encoded(spark, tmp_path):
    features_df = spark.range(0, 50_000, 1, 1).selectExpr(
        "log1p(pmod(hash(id), 500)) AS few", "log1p(id) AS many"
    )
    stored_df = write_features(features_df, str(tmp_path / "features"))
    (parquet_file,) = (tmp_path / "features").glob("*.parquet")
    row_group = pq.read_metadata(parquet_file).row_group(0)

    assert stored_df.toArrow().to_pydict() == features_df.toArrow().to_pydict()
    assert [row_group.column(i).has_dictionary_page for i in (0, 1)] == [True, False]


def test_columnar_checkpoint_cleans_up_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*")
        }

    existing_files = list_shuffle_files()
    original_conf = spark.conf.getAll
    counts_df = spark.range(700).selectExpr("id % 7 AS kind").groupBy("kind").count()
    checkpointed_df = checkpoint_columnar(counts_df)
    deadline = time.monotonic() + 5
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.05)

    assert not list_shuffle_files() - existing_files
    assert sorted(checkpointed_df.collect()) == [(kind, 100) for kind in range(7)]
    assert_same_rows(counts_df, checkpointed_df)
    assert spark.conf.getAll == original_conf


def test_tight_option_reduces_file_size_losslessly(spark, tmp_path):
    features_df = spark.range(0, 100_000, 1, 1).selectExpr(
        "log1p(pmod(hash(id), 20000)) AS amount"
    )
    sizes = {}
    for tight in (False, True):
        output_dir = tmp_path / f"tight_{tight}"
        stored_df = write_features(features_df, str(output_dir), tight=tight)
        sizes[tight] = sum(path.stat().st_size for path in output_dir.glob("*.parquet"))
        assert stored_df.toArrow().to_pydict() == features_df.toArrow().to_pydict()

    assert sizes[True] < 0.8 * sizes[False]
