"""Tests that backtest scores do not depend on the tree training implementation."""

from unittest.mock import Mock

from panelspark.models import histogram_trees
from panelspark.plans.studies.backtest import walk_forward_backtest
from tests.comparison import assert_same_rows


def test_histogram_trees_bin_once_per_cutoff_and_preserve_scores(
    spark, sample_dir, monkeypatch
):
    params = {"cutoffs": [201512, 201606], "iterations": 2, "depth": 2}
    expected = walk_forward_backtest(spark, sample_dir, **params)
    monkeypatch.setattr(histogram_trees, "MIN_ROWS", 0)
    monkeypatch.setattr(
        histogram_trees, "_binned", bin_spy := Mock(wraps=histogram_trees._binned)
    )

    assert_same_rows(walk_forward_backtest(spark, sample_dir, **params), expected)
    assert bin_spy.call_count == 2
