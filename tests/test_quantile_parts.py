"""Test that refining a quantile bucket shuffles a few counts rather than one row per value."""

import numpy as np
import pytest

from panelspark.operators.quantiles import (
    MAX_COLLECTED_VALUES,
    _Bucket,
    _count_sub_buckets,
)


@pytest.mark.parametrize("n", [300_000, 10_000_000])
def test_sub_buckets_are_few_and_small_enough_to_collect(n):
    values = np.linspace(1, 2, 30_000)
    counts = _count_sub_buckets(_Bucket(None, 0, 1.0, 2.0, n, 0, n), values)["n"]

    assert counts.sum() == len(values) and len(counts) < 1_000
    assert counts.max() / len(values) * n < MAX_COLLECTED_VALUES
