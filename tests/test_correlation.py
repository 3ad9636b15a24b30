"""Tests for correlations merged from per-chunk statistics, validated against full-column results."""

import numpy as np
import pyarrow as pa
import pytest

from panelspark.operators.correlation import correlation_matrix


def test_merged_chunks_match_pairwise_complete_correlation(spark):
    rng, num_rows = np.random.default_rng(0), 3000
    trend = np.linspace(0, 5, num_rows)
    is_even = np.arange(num_rows) % 2 == 0
    columns = {
        "trend": trend,
        "far_from_zero": 1e9 + trend + rng.normal(size=num_rows),
        "even_rows": np.where(is_even, rng.normal(size=num_rows) - trend, np.nan),
        "odd_rows": np.where(is_even, np.nan, trend**2),
        "huge_on_odd_rows": np.where(is_even, 1.0, 1e17) * rng.random(num_rows),
        "constant_on_even_rows": np.where(is_even, 0.1, trend),
        "empty": np.full(num_rows, np.nan),
    }
    df = spark.createDataFrame(pa.table(columns)).repartitionByRange(7, "trend")
    correlations = correlation_matrix(df, list(columns)).collect()

    assert len(correlations) == len(columns) ** 2
    for x_col, y_col, n_pairs, pearson_r in correlations:
        is_complete = ~np.isnan(columns[x_col] + columns[y_col])
        x = columns[x_col][is_complete]
        y = columns[y_col][is_complete]
        has_variance = len(set(x)) > 1 and len(set(y)) > 1

        assert n_pairs == is_complete.sum()
        assert pearson_r == (
            pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-6) if has_variance else None
        )
