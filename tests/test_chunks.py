"""Tests that Python workers process partitions in bounded chunks."""

import numpy as np
import pyarrow as pa
import pytest

from panelspark.batches import coalesce_batches, grouped_columns


def test_chunk_size_is_bounded_for_narrow_rows():
    table = pa.table({"x": np.zeros(500_000)})
    chunk_sizes = [len(chunk) for chunk in coalesce_batches(table.to_batches(10_000))]

    assert sum(chunk_sizes) == len(table) and max(chunk_sizes) <= 40_000


@pytest.mark.parametrize("groups", [1, 4])
def test_grouped_columns_yields_large_but_bounded_chunks(groups):
    row_ids = np.arange(500_000)
    table = pa.table(
        {"g": row_ids % groups, "x": pa.FixedSizeListArray.from_arrays(row_ids, 1)}
    )
    chunk_sizes = [
        len(values) for *_, values in grouped_columns(table.to_batches(10_000))
    ]

    assert sum(chunk_sizes) == len(table) and 30_000 <= max(chunk_sizes) <= 40_000
