"""Helpers for processing a DataFrame's Arrow batches with NumPy.

Numeric values are packed into one array per row, which Spark converts to Arrow many times faster
than separate columns.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_COLLECT_PARTITIONS = 64
_CHUNK_BYTES = 32 * 2**20
_CHUNK_ROWS = 2**15


def as_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of double arrays to a matrix with ``width`` columns; nulls become NaN."""
    combined = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return combined.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int = _CHUNK_ROWS
) -> Iterator[pa.Table]:
    """Combine batches into tables of about ``rows`` rows, or fewer if the byte limit is reached.

    The chunks are large enough for efficient NumPy vectorization, regardless of partition size.
    """
    buffer, n_bytes, n_rows = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        n_bytes = n_bytes + batch.nbytes
        n_rows = n_rows + len(batch)
        if n_bytes >= _CHUNK_BYTES or n_rows >= rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_bytes, n_rows = [], 0, 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def grouped_columns(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, int, np.ndarray]]:
    """Yield ``(group, array position, non-null values)`` from batches of ``(group, array)`` rows.

    Rows are processed in large chunks, so a group is yielded again for every chunk it appears in.
    The chunk size scales with the number of groups in the first batch.
    """
    batch_iter = iter(batches)
    head = list(islice(batch_iter, 1))
    n_groups = sum(len(batch.column(0).unique()) for batch in head)
    for chunk in coalesce_batches(
        chain(head, batch_iter), max(n_groups, 1) * _CHUNK_ROWS
    ):
        groups = chunk.column(0).combine_chunks().dictionary_encode("encode")
        flat = pc.list_flatten(chunk.column(1))
        matrix = flat.fill_null(0).to_numpy().reshape(len(chunk), -1)
        valid = flat.is_valid().to_numpy().reshape(len(chunk), -1)
        codes = groups.indices.to_numpy()
        group_rows = np.split(
            np.argsort(codes, kind="stable"), np.bincount(codes).cumsum()[:-1]
        )
        for group, rows in zip(groups.dictionary, group_rows, strict=True):
            for position, (values, is_valid) in enumerate(
                zip(matrix[rows].T, valid[rows].T)
            ):
                yield group, position, values[is_valid]


def sum_over_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``batch_fn`` returns for each batch.

    Each task computes a partial sum. With many partitions the partial sums are merged in a shuffle,
    so the data collected to the driver stays bounded regardless of cluster size.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_fn, batches), np.zeros(size))
        yield pa.record_batch({"slot": np.arange(size), "total": total})

    partial_df = df.mapInArrow(sum_partition, "slot long, total double")
    if df.rdd.getNumPartitions() > _MAX_COLLECT_PARTITIONS:
        partial_df = partial_df.groupBy("slot").agg(F.sum("total").alias("total"))
    sums = partial_df.toArrow()
    return np.bincount(sums["slot"].to_numpy(), sums["total"].to_numpy(), size).astype(
        float
    )
