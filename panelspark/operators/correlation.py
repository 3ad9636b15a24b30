"""Pearson correlations with pairwise deletion of missing values."""

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    expr,
    isnotnull,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelspark.batches import as_matrix, coalesce_batches
from panelspark.functions.columns import to_double_array, quoted
from panelspark.runtime import create_local_df
from panelspark.spec import PanelSpec

_MOMENTS_SCHEMA = (
    "a int, b int, n long, x double, y double, xx double, xy double, yy double,"
    " x_low double, x_high double, y_low double, y_high double"
)


def pearson(x: str, y: str) -> Column:
    """Return a correlation aggregate over rows with both values; null if a column is constant."""
    non_constant = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    # Spark's built-in ``corr`` raises on a constant column in ANSI mode.
    return when(
        non_constant, try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    )


def _compute_moments(x: np.ndarray, y: np.ndarray) -> dict[str, float]:
    """Return the means, centered sums of products, minima and maxima of paired values."""
    with np.errstate(over="ignore", invalid="ignore"):
        means = {"x": x.mean(), "y": y.mean()}
        dx, dy = x - means["x"], y - means["y"]
        products = {"xx": (dx * dx).sum(), "xy": (dx * dy).sum(), "yy": (dy * dy).sum()}
    bounds = {"x_low": x.min(), "x_high": x.max(), "y_low": y.min(), "y_high": y.max()}
    return means | products | bounds


def _compute_chunk_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute moments per chunk and column pair ``a <= b`` over the ``n`` rows with both values."""
    n_columns = len(columns)
    schema = StructType.fromDDL(_MOMENTS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches):
            values = np.ascontiguousarray(as_matrix(chunk.column(0), n_columns).T)
            is_valid, records = ~np.isnan(values), []
            for a, b in combinations_with_replacement(range(n_columns), 2):
                mask = is_valid[a] & is_valid[b]
                if n := np.count_nonzero(mask):
                    records.append(
                        dict(
                            _compute_moments(values[a][mask], values[b][mask]),
                            a=a,
                            b=b,
                            n=n,
                        )
                    )
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return df.select(to_double_array(columns).alias("cells")).mapInArrow(
        summarize, schema
    )


def _merge_moments(moments: DataFrame) -> DataFrame:
    """Combine within- and between-chunk moments into correlations (Chan, Golub and LeVeque 1983)."""
    over_pair = "OVER (PARTITION BY a, b)"
    offsets = [
        f"{v} - sum(n * {v}) {over_pair} / sum(n) {over_pair} AS d{v}" for v in "xy"
    ]
    xx, xy, yy = (f"sum({u}{v} + n * d{u} * d{v})" for u, v in ("xx", "xy", "yy"))
    non_constant = "min(x_low) < max(x_high) AND min(y_low) < max(y_high)"
    r = expr(
        f"if({non_constant}, try_divide({xy}, sqrt({xx} * {yy})), NULL) AS pearson_r"
    )
    return (
        moments.selectExpr("*", *offsets)
        .groupBy("a", "b")
        .agg(F.sum("n").alias("n_pairs"), r)
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_pairs`` and ``pearson_r`` for every ordered pair of columns in a single scan.

    Each task reduces its chunks to a few moments per pair, so input rows are never exploded or
    shuffled. ``pearson_r`` is null if either column is constant over the rows with both values.
    """
    column_pairs = [
        (column_a, column_b, min(a, b), max(a, b))
        for (a, column_a), (b, column_b) in product(enumerate(columns), repeat=2)
    ]
    return (
        create_local_df(
            df.sparkSession,
            column_pairs,
            "column_a string, column_b string, a int, b int",
        )
        .join(_merge_moments(_compute_chunk_moments(df, columns)), ["a", "b"], "left")
        .select(
            "column_a", "column_b", zeroifnull("n_pairs").alias("n_pairs"), "pearson_r"
        )
    )


def entity_means(df: DataFrame, spec: PanelSpec, columns: Sequence[str]) -> DataFrame:
    """Average each column per non-null entity, so that all entities are weighted equally."""
    means = [expr(f"avg({quoted(name)}) AS {quoted(name)}") for name in columns]
    return df.where(isnotnull(spec.entity)).groupBy(spec.entity).agg(*means)
