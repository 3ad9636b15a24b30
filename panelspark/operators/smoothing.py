"""LOESS smoothing of a binary outcome against a score, fitted on binned data."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, when
from pyspark.sql.types import StructType

from panelspark.functions.columns import quoted
from panelspark.operators.ordering import (
    MAX_BROADCAST_EDGES,
    count_edges_below,
    quantile_edges_sql,
)
from panelspark.runtime import materialize_lookup

_QUANTILE_BINS = 2048
_EQUAL_WIDTH_BINS = 4096


def bin_outcomes(df: DataFrame, x: str, label: str, by: Sequence[str]) -> DataFrame:
    """Aggregate each non-null group into bins with row count ``n``, label ``y`` and mean ``x``.

    Bins combine equal-width and quantile edges, so binning has little effect on a smooth curve.
    Each group is reduced to at most about 12,000 rows regardless of its size, so it fits in one
    task. ``low`` and ``high`` are the group's minimum and maximum ``x``.
    """
    edges = expr(quantile_edges_sql(quoted(x), _QUANTILE_BINS)).alias("edges")
    bounds_df = df.groupBy(*by).agg(
        F.min(x).alias("low"), F.max(x).alias("high"), edges
    )
    lookup = materialize_lookup(bounds_df, MAX_BROADCAST_EDGES // _QUANTILE_BINS)
    binned_df = count_edges_below(
        df.join(lookup, list(by)), "edges", x, "mass_cell", _QUANTILE_BINS - 1
    )
    width_bin = expr(
        f"floor(try_divide({quoted(x)} - low, high - low) * {_EQUAL_WIDTH_BINS})"
    )
    bin_mean = when(F.min(x) == F.max(x), F.min(x)).otherwise(avg(x))
    return (
        binned_df.groupBy(
            *by, "low", "high", "mass_cell", width_bin, col(label).alias("y")
        )
        .agg(count("*").alias("n"), bin_mean.alias("x"))
        .select(*by, "low", "high", "x", "y", "n")
    )


def _fit_local_quadratic(
    cells: pd.DataFrame, x0: float, n_neighbours: int
) -> float | None:
    """Fit a tricube-weighted quadratic to the rows nearest ``x0`` and evaluate it at ``x0``."""
    offset = cells["x"].to_numpy() - x0
    n = cells["n"].to_numpy()
    outcome = cells["y"].to_numpy()
    distance_order = np.argsort(np.abs(offset), kind="stable")
    bandwidth = abs(
        offset[
            distance_order[np.searchsorted(n[distance_order].cumsum(), n_neighbours)]
        ]
    )
    in_window = np.abs(offset) < bandwidth
    if len(np.unique(offset[in_window])) < 3:
        return None
    weight = n[in_window] * (1 - (np.abs(offset[in_window]) / bandwidth) ** 3) ** 3
    polynomial, _ = np.polynomial.Polynomial.fit(
        offset[in_window], outcome[in_window], 2, w=np.sqrt(weight), full=True
    )
    return float(polynomial(0.0))


def loess_curve(
    df: DataFrame,
    x: str,
    label: str,
    by: Sequence[str],
    span: float = 0.75,
    n_points: int = 80,
) -> DataFrame:
    """Return the ``smoothed`` label on an evenly spaced grid over each non-null group's ``x`` range.

    Each point is a local regression (Cleveland, 1979) on the nearest ``span`` fraction of the
    group's rows.
    """

    def smooth_group(group_key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        grid = np.linspace(cells["low"].iloc[0], cells["high"].iloc[0], n_points)
        n_neighbours = int(span * cells["n"].sum())
        sorted_cells = cells.sort_values("x")
        smoothed = [_fit_local_quadratic(sorted_cells, x0, n_neighbours) for x0 in grid]
        curve = {
            "point": np.arange(n_points),
            "x": grid,
            "smoothed": np.array(smoothed, float),
        }
        return pd.DataFrame({**dict(zip(by, group_key, strict=True)), **curve})

    curve_fields = StructType.fromDDL("point int, x double, smoothed double")
    schema = StructType([*(df.schema[name] for name in by), *curve_fields])
    return (
        bin_outcomes(df, x, label, by).groupBy(*by).applyInPandas(smooth_group, schema)
    )
