"""Exact quantiles for columns of any size, without sorting or shuffling the full column.

Spark's ``percentile`` collects all distinct values of a group in one task. Here, the first pass
only builds a histogram, whose cumulative counts identify the bucket (``cell``) containing each
requested rank. While that bucket is too large, another pass splits it into finer buckets. A final
pass collects the bounded number of remaining values. Two passes handle millions of values, and
three handle a hundred billion.

Tasks build the histograms with NumPy, one column at a time. Unpivoting the columns so that Spark
can count them costs several times more than the counting itself.
"""

import math
from collections.abc import Callable, Hashable, Iterator, Sequence
from decimal import Decimal
from functools import partial
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelspark.batches import grouped_columns
from panelspark.functions.columns import quoted
from panelspark.runtime import create_local_df

MAX_COLLECTED_VALUES = 250_000

# Dropping this many low bits from a 32-bit float leaves 32 buckets per power of two.
_COARSE_BITS = 18
# Every task emits a row per non-empty sub-bucket, so scale the sub-bucket count with bucket size.
_VALUES_PER_BUCKET = 16_384
_LEAST_PARTS, _MOST_PARTS = 64, 32_768

# Identifies one column's values within a group: (group key, or None if ungrouped; column name).
SeriesKey = tuple[Hashable, str]
# Converts a task's record batches into (group key, column index, values) chunks.
BatchReader = Callable[
    [Iterator[pa.RecordBatch]], Iterator[tuple[pa.Scalar, int, np.ndarray]]
]


class _ValueSource(NamedTuple):
    """Input rows, their batch reader, and the SQL types of the values and of the group key."""

    rows: DataFrame
    read: BatchReader
    kind: str
    group_kind: str


class OrderStatistics(NamedTuple):
    """The total value count of a series and its values at the requested ranks."""

    total: int
    values: list


class _Bucket(NamedTuple):
    """A histogram bucket of ``n`` values in ``[low, high]``, preceded by ``before`` lower ones."""

    grp: Hashable
    col: int
    low: float = -math.inf
    high: float = math.inf
    n: int = 0
    before: int = 0
    total: int = 0
    ranks: Sequence[int] = ()

    def places(self) -> dict[int, int]:
        """Map the index of each requested rank in this bucket to its offset within the bucket."""
        offsets = enumerate(rank - self.before for rank in self.ranks)
        return {
            rank_idx: offset for rank_idx, offset in offsets if 0 <= offset < self.n
        }


def _map_buckets(
    source: _ValueSource,
    cells: Sequence[_Bucket] | None,
    map_fn: Callable[[_Bucket, np.ndarray], dict],
    fields_ddl: str,
) -> DataFrame:
    """Apply ``map_fn`` in one pass to each chunk of values in ``cells``, or whole series if None."""
    cells_by_series, read = {}, source.read
    for cell in cells or ():
        cells_by_series.setdefault((cell.grp, cell.col), []).append(cell)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, column_idx, values in read(batches):
            series = (group.as_py(), column_idx)
            for cell in (
                cells_by_series.get(series, ())
                if cells_by_series
                else [_Bucket(*series)]
            ):
                # Adding zero normalizes -0.0 to 0.0.
                cell_values = values[(values >= cell.low) & (values <= cell.high)] + 0
                if not len(cell_values):
                    continue
                result = pa.record_batch(map_fn(cell, cell_values))
                for name, value in {
                    "before": cell.before,
                    "col": column_idx,
                    "grp": group,
                }.items():
                    result = result.add_column(
                        0, name, pa.repeat(value, result.num_rows)
                    )
                yield result

    return source.rows.mapInArrow(
        map_partition, f"grp {source.group_kind}, col long, before long, {fields_ddl}"
    )


def _assign_sub_buckets(cell: _Bucket, values: np.ndarray) -> np.ndarray:
    """Bucket values by magnitude on the first pass, and by equal width once the range is known."""
    with np.errstate(over="ignore", invalid="ignore"):
        if not cell.n:
            return values.astype(np.float32).view(np.uint32) >> _COARSE_BITS
        position = np.nan_to_num((values - cell.low) / (cell.high - cell.low))
    num_sub_buckets = min(max(cell.n // _VALUES_PER_BUCKET, _LEAST_PARTS), _MOST_PARTS)
    # Give each endpoint its own sub-bucket so that even an infinite range is narrowed.
    return position * num_sub_buckets + (values > cell.low) + (values == cell.high)


def _count_sub_buckets(cell: _Bucket, values: np.ndarray) -> dict[str, np.ndarray]:
    sub_bucket_ids = _assign_sub_buckets(cell, values).astype(np.intp)
    counts = np.bincount(sub_bucket_ids)
    low = np.full(len(counts), values.max())
    high = np.full(len(counts), values.min())
    np.minimum.at(low, sub_bucket_ids, values)
    np.maximum.at(high, sub_bucket_ids, values)
    non_empty = np.flatnonzero(counts)
    num_outside = np.full(len(non_empty), cell.total - cell.n)
    return {
        "outside": num_outside,
        "part": non_empty,
        "low": low[non_empty],
        "high": high[non_empty],
        "n": counts[non_empty],
    }


def _refine_buckets(
    source: _ValueSource, cells: Sequence[_Bucket] | None, ranks: Sequence[str]
) -> list[_Bucket]:
    """Split ``cells`` into sub-buckets and collect those that contain a requested rank."""
    fields_ddl = (
        f"outside long, part long, low {source.kind}, high {source.kind}, n long"
    )
    window_prefix = "PARTITION BY grp, col, before ORDER BY low ROWS BETWEEN UNBOUNDED PRECEDING AND"
    sub_buckets = (
        _map_buckets(source, cells, _count_sub_buckets, fields_ddl)
        .groupBy("grp", "col", "before", "outside", "part")
        .agg(*map(expr, ["min(low) AS low", "max(high) AS high", "sum(n) AS n"]))
        .selectExpr(
            "* EXCEPT (before, outside, part)",
            f"before + sum(n) OVER ({window_prefix} CURRENT ROW) - n AS before",
            f"outside + sum(n) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS total",
        )
        .selectExpr("*", f"array({', '.join(ranks)}) AS ranks")
        .filter("exists(ranks, rank -> rank >= before AND rank < before + n)")
    )
    return [_Bucket(*row) for row in sub_buckets.collect()]


def _collect_bucket_values(
    source: _ValueSource, cells: Sequence[_Bucket]
) -> dict[tuple, list]:
    """Collect the requested values from small buckets, keyed by group, column and ``before``."""

    def pack_values(cell: _Bucket, values: np.ndarray) -> dict[str, list]:
        return {"places": [list(cell.places().values())], "found": [values]}

    selected = (
        _map_buckets(
            source,
            cells,
            pack_values,
            f"places array<long>, found array<{source.kind}>",
        )
        .groupBy("grp", "col", "before", "places")
        .agg(expr("sort_array(flatten(collect_list(found))) AS ascending"))
        .selectExpr(
            "grp", "col", "before", "transform(places, at -> ascending[int(at)])"
        )
    )
    return {tuple(key): values for *key, values in selected.collect()}


def order_statistics(
    df: DataFrame,
    columns: Sequence[str],
    ranks: Sequence[str],
    by: str | None = None,
    max_gathered: int = MAX_COLLECTED_VALUES,
) -> dict[SeriesKey, OrderStatistics]:
    """Return each column's values at ``ranks``, optionally grouped by a low-cardinality column.

    Each rank is a zero-based SQL expression in terms of the value count, such as ``total div 2``.
    Nulls and NaNs are ignored, and a series with no values is omitted from the result.
    """
    if not columns:
        return {}
    dtypes = dict(df.dtypes)
    value_type = (
        "bigint" if all(dtypes[name] == "bigint" for name in columns) else "double"
    )
    values_sql = ", ".join(f"{value_type}({quoted(name)})" for name in columns)
    packed = df.selectExpr(
        quoted(by) if by else "int(NULL)", f"array({values_sql}) AS _values"
    )
    source = _ValueSource(packed, grouped_columns, value_type, packed.dtypes[0][1])
    return _select_order_statistics(source, columns, ranks, max_gathered)


def _select_order_statistics(
    source: _ValueSource,
    columns: Sequence[str],
    ranks: Sequence[str],
    max_gathered: int,
) -> dict[SeriesKey, OrderStatistics]:
    def needs_refinement(cell: _Bucket) -> bool:
        return cell.n > max_gathered and cell.low < cell.high

    cells = _refine_buckets(source, None, ranks)
    while oversized := list(filter(needs_refinement, cells)):
        cells = [
            cell for cell in cells if not needs_refinement(cell)
        ] + _refine_buckets(source, oversized, ranks)
    non_constant = [cell for cell in cells if cell.low < cell.high]
    collected = _collect_bucket_values(source, non_constant) if non_constant else {}

    results = {}
    for cell in cells:
        empty_stats = OrderStatistics(cell.total, [None] * len(ranks))
        rank_values = results.setdefault(
            (cell.grp, columns[cell.col]), empty_stats
        ).values
        cell_values = collected.get((cell.grp, cell.col, cell.before), repeat(cell.low))
        for rank_idx, value in zip(cell.places(), cell_values):
            rank_values[rank_idx] = value
    return results


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    by: str | None = None,
    max_gathered: int = MAX_COLLECTED_VALUES,
) -> dict[SeriesKey, OrderStatistics]:
    """Like :func:`order_statistics`, but interpolate linearly at position ``p * (total - 1)``."""
    select_ranks = partial(
        order_statistics, df, columns, by=by, max_gathered=max_gathered
    )
    return _interpolate_quantiles(select_ranks, probabilities)


def _interpolate_quantiles(
    select_ranks: Callable[[Sequence[str]], dict[SeriesKey, OrderStatistics]],
    probabilities: Sequence[float],
) -> dict[SeriesKey, OrderStatistics]:
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError("a quantile's probability lies between 0 and 1")
    # Use decimal arithmetic so that integer positions, such as 0.2 * 15, have no rounding error.
    decimal_probs = [f"{probability:.12f}" for probability in probabilities]
    ranks = [
        f"bigint({round_fn}({p}BD * (total - 1)))"
        for p in decimal_probs
        for round_fn in ("floor", "ceil")
    ]

    def interpolate(total: int, rank_values: list) -> OrderStatistics:
        quantiles = []
        for p, lower, upper in zip(
            decimal_probs, rank_values[::2], rank_values[1::2], strict=True
        ):
            fraction = float(Decimal(p) * (total - 1) % 1)
            quantiles.append(
                float(lower) if lower == upper else lower + (upper - lower) * fraction
            )
        return OrderStatistics(total, quantiles)

    return {
        series: interpolate(*stats) for series, stats in select_ranks(ranks).items()
    }


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Return the exact quantiles of each column, omitting columns with no values."""
    results = exact_quantiles(df, columns, probabilities)
    return {
        name: results[None, name].values for name in columns if (None, name) in results
    }


def derived_quantiles(
    df: DataFrame,
    derive: Callable[[pa.RecordBatch], Iterator[tuple[int, np.ndarray]]],
    columns: Sequence[str],
    probabilities: Sequence[float],
) -> dict[str, list[float]]:
    """Like :func:`column_quantiles`, for columns computed on the fly inside each task.

    ``derive`` converts a batch of ``df`` into pairs of an index into ``columns`` and an array of
    doubles.
    """

    def read_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Scalar, int, np.ndarray]]:
        for batch in batches:
            for column_idx, values in derive(batch):
                yield pa.scalar(None, pa.int32()), column_idx, values

    select_ranks = partial(
        _select_order_statistics,
        _ValueSource(df, read_batches, "double", "int"),
        columns,
        max_gathered=MAX_COLLECTED_VALUES,
    )
    return {
        name: stats.values
        for (_, name), stats in _interpolate_quantiles(
            select_ranks, probabilities
        ).items()
    }


def quantile_table(
    df: DataFrame, columns: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return the exact ``quantile`` per column and percent; null if the column has no values."""
    results = exact_quantiles(df, columns, [percent / 100 for percent in percents])
    rows = []
    for name in columns:
        total, quantiles = results.get((None, name), (0, [None] * len(percents)))
        rows += [
            (name, percent, total, value)
            for percent, value in zip(percents, quantiles, strict=True)
        ]
    schema = "measure string, percent int, n_values long, quantile double"
    return create_local_df(df.sparkSession, rows, schema)
