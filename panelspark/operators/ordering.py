"""Exact order-dependent operations on groups that are too large for one task.

An unpartitioned window would run in a single task. These operators range-partition the column,
process the ranges in parallel, and propagate state across range boundaries through a small table
with one row per range.
"""

import math
from collections.abc import Sequence
from itertools import accumulate
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    nanvl,
    posexplode,
    shiftright,
    sort_array,
    struct,
    when,
)

from panelspark.functions.columns import (
    ColumnOrName,
    doubles_literal,
    to_double_array,
    quoted,
)
from panelspark.operators.reshape import SERIES, VALUE, summarize_columns
from panelspark.runtime import (
    MAX_SMALL_TABLE_ROWS,
    broadcast_if_small,
    checkpoint,
    collect_bounded,
    create_local_df,
    materialize_lookup,
    shuffle_partitions,
)

BUCKET = "_bucket"
MAX_BROADCAST_EDGES = 4_000_000
MAX_PARTITIONS = 1_000_000

_SAMPLES_PER_RANGE = 100
# Ranges are hash-partitioned across tasks, so too few of them would cause skew.
_MIN_RANGES = 32
_PARTITION_SHIFT = 33


def count_edges_below(
    df: DataFrame, edges_col: str, value_col: str, output_col: str, max_edges: int
) -> DataFrame:
    """Add the number of entries in sorted ``edges_col`` below ``value_col``, by binary search."""
    result = df.withColumn(output_col, lit(0))
    for bit in reversed(range(max_edges.bit_length())):
        step = 1 << bit
        edge_is_below = (
            f"get({quoted(edges_col)}, {output_col} + {step - 1}) < {quoted(value_col)}"
        )
        result = result.withColumn(
            output_col, expr(f"{output_col} + if({edge_is_below}, {step}, 0)")
        )
    return result


def join_group_values(
    df: DataFrame, group_values: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Left-join ``group_values``, which has one row per group, or one row if ``by`` is empty."""
    if by:
        return df.join(group_values, list(by), "left")
    return df.withColumns(
        {name: group_values.select(name).scalar() for name in group_values.columns}
    )


def quantile_edges_sql(value_sql: str, num_buckets: int) -> str:
    """Build a SQL aggregate for the ascending edges of approximately equal-frequency buckets."""
    probabilities = doubles_literal([i / num_buckets for i in range(1, num_buckets)])
    return f"percentile_approx({value_sql}, {probabilities}, {5 * num_buckets})"


def _num_ranges(df: DataFrame, num_rows: int, rows_per_range: int | None = None) -> int:
    """Choose a range count targeting ``rows_per_range``, at least one per shuffle partition."""
    target_ranges = math.ceil(num_rows / rows_per_range) if rows_per_range else 0
    return max(shuffle_partitions(df.sparkSession), _MIN_RANGES, target_ranges)


def _sample_range_edges(
    df: DataFrame,
    num_rows: int,
    num_ranges: int,
    columns: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Estimate range edges from a sample whose size depends on ``num_ranges``, not ``num_rows``.

    The edges only affect how work is distributed, never the result.
    """
    fraction = min(1.0, _SAMPLES_PER_RANGE * num_ranges / max(num_rows, 1))
    sample = df.select(*by, *columns).sample(fraction, seed=0).repartition(1)
    edges = summarize_columns(
        sample, columns, by, _edges=quantile_edges_sql("{x}", num_ranges)
    )
    return materialize_lookup(edges, MAX_BROADCAST_EDGES // num_ranges)


def unpivot_with_range_buckets(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    """Unpivot to rows of column index, value (null for NaN) and range bucket within the column."""
    num_rows = df.count()
    num_ranges = _num_ranges(df, num_rows)
    long_df = df.select(
        *id_columns, posexplode(to_double_array(columns)).alias(SERIES, VALUE)
    )
    cleaned = long_df.withColumn(VALUE, nanvl(VALUE, lit(None)))
    joined = cleaned.join(
        _sample_range_edges(df, num_rows, num_ranges, columns, []), SERIES
    )
    return count_edges_below(joined, "_edges", VALUE, BUCKET, num_ranges - 1).drop(
        "_edges"
    )


def with_range_bucket(
    df: DataFrame, by: Sequence[str], value_col: str, rows_per_range: int | None = None
) -> tuple[DataFrame, int]:
    """Add the range bucket of ``value_col`` within its group; also return the ranges per group.

    Equal values fall in the same bucket.
    """
    num_rows = df.count()
    num_ranges = _num_ranges(df, num_rows, rows_per_range)
    joined = join_group_values(
        df,
        _sample_range_edges(df, num_rows, num_ranges, [value_col], by).drop(SERIES),
        by,
    )
    return (
        count_edges_below(joined, "_edges", value_col, BUCKET, num_ranges - 1).drop(
            "_edges"
        ),
        num_ranges,
    )


def _last_non_null_before(items: Sequence) -> list:
    """Return, for each item, the closest preceding item that is not None."""
    forward_filled = accumulate(
        items, lambda last, item: last if item is None else item
    )
    return [None, *forward_filled][: len(items)]


def _nearest_in_range(payload_col: str, sort_order: Column) -> Column:
    window = Window.partitionBy(BUCKET).orderBy(sort_order, isnull(payload_col))
    return F.last(payload_col, True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )


def add_asof_neighbours(
    df: DataFrame, position_col: str, payload_col: str
) -> DataFrame:
    """Add ``below`` and ``above``: the nearest non-null payload on each side of a position.

    This is a backward and forward as-of join that includes exact matches. ``df`` must have few
    rows per position, at most one of them with a payload. It is scanned several times.
    """
    bucketed, _ = with_range_bucket(df, [], position_col)
    payload_position = when(isnotnull(payload_col), col(position_col))
    per_range = bucketed.groupBy(BUCKET).agg(
        max_by(payload_col, payload_position).alias("top"),
        min_by(payload_col, payload_position).alias("bottom"),
    )
    endpoints = sorted(
        collect_bounded(per_range, "ranges", MAX_PARTITIONS), key=itemgetter(BUCKET)
    )
    payload_type = df.schema[payload_col].dataType.simpleString()
    boundary_values = create_local_df(
        df.sparkSession,
        zip(
            [row[BUCKET] for row in endpoints],
            _last_non_null_before([row.top for row in endpoints]),
            _last_non_null_before([row.bottom for row in reversed(endpoints)])[::-1],
            strict=True,
        ),
        f"{BUCKET} int, _from_below {payload_type}, _from_above {payload_type}",
    )
    return bucketed.join(broadcast(boundary_values), BUCKET).select(
        *df.columns,
        coalesce(
            _nearest_in_range(payload_col, asc(position_col)), "_from_below"
        ).alias("below"),
        coalesce(
            _nearest_in_range(payload_col, desc(position_col)), "_from_above"
        ).alias("above"),
    )


def asof_lookup(
    queries: DataFrame,
    lookup_df: DataFrame,
    position_col: str,
    payload_col: str,
    max_broadcast_rows: int = MAX_SMALL_TABLE_ROWS,
) -> DataFrame:
    """Return each distinct query position with the nearest payloads ``below`` and ``above`` it.

    ``lookup_df`` must have one row per position. Up to ``max_broadcast_rows`` query positions are
    broadcast as bucket edges. Only the first and last lookup row of each bucket can match, so
    ``lookup_df`` is scanned once and never shuffled. With more positions this falls back to
    :func:`add_asof_neighbours`, which gives the same result.
    """
    positions = queries.select(position_col).distinct()
    broadcast_positions = broadcast_if_small(positions, max_broadcast_rows)
    if broadcast_positions is None:
        combined = checkpoint(
            lookup_df.unionByName(positions, allowMissingColumns=True)
        )
        matched = add_asof_neighbours(combined, position_col, payload_col)
    else:
        edges = broadcast_positions.coalesce(1).agg(
            sort_array(collect_list(position_col)).alias("_edges")
        )
        with_edges = join_group_values(lookup_df, edges, [])
        buckets = count_edges_below(
            with_edges, "_edges", position_col, BUCKET, max_broadcast_rows
        ).groupBy(BUCKET)
        entry = struct(position_col, payload_col)
        endpoints = buckets.agg(
            array(min_by(entry, position_col), max_by(entry, position_col)).alias(
                "ends"
            )
        )
        combined = endpoints.select(inline("ends")).unionByName(
            broadcast_positions, allowMissingColumns=True
        )
        matched = combined.withColumn(BUCKET, lit(0)).withColumns(
            {
                "below": _nearest_in_range(payload_col, asc(position_col)),
                "above": _nearest_in_range(payload_col, desc(position_col)),
            }
        )
    return matched.filter(isnull(payload_col)).select(position_col, "below", "above")


def sort_with_index(
    df: DataFrame, order_by: Sequence[ColumnOrName], index_col: str
) -> DataFrame:
    """Sort ``df`` and prepend a consecutive zero-based row index. Partitions stay in sort order."""
    # Checkpoint to freeze the sampled range boundaries, which the row IDs depend on.
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id())
    )
    with_partition = sorted_df.withColumn(
        "_partition", shiftright("_id", _PARTITION_SHIFT)
    )
    partition_sizes = sorted(
        collect_bounded(
            with_partition.groupBy("_partition").count(), "partitions", MAX_PARTITIONS
        )
    )
    end_offsets = accumulate(size for _, size in partition_sizes)
    offsets = create_local_df(
        df.sparkSession,
        [
            (partition, end - size)
            for (partition, size), end in zip(partition_sizes, end_offsets, strict=True)
        ],
        "_partition long, _offset long",
    )
    index = col("_offset") + col("_id") % (1 << _PARTITION_SHIFT)
    # A broadcast join preserves row order.
    return with_partition.join(broadcast(offsets), "_partition").select(
        index.alias(index_col), *df.columns
    )
