"""Exact k-nearest-neighbour join.

A k-d tree partitions the space into cells with similar candidate counts, and both tables are
shuffled by cell. Each query first searches its own cell. The k-th distance found there becomes its
search radius, and other cells are searched only if their bounding box is within that radius. Pairs
with candidates in the pruned cells are never generated.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    lit,
    row_number,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from panelspark.batches import as_matrix
from panelspark.functions.columns import to_double_array
from panelspark.runtime import checkpoint, materialize_lookup

CELL_ROWS = 8_192
BLOCK_ROWS = 2_000_000

# At this depth, increase the cell size rather than the cell count, until cells reach half a block.
_FINE_DEPTH = 16
_SAMPLES_PER_CELL = 32
_LEAF_ROWS = 64
_PAIR_BATCH_SIZE = 8_192
_QUERY_BATCH_SIZE = 2_048


class _KDTreeSplits(NamedTuple):
    """Median splits of a complete k-d tree. Node ``i`` has children ``2i`` and ``2i+1``."""

    axis: np.ndarray
    at: np.ndarray

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), np.int64)
        row_idx = np.arange(len(points))
        for _ in range(len(self.axis).bit_length() - 1):
            node = 2 * node + (points[row_idx, self.axis[node]] >= self.at[node])
        return node - len(self.axis)


def _tree_depth(num_rows: int, rows_per_leaf: int) -> int:
    return (max(num_rows - 1, 0) // rows_per_leaf).bit_length()


def _build_kd_tree(
    points: np.ndarray, depth: int
) -> tuple[_KDTreeSplits, list[np.ndarray]]:
    """Split ``depth`` times on the widest axis; return the splits and each leaf's row indices."""
    splits = _KDTreeSplits(np.zeros(1 << depth, np.int64), np.zeros(1 << depth))
    rows_by_node = {1: np.arange(len(points))}
    for node in range(1, 1 << depth):
        rows = rows_by_node.pop(node)
        mid = len(rows) // 2
        if mid:
            axis = splits.axis[node] = np.ptp(points[rows], axis=0).argmax()
            rows = rows[np.argpartition(points[rows, axis], mid)]
            splits.at[node] = points[rows[mid], axis]
        rows_by_node[2 * node], rows_by_node[2 * node + 1] = rows[:mid], rows[mid:]
    return splits, list(rows_by_node.values())


def _bounding_boxes_by_level(
    low: np.ndarray, high: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Compute the bounding boxes of each tree level, root first, from the leaf boxes."""
    levels = [(low, high)]
    while len(low) > 1:
        low = np.minimum(low[::2], low[1::2])
        high = np.maximum(high[::2], high[1::2])
        levels.insert(0, (low, high))
    return levels


def _find_leaves_within_radius(
    levels: Sequence[tuple[np.ndarray, np.ndarray]],
    points: np.ndarray,
    radius: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return (point, leaf) index pairs whose box is within the point's radius, sorted by point."""
    point_idx = np.arange(len(points))
    node = np.zeros(len(points), np.int64)
    for depth, (low, high) in enumerate(levels):
        if depth:
            point_idx = np.repeat(point_idx, 2)
            node = (2 * node[:, None] + [0, 1]).ravel()
        axis_dist = np.fmax(
            np.fmax(low[node] - points[point_idx], points[point_idx] - high[node]), 0.0
        )
        in_radius = np.sqrt((axis_dist * axis_dist).sum(axis=-1)) <= radius[point_idx]
        point_idx = point_idx[in_radius]
        node = node[in_radius]
    return point_idx, node


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, width: int
) -> pa.Table:
    """Find each query's ``k`` nearest candidates within its radius.

    Runs the same two-phase search as the distributed join, on an in-memory k-d tree.
    """
    candidate_points = as_matrix(candidates["point"], width)
    query_points = as_matrix(queries["point"], width)
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(candidate_points) and len(query_points):
        splits, leaves = _build_kd_tree(
            candidate_points, _tree_depth(len(candidate_points), max(_LEAF_ROWS, 2 * k))
        )
        leaf_rows = np.array([np.resize(leaf, len(leaves[-1])) for leaf in leaves])
        is_padding = (
            np.arange(leaf_rows.shape[1])
            >= np.array([len(leaf) for leaf in leaves])[:, None]
        )
        leaf_points = candidate_points[leaf_rows]
        levels = _bounding_boxes_by_level(
            leaf_points.min(axis=1), leaf_points.max(axis=1)
        )

        def compute_distances(query_idx: np.ndarray, leaf: np.ndarray) -> np.ndarray:
            squared_diffs = np.fmax(
                np.square(leaf_points[leaf] - query_points[query_idx, None]), 0.0
            )
            return np.where(
                is_padding[leaf], np.nan, np.sqrt(squared_diffs.sum(axis=-1))
            )

        radius = queries["radius"].to_numpy().copy()
        for start in range(0, len(query_points), _QUERY_BATCH_SIZE):
            batch = np.arange(start, min(start + _QUERY_BATCH_SIZE, len(query_points)))
            if leaf_rows.shape[1] >= k:
                own_leaf_distances = np.sort(
                    compute_distances(batch, splits.leaf_of(query_points[batch])),
                    axis=1,
                )
                radius[batch] = np.fmin(radius[batch], own_leaf_distances[:, k - 1])
            pair_queries, pair_leaves = _find_leaves_within_radius(
                levels, query_points[batch], radius[batch]
            )
            for pair_start in range(0, len(pair_queries), _PAIR_BATCH_SIZE):
                query_idx = batch[
                    pair_queries[pair_start : pair_start + _PAIR_BATCH_SIZE]
                ]
                leaf = pair_leaves[pair_start : pair_start + _PAIR_BATCH_SIZE]
                distances = compute_distances(query_idx, leaf)
                pair, offset = np.nonzero(distances <= radius[query_idx, None])
                matches = (
                    query_idx[pair],
                    leaf_rows[leaf[pair], offset],
                    distances[pair, offset],
                )
                results.append(_select_k_nearest(*matches, k))
    query_idx, candidate_idx, distance = _select_k_nearest(
        *map(np.concatenate, zip(*results, strict=True)), k
    )
    return pa.table(
        {
            "query": queries["query"].take(query_idx),
            "point": queries["point"].take(query_idx),
            "distance": distance,
            "candidate": candidates["candidate"].take(candidate_idx),
        }
    )


def _select_k_nearest(
    query_idx: np.ndarray, candidate_idx: np.ndarray, distance: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((distance, query_idx))
    rank = np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
    top_k = order[rank < k]
    return query_idx[top_k], candidate_idx[top_k], distance[top_k]


def _search_cells(
    queries: DataFrame,
    candidates: DataFrame,
    cells: DataFrame,
    k: int,
    width: int,
    block_rows: int,
) -> DataFrame:
    """Search each query's ``cell``, splitting skewed cells into blocks of bounded size."""
    candidate_blocks = ceil(col("n") / block_rows).alias("candidate_blocks")
    block_counts = materialize_lookup(
        queries.groupBy("cell")
        .agg(ceil(count("*") / block_rows).alias("query_blocks"))
        .join(cells.select("cell", candidate_blocks), "cell")
    )

    def group_by_block(df: DataFrame, side: str, other_side: str) -> GroupedData:
        """Hash each row to one block of its side and replicate it across the other side's."""
        return (
            df.join(block_counts, "cell")
            .selectExpr(
                *(f"{name} AS {name}" for name in df.columns),
                f"pmod(xxhash64({side}), {side}_blocks) AS {side}_block",
                f"explode(sequence(0L, {other_side}_blocks - 1)) AS {other_side}_block",
            )
            .groupBy("cell", "query_block", "candidate_block")
        )

    schema = StructType(
        [
            *(
                StructField(name, queries.schema[name].dataType)
                for name in ("query", "point")
            ),
            StructField("distance", DoubleType()),
            StructField("candidate", candidates.schema["candidate"].dataType),
        ]
    )
    return (
        group_by_block(queries, "query", "candidate")
        .cogroup(group_by_block(candidates, "candidate", "query"))
        .applyInArrow(lambda left, right: _search_block(left, right, k, width), schema)
    )


def _other_cells_within_radius(
    cells: DataFrame, splits: _KDTreeSplits, width: int
) -> Column:
    """Return the cells within ``radius`` of a query's ``point``, excluding its own cell."""
    boxes = cells.toArrow()
    low, high = (
        np.full((len(splits.axis), width), fill_value)
        for fill_value in (np.inf, -np.inf)
    )
    low[boxes["cell"].to_numpy()] = as_matrix(boxes["low"], width)
    high[boxes["cell"].to_numpy()] = as_matrix(boxes["high"], width)
    levels = _bounding_boxes_by_level(low, high)

    @arrow_udf("array<long>")
    def find_other_cells(coordinates: pa.Array, radius: pa.Array) -> pa.Array:
        points = as_matrix(coordinates, width)
        # Skip cells at exactly the radius, since they can only contribute ties.
        point_idx, cell = _find_leaves_within_radius(
            levels, points, np.nextafter(radius.to_numpy(), -np.inf)
        )
        is_other_cell = cell != splits.leaf_of(points)[point_idx]
        offsets = np.searchsorted(point_idx[is_other_cell], np.arange(len(points) + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), cell[is_other_cell])

    return find_other_cells("point", "radius")


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    columns: Sequence[str],
    k: int,
    cell_rows: int = CELL_ROWS,
    block_rows: int = BLOCK_ROWS,
    approx_factor: float = 1.0,
) -> DataFrame:
    """Return each query's ``k`` nearest candidates by Euclidean distance, nearest first.

    Candidates must have values in all ``columns``; a query's missing values are ignored in the
    distance. The remaining columns of ``queries`` identify a query and are returned with a
    ``neighbours`` array. Each element holds a ``distance`` and a ``candidate`` struct of the
    remaining columns of ``candidates``. The result is empty if there are no candidates.

    An ``approx_factor`` above 1 makes the search approximate: the last neighbour may be up to that
    many times as far as the true one. This shrinks the search radius and prunes most of the cells
    that a query with a missing value would otherwise search.
    """
    width = len(columns)

    def to_points(df: DataFrame, struct_name: str) -> DataFrame:
        other_columns = struct(
            *(column for column in df.columns if column not in columns)
        )
        return df.select(
            other_columns.alias(struct_name), to_double_array(columns).alias("point")
        )

    # Keep at most k candidates per distinct point, since no more can appear in a result. Leading
    # with the hash makes the points cheap to sort.
    point_window = Window.partitionBy(xxhash64("point"), "point").orderBy("candidate")
    candidate_points = checkpoint(
        to_points(candidates, "candidate")
        .withColumn("copy", row_number().over(point_window))
        .filter(f"copy <= {k}")
        .drop("copy")
    )
    num_candidates = candidate_points.count()
    depth = _tree_depth(
        num_candidates,
        max(cell_rows, min(num_candidates >> _FINE_DEPTH, block_rows // 2)),
    )
    sample = candidate_points.select("point").sample(
        min(1.0, (_SAMPLES_PER_CELL << depth) / max(num_candidates, 1)), 0
    )
    splits, _ = _build_kd_tree(as_matrix(sample.toArrow()["point"], width), depth)

    @arrow_udf("long")
    def assign_cell(coordinates: pa.Array) -> pa.Array:
        return pa.array(splits.leaf_of(as_matrix(coordinates, width)))

    candidates_with_cell = checkpoint(
        candidate_points.withColumn("cell", assign_cell("point"))
    )
    cells = materialize_lookup(
        candidates_with_cell.groupBy("cell").agg(
            count("*").alias("n"),
            array(*(expr(f"min(point[{axis}])") for axis in range(width))).alias("low"),
            array(*(expr(f"max(point[{axis}])") for axis in range(width))).alias(
                "high"
            ),
        ),
        1 << depth,
    )
    search = partial(
        _search_cells,
        candidates=candidates_with_cell,
        cells=cells,
        k=k,
        width=width,
        block_rows=block_rows,
    )

    query_points = to_points(queries, "query").withColumn("radius", lit(float("inf")))
    query_points = checkpoint(query_points.withColumn("cell", assign_cell("point")))
    own_cell_matches = checkpoint(search(query_points))
    kth_distance = get(sort_array(collect_list("distance")), k - 1)
    other_cell_queries = checkpoint(
        own_cell_matches.unionByName(
            query_points.select("query", "point"), allowMissingColumns=True
        )
        .groupBy("query", "point")
        .agg(coalesce(kth_distance / approx_factor, lit(float("inf"))).alias("radius"))
        .withColumn("cell", explode(_other_cells_within_radius(cells, splits, width)))
    )
    top_k = F.slice(sort_array(collect_list(struct("distance", "candidate"))), 1, k)
    result = (
        own_cell_matches.union(search(other_cell_queries))
        .groupBy("query")
        .agg(top_k.alias("neighbours"))
    )
    return result.select("query.*", "neighbours")
