"""Histogram-based training of shallow trees on large datasets.

MLlib stores several objects per row and visits them all at every level of every tree. Here each
task stores one or two bytes per value and builds histograms over whole blocks with NumPy. Candidate
thresholds and split selection follow MLlib, so both grow the same trees, except where splits tie
within floating-point error.
"""

import math
import uuid
from abc import abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from panelspark.batches import as_matrix, coalesce_batches, sum_over_batches
from panelspark.functions.numeric import sigmoid
from panelspark.models.base import FEATURES, LABEL, SCORE, ClassCounts, Classifier
from panelspark.operators.sampling import class_counts
from panelspark.runtime import cached, run_concurrently, run_fits
from panelspark.stages import FittedStage

# Below this row count, the overhead of a pass in Python exceeds the cost of a full MLlib pass.
MIN_ROWS = 300_000

_MAX_BINS = 32
_SAMPLE_ROWS = 10_000
_MAX_DEPTH = 6
_MAX_LEAVES = 4096
_TARGET_TASK_BYTES = 32 * 2**20

# The (node, feature, threshold) splits at each level. Rows in a node without a split go left.
TreeLevels = Sequence[Sequence[tuple[int, int, float]]]
# A tree's levels and its leaf values.
ScoringTree = tuple[TreeLevels, Sequence[float]]
# Maps labels and current raw predictions to the sample weights and targets for the next tree.
TargetFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


class Tree(NamedTuple):
    """A fitted tree, with the total weight and mean target of each leaf."""

    levels: TreeLevels
    weights: np.ndarray
    means: np.ndarray


class BinningSample(NamedTuple):
    """Sampled ``columns``, the sampling fraction ``share`` and the full data's class ``counts``."""

    columns: np.ndarray
    share: float
    counts: ClassCounts

    @property
    def features(self) -> np.ndarray:
        return self.columns[:-1]

    @property
    def labels(self) -> np.ndarray:
        return self.columns[-1].astype(np.intp)

    def thresholds(self, weights: np.ndarray, total_weight: float) -> list[np.ndarray]:
        """Return each feature's candidate thresholds.

        ``weights`` covers the sampled rows; ``total_weight`` is the sum over the full dataset.
        """
        return [
            _find_bin_thresholds(values, weights, self.share * total_weight)
            for values in self.features
        ]

    def possible_thresholds(self) -> list[np.ndarray]:
        """Return every value that :meth:`thresholds` could select, regardless of the weights."""
        distinct = (np.unique(values[values != 0]) for values in self.features)
        return [
            np.union1d(_midpoints(nonzero), _midpoints(np.union1d(nonzero, [0.0])))
            for nonzero in distinct
        ]


def _as_arrays(rows: DataFrame) -> DataFrame:
    return rows.select(vector_to_array(col(FEATURES)).alias(FEATURES), LABEL)


def _to_column_matrix(table: pa.Table) -> np.ndarray:
    """Convert a table to a matrix with one row per feature and the labels in the last row."""
    values = as_matrix(table[FEATURES], len(table[FEATURES][0]))
    labels = table[LABEL].to_numpy()
    if not (np.isfinite(values).all() and np.isin(labels, (0, 1)).all()):
        raise ValueError("features must be finite, and labels 0 or 1")
    columns = np.empty((values.shape[1] + 1, len(labels)))
    columns[:-1], columns[-1] = values.T, labels
    return columns


def _draw_sample(rows: DataFrame, counts: ClassCounts, seed: int) -> BinningSample:
    """Sample the roughly 10,000 rows MLlib uses to choose thresholds. Trees still use all rows."""
    spark = rows.sparkSession
    fraction = min(_SAMPLE_ROWS / sum(counts), 1.0)
    # DataFrame.sample would select different rows than MLlib, and so produce different trees.
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    jdf = rows.select(FEATURES, LABEL)._jdf
    sample_rdd = jdf.javaRDD().sample(False, fraction, sample_seed)
    sample_df = DataFrame(
        spark._jsparkSession.createDataFrame(sample_rdd, jdf.schema()), spark
    )
    return BinningSample(
        _to_column_matrix(_as_arrays(sample_df).toArrow()), fraction, counts
    )


def _midpoints(sorted_values: np.ndarray) -> np.ndarray:
    return (sorted_values[:-1] + sorted_values[1:]) / 2


def _find_bin_thresholds(
    values: np.ndarray, weights: np.ndarray, expected_weight: float
) -> np.ndarray:
    """Return thresholds that split a sampled feature into bins of roughly equal weight.

    Any part of ``expected_weight`` not covered by the nonzero values is assigned to zero.
    """
    distinct, inverse = np.unique(values[values != 0], return_inverse=True)
    weight_sums = np.bincount(inverse, weights[values != 0])
    if (zero_weight := expected_weight - weight_sums.sum()) > np.finfo(float).eps * len(
        inverse
    ) * 100:
        idx = np.searchsorted(distinct, 0.0)
        distinct = np.insert(distinct, idx, 0.0)
        weight_sums = np.insert(weight_sums, idx, zero_weight)
    if len(distinct) <= _MAX_BINS:
        return _midpoints(distinct)
    cum_midpoints = _midpoints(np.cumsum(weight_sums))
    split_indices = [-1]
    target = expected_weight / _MAX_BINS
    while (
        idx := max(
            np.searchsorted(cum_midpoints, target, "right"), split_indices[-1] + 1
        )
    ) < len(cum_midpoints):
        split_indices.append(idx)
        target += expected_weight / _MAX_BINS
    return _midpoints(distinct)[split_indices[1:]]


def predict_leaf_indices(columns: np.ndarray, levels: TreeLevels) -> np.ndarray:
    """Return the leaf index of each row, with leaves numbered from left to right."""
    nodes = np.zeros(columns.shape[1], np.uint8)
    for level in levels:
        goes_right = np.zeros(len(nodes), bool)
        for node, feature, threshold in level:
            goes_right |= (nodes == node) & ~(columns[feature] <= threshold)
        nodes = nodes + nodes + goes_right
    return nodes.astype(np.intp)


def sum_leaf_values(columns: np.ndarray, trees: Sequence[ScoringTree]) -> np.ndarray:
    """Return each row's raw prediction: the sum of its leaf values across all trees."""
    predictions = (
        np.take(leaf_values, predict_leaf_indices(columns, levels))
        for levels, leaf_values in trees
    )
    return sum(predictions, np.zeros(columns.shape[1]))


def _bin_dtype(edges: Sequence[np.ndarray]) -> np.dtype:
    return np.min_scalar_type(max(map(len, edges)))


def _bin_features(columns: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Encode each feature value as a bin code: the number of that feature's edges below it."""
    codes = np.zeros(columns.shape, _bin_dtype(edges))
    codes[-1] = columns[-1]
    for values, feature_edges, feature_codes in zip(columns, edges, codes):
        if len(feature_edges) > 2 * _MAX_BINS:
            order = np.argsort(values)
            feature_codes[order] = np.searchsorted(feature_edges, values[order])
        else:
            for edge in feature_edges:
                feature_codes += (values > edge).view(np.uint8)
    return codes


def _find_best_split(
    histogram: np.ndarray, min_child_weight: float
) -> tuple[tuple[int, int] | None, list]:
    """Return the (feature, bin) split with the largest variance reduction, and each child's sums.

    ``histogram`` holds the node's sums of weights and weighted targets, by feature and bin. The
    selected bin is the last one in the left child.
    """
    left = histogram.cumsum(axis=1)[:, :-1]
    right = histogram[:, ::-1].cumsum(axis=1)[:, -2::-1]
    (left_weight, left_sum), (right_weight, right_sum) = np.moveaxis(
        [left, right], -1, 1
    )
    smaller_weight = np.minimum(left_weight, right_weight)
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_diffs = left_sum / left_weight - right_sum / right_weight
    is_valid = (smaller_weight > 0) & (smaller_weight >= min_child_weight)
    gains = np.where(is_valid, left_weight * right_weight * mean_diffs**2, 0.0)
    if not gains.any():
        return None, [histogram[0].sum(axis=0), np.zeros(2)]
    best_split = divmod(int(gains.argmax()), gains.shape[1])
    return best_split, [left[best_split], right[best_split]]


@dataclass(frozen=True)
class BinnedRows:
    """Cached blocks of rows, with feature values stored as bin codes defined by ``edges``."""

    blocks: DataFrame
    edges: Sequence[np.ndarray]
    sample: BinningSample

    def grow(
        self,
        depth: int,
        target_fn: TargetFn,
        trees: Sequence[ScoringTree],
        candidates: Sequence[np.ndarray],
        min_child_weight: float = 0.0,
    ) -> Tree:
        """Fit a regression tree in one pass per level. ``candidates`` must all be bin edges."""
        levels = []
        for _ in range(depth):
            histograms = self._histograms(target_fn, trees, candidates, levels)
            splits, child_sums = zip(
                *(
                    _find_best_split(histogram, min_child_weight)
                    for histogram in histograms
                )
            )
            node_splits = [(node, *split) for node, split in enumerate(splits) if split]
            levels.append(
                [
                    (node, feature, float(candidates[feature][idx]))
                    for node, feature, idx in node_splits
                ]
            )
        weights, target_sums = np.concatenate(child_sums).T
        return Tree(levels, weights, target_sums / np.where(weights > 0, weights, 1.0))

    def _coded(self, levels: TreeLevels) -> TreeLevels:
        return [
            [
                (node, feature, int(np.searchsorted(self.edges[feature], threshold)))
                for node, feature, threshold in level
            ]
            for level in levels
        ]

    def _histograms(
        self,
        target_fn: TargetFn,
        trees: Sequence[ScoringTree],
        candidates: Sequence[np.ndarray],
        levels: TreeLevels,
    ) -> np.ndarray:
        """Sum the weights and weighted targets by node (below ``levels``), feature and bin."""
        n_features = len(self.edges)
        dtype = _bin_dtype(self.edges)
        n_nodes = 2 ** len(levels)
        n_bins = max(1, *map(len, candidates)) + 1
        coded_trees = [(self._coded(tree), leaf_values) for tree, leaf_values in trees]
        coded_levels = self._coded(levels)
        # Number of codes in each bin, for features with more edges than candidate thresholds.
        bin_widths = {
            feature: np.diff([-1, *np.searchsorted(edges, thresholds), len(edges)])
            for feature, (edges, thresholds) in enumerate(
                zip(self.edges, candidates, strict=True)
            )
            if len(thresholds) < len(edges)
        }

        def compute_batch_histograms(batch: pa.RecordBatch) -> np.ndarray:
            sums = np.zeros((n_features, n_nodes * n_bins, 2))
            code_to_bin = {
                feature: np.repeat(np.arange(len(widths)), widths)
                for feature, widths in bin_widths.items()
            }
            for block in batch.column(0):
                codes = np.frombuffer(block.as_buffer(), dtype).reshape(
                    n_features + 1, -1
                )
                weights, targets = target_fn(
                    codes[-1].astype(np.intp), sum_leaf_values(codes, coded_trees)
                )
                node_offsets = predict_leaf_indices(codes, coded_levels) * n_bins
                weighted_targets = weights * targets
                for feature, feature_codes in enumerate(codes[:-1]):
                    indices = node_offsets + (
                        code_to_bin[feature].take(feature_codes)
                        if feature in code_to_bin
                        else feature_codes
                    )
                    sums[feature, :, 0] += np.bincount(
                        indices, weights, n_nodes * n_bins
                    )
                    sums[feature, :, 1] += np.bincount(
                        indices, weighted_targets, n_nodes * n_bins
                    )
            return sums.ravel()

        totals = sum_over_batches(
            self.blocks, compute_batch_histograms, n_features * n_nodes * n_bins * 2
        )
        return totals.reshape(n_features, n_nodes, n_bins, 2).swapaxes(0, 1)


@dataclass(eq=False)
class TreeEnsembleModel(FittedStage):
    """Scores rows with a tree ensemble whose leaf values sum to half the log-odds of label 1."""

    voters: Sequence[ScoringTree]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = self.voters

        @arrow_udf("double")
        def predict_raw(features: pa.Array) -> pa.Array:
            return pa.array(
                sum_leaf_values(as_matrix(features, len(features[0])).T, trees)
            )

        return dataset.withColumn(
            SCORE, sigmoid(2 * predict_raw(vector_to_array(col(FEATURES))))
        )


class Booster(Classifier):
    """Base class for boosted trees.

    Subclasses must define ``iterations``, ``depth``, ``positive_weight`` and ``seed``.
    """

    def _train(self, rows: DataFrame, counts: ClassCounts) -> FittedStage:
        if not _should_use_histograms([self], rows, counts):
            return self._boost_with_mllib(rows, counts)
        with _binned([self], rows, counts) as (table,):
            return self.boost(table)

    @abstractmethod
    def _boost_with_mllib(self, rows: DataFrame, counts: ClassCounts) -> FittedStage:
        """Fit with MLlib, the fallback for small datasets or large trees."""

    @abstractmethod
    def edges(self, sample: BinningSample) -> list[np.ndarray]:
        """Return all possible split thresholds for each feature."""

    @abstractmethod
    def boost(self, table: BinnedRows) -> TreeEnsembleModel:
        """Fit the ensemble on rows binned with this booster's :meth:`edges`."""


def should_score_in_batches(trees: int, depth: int, counts: ClassCounts) -> bool:
    """Return whether the data is large enough and the trees small enough for NumPy to be faster."""
    return (
        sum(counts) >= MIN_ROWS
        and depth <= _MAX_DEPTH
        and trees * 2**depth <= _MAX_LEAVES
    )


def _should_use_histograms(
    boosters: Sequence[Booster], rows: DataFrame, counts: ClassCounts
) -> bool:
    """Return whether the data is large enough and the trees small enough for histogram training.

    Tree size matters because every pass evaluates all previous trees.
    """
    if sum(counts) < MIN_ROWS or not min(counts):
        return False
    n_features = len(rows.first()[FEATURES])
    return all(
        booster.iterations > 0
        and 0 < booster.depth <= _MAX_DEPTH
        and max(booster.iterations, n_features) * 2**booster.depth <= _MAX_LEAVES
        for booster in boosters
    )


def _coalesce_blocks(
    blocks: DataFrame, edges: Sequence[np.ndarray], n_rows: int
) -> DataFrame:
    """Coalesce cached blocks into full waves of tasks of about ``_TARGET_TASK_BYTES`` each.

    Binned blocks are so much smaller than the source rows that task startup can otherwise take
    longer than computing the histograms.
    """
    n_cores = blocks.sparkSession.sparkContext.defaultParallelism
    total_bytes = n_rows * (len(edges) + 1) * _bin_dtype(edges).itemsize
    return blocks.coalesce(
        n_cores * math.ceil(total_bytes / (_TARGET_TASK_BYTES * n_cores))
    )


@contextmanager
def _binned(
    boosters: Sequence[Booster], rows: DataFrame, counts: ClassCounts
) -> Iterator[list[BinnedRows]]:
    """Bin and cache all rows for the duration of the context, yielding one table per booster.

    The boosters must have the same seed, as they share one sample and one binning pass. Each
    distinct binning scheme is stored in its own column.
    """
    sample = _draw_sample(rows, counts, boosters[0].seed)
    scheme_to_col = {}
    code_cols = [
        scheme_to_col.setdefault(
            (type(booster), booster.positive_weight), f"codes_{len(scheme_to_col)}"
        )
        for booster in boosters
    ]
    edges = {
        name: booster.edges(sample)
        for name, booster in dict(zip(code_cols, boosters)).items()
    }

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in map(_to_column_matrix, coalesce_batches(filter(len, batches))):
            codes = {
                name: [_bin_features(columns, bin_edges).tobytes()]
                for name, bin_edges in edges.items()
            }
            yield pa.record_batch(codes)

    # Make the plan unique so concurrent fits on the same data don't unpersist each other's cache.
    cache_id = lit(uuid.uuid4().hex).alias("owner")
    schema = ", ".join(f"{name} binary" for name in edges)
    with cached(
        _as_arrays(rows).mapInArrow(encode_batches, schema).select(*edges, cache_id)
    ) as blocks:
        coalesced_dfs = (
            _coalesce_blocks(blocks.select(name), edges[name], sum(counts))
            for name in code_cols
        )
        yield [
            BinnedRows(df, edges[name], sample)
            for name, df in zip(code_cols, coalesced_dfs)
        ]


def _can_share_sample(estimators: Sequence[Estimator]) -> bool:
    return all(isinstance(estimator, Booster) for estimator in estimators) and (
        len({estimator.seed for estimator in estimators}) == 1
    )


def can_share_bins(estimators: Sequence[Estimator], rows: DataFrame) -> bool:
    """Return whether :func:`fit_estimators` would fit all estimators on one binned dataset."""
    return _can_share_sample(estimators) and _should_use_histograms(
        estimators, rows, class_counts(rows, LABEL)
    )


def fit_estimators(estimators: Sequence[Estimator], rows: DataFrame) -> list[Model]:
    """Fit estimators on the same data. Boosters that draw the same sample share a binning pass."""
    shares_sample = _can_share_sample(estimators)
    if shares_sample and _should_use_histograms(
        estimators, rows, counts := class_counts(rows, LABEL)
    ):
        with _binned(estimators, rows, counts) as tables:
            fit_fns = [
                partial(booster.boost, table)
                for booster, table in zip(estimators, tables)
            ]
            return run_concurrently(rows.sparkSession, fit_fns)
    return run_fits(rows, [partial(estimator.fit, rows) for estimator in estimators])
