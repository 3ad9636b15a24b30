"""Probability calibration: map scores to probabilities that match observed rates.

Calibrators are fitted on ``score`` and a binary label, separately for each non-null ``by`` group.
The fitted models add ``calibrated``, which is null for groups with insufficient training data.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    shiftright,
    size,
    try_divide,
)
from pyspark.sql.types import StructType

from panelspark.functions.numeric import sigmoid
from panelspark.models.base import LABEL, SCORE, AverageModel, ClassCounts, Classifier
from panelspark.models.tuning import Fold, split_folds
from panelspark.operators.ordering import (
    BUCKET,
    MAX_BROADCAST_EDGES,
    count_edges_below,
    join_group_values,
    with_range_bucket,
)
from panelspark.operators.smoothing import bin_outcomes
from panelspark.runtime import checkpoint, materialize_lookup, run_fits
from panelspark.stages import FittedStage, StageEstimator

CALIBRATED = "calibrated"

_MAX_NEWTON_ITERATIONS = 100
# Each level of an isotonic fit merges 2**5 = 32 adjacent range buckets.
_MERGED_BITS = 5


def _fit_sigmoid(cells: pd.DataFrame) -> tuple[float, float]:
    """Fit the slope and intercept that minimize cross-entropy on binned data (Newton's method)."""
    x = cells["x"].to_numpy()
    n = cells["n"].to_numpy()
    is_positive = cells["y"].to_numpy() == 1
    n_positive = n[is_positive].sum()
    n_negative = n[~is_positive].sum()
    target = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    x_mean = np.average(x, weights=n)
    x_range = np.ptp(x)
    design = np.column_stack([(x - x_mean) / x_range, np.ones(len(x))])

    def loss(coef: np.ndarray) -> float:
        return n @ (np.logaddexp(0.0, design @ coef) - target * (design @ coef))

    coef = np.zeros(2)
    for _ in range(_MAX_NEWTON_ITERATIONS):
        probs = 0.5 + 0.5 * np.tanh(design @ coef / 2)
        hessian = (design.T * n * probs * (1 - probs)) @ design
        step = np.linalg.lstsq(hessian, design.T @ (n * (target - probs)))[0]
        while loss(coef + step) > loss(coef):
            step /= 2
        coef += step
        if np.abs(step).max() < 1e-10:
            break
    return coef[0] / x_range, coef[1] - coef[0] * x_mean / x_range


@dataclass(eq=False)
class SigmoidCalibratorModel(FittedStage):
    by: Sequence[str]
    sigmoids: DataFrame

    def _transform(self, dataset: DataFrame) -> DataFrame:
        joined_df = join_group_values(
            dataset, materialize_lookup(self.sigmoids), self.by
        )
        calibrated = sigmoid(col("_slope") * col(SCORE) + col("_intercept"))
        return joined_df.select(*dataset.columns, calibrated.alias(CALIBRATED))


@dataclass(eq=False)
class SigmoidCalibrator(StageEstimator):
    """Platt scaling (Platt, 1999). Each group needs at least two distinct scores.

    Targets are smoothed away from 0 and 1, so the coefficients stay finite even under perfect
    separation. All groups are fitted in the same two passes, which bin rows with similar scores.
    """

    label: str = LABEL
    by: Sequence[str] = ()

    def _fit(self, dataset: DataFrame) -> SigmoidCalibratorModel:
        by = list(self.by)

        def fit_group(cells: pd.DataFrame) -> pd.DataFrame:
            slope, intercept = _fit_sigmoid(cells)
            return cells[by].head(1).assign(_slope=slope, _intercept=intercept)

        # Add a constant key, because grouping needs a column even when ``by`` is empty.
        group_keys = [*by, "_whole"]
        cells = bin_outcomes(
            dataset.withColumn("_whole", lit(True)), SCORE, self.label, group_keys
        )
        coef_fields = StructType.fromDDL("_slope double, _intercept double")
        schema = StructType([*(dataset.schema[name] for name in by), *coef_fields])
        sigmoids = (
            cells.where("low < high")
            .groupBy(*group_keys)
            .applyInPandas(fit_group, schema)
        )
        return SigmoidCalibratorModel(self.by, materialize_lookup(sigmoids))


def _pool_violators(blocks: pa.Table) -> pa.Table:
    """Pool adjacent score blocks until their positive rates are strictly increasing (PAVA)."""
    sorted_blocks = blocks.sort_by("low")
    n = sorted_blocks["n"].to_numpy()
    positives = sorted_blocks["positives"].to_numpy()
    first_idx = np.arange(len(n))
    while not (is_increasing := np.diff(positives / n, prepend=-1.0) > 0).all():
        starts = np.flatnonzero(is_increasing)
        first_idx = first_idx[starts]
        n = np.add.reduceat(n, starts)
        positives = np.add.reduceat(positives, starts)
    last_idx = np.append(first_idx[1:], len(sorted_blocks)) - 1
    pooled = dict(
        zip(
            sorted_blocks.column_names,
            sorted_blocks.take(first_idx).columns,
            strict=True,
        )
    )
    return pa.table(
        {
            **pooled,
            "high": sorted_blocks["high"].take(last_idx),
            "n": n,
            "positives": positives,
        }
    )


@dataclass(eq=False)
class IsotonicCalibratorModel(FittedStage):
    """Holds one curve per group: up to ``max_knots`` ascending ``_knots`` and their ``_levels``."""

    by: Sequence[str]
    curves: DataFrame
    max_knots: int

    def _transform(self, dataset: DataFrame) -> DataFrame:
        curves = materialize_lookup(
            self.curves, MAX_BROADCAST_EDGES // max(self.max_knots, 1)
        )
        joined_df = join_group_values(dataset, curves, self.by)
        indexed_df = count_edges_below(
            joined_df, "_knots", SCORE, "_next", self.max_knots
        )
        x0, x1, y0, y1 = (
            get(array_col, col("_next") + offset)
            for array_col in ("_knots", "_levels")
            for offset in (-1, 0)
        )
        interpolated = y0 + (y1 - y0) * try_divide(col(SCORE) - x0, x1 - x0)
        return indexed_df.select(
            *dataset.columns, coalesce(interpolated, y0, y1).alias(CALIBRATED)
        )


@dataclass(eq=False)
class IsotonicCalibrator(StageEstimator):
    """Isotonic regression, interpolated linearly between fitted scores and constant beyond them.

    Adjacent violators can be pooled in any order, so scores are range-partitioned into buckets of
    about ``range_rows`` rows. Each bucket is pooled independently, then adjacent buckets are merged
    and pooled level by level. All groups are fitted in the same job, which MLlib does not support.
    """

    label: str = LABEL
    by: Sequence[str] = ()
    range_rows: int = 4_000_000

    def _fit(self, dataset: DataFrame) -> IsotonicCalibratorModel:
        bucketed_df, n_buckets = with_range_bucket(
            dataset, self.by, SCORE, self.range_rows
        )
        blocks = (
            bucketed_df.groupBy(*self.by, BUCKET, col(SCORE).alias("low"))
            .agg(
                count("*").alias("n"), count_if(col(self.label) == 1).alias("positives")
            )
            .withColumn("high", col("low"))
        )
        schema = blocks.schema.toNullable()

        def pool_within_buckets(rows: DataFrame) -> DataFrame:
            return rows.groupBy(*self.by, BUCKET).applyInArrow(_pool_violators, schema)

        blocks = pool_within_buckets(blocks)
        for _ in range(0, (n_buckets - 1).bit_length(), _MERGED_BITS):
            blocks = pool_within_buckets(
                blocks.withColumn(BUCKET, shiftright(BUCKET, _MERGED_BITS))
            )
        curves = checkpoint(
            blocks.withColumn("knot", explode(array_distinct(array("low", "high"))))
            .groupBy(*self.by)
            .agg(
                expr(
                    "sort_array(collect_list(struct(knot, positives / n AS level))) AS curve"
                )
            )
            .select(
                *self.by, expr("curve.knot AS _knots"), expr("curve.level AS _levels")
            )
        )
        (max_knots,) = curves.agg(F.max(size("_knots"))).first()
        return IsotonicCalibratorModel(self.by, curves, max_knots or 0)


@dataclass(eq=False)
class CalibratedModel(FittedStage):
    """Replaces a model's score with the calibrated score, or ``base_rate`` where that is null."""

    model: Model
    calibrator: FittedStage
    base_rate: float

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = self.calibrator.transform(self.model.transform(dataset))
        score = coalesce(CALIBRATED, lit(self.base_rate))
        return scored_df.withColumn(SCORE, score).drop(CALIBRATED)


@dataclass(eq=False)
class CrossFittedCalibration(Classifier):
    """Averages one calibrated model per cross-validation fold.

    For each fold, ``classifier`` is fitted on the other folds and calibrated on the held-out fold.
    The training data must have a ``fold`` column.
    """

    classifier: Classifier
    calibrator: SigmoidCalibrator | IsotonicCalibrator
    folds: int = 5

    def _train(self, rows: DataFrame, counts: ClassCounts) -> AverageModel:
        def fit_fold(fold: Fold) -> CalibratedModel:
            model = self.classifier.fit(fold.train)
            calibrator = self.calibrator.fit(
                model.transform(fold.held_out).select(SCORE, LABEL)
            )
            return CalibratedModel(model, calibrator, counts[1] / sum(counts))

        fit_fns = [partial(fit_fold, fold) for fold in split_folds(rows, self.folds)]
        return AverageModel(run_fits(rows, fit_fns))
