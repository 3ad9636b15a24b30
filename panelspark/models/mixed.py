"""Logistic regression with crossed random intercepts for entities and periods.

There are many entities and few periods, so the two are handled differently. Given the slopes and
period effects, entity intercepts are independent, so each task integrates them out locally with
adaptive Gauss-Hermite quadrature. Each pass aggregates the gradient and Hessian for the slopes and
period effects, which are then updated with one Newton step. Both variances use MacKay's fixed-point
update, which converges to their maximum-likelihood estimates.
"""

import itertools
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, flatten, lit, zeroifnull

from panelspark.batches import as_matrix, sum_over_batches
from panelspark.functions.columns import double_literal, to_double_array, quoted
from panelspark.functions.numeric import sigmoid
from panelspark.models.base import SCORE
from panelspark.operators.profiling import positive_rate_by_period
from panelspark.runtime import cached, checkpoint, create_local_df, materialize_lookup
from panelspark.spec import PanelSpec
from panelspark.stages import FittedStage, StageEstimator

INTERCEPT = "intercept"

_QUADRATURE_NODES = 7
_MIN_VARIANCE = 1e-8
# Keeps the Newton step finite when a feature is constant or perfectly separates the labels.
_RIDGE = 1e-6
_RIDGE_SHARE = 1e-3


class _Estimates(NamedTuple):
    """Current parameter estimates. The first element of ``coefficients`` is the intercept."""

    coefficients: np.ndarray
    period_effects: np.ndarray
    entity_variance: float
    period_variance: float


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


class _EntityBatch:
    """The rows for a batch of entities, with their log-odds excluding the entity effect."""

    def __init__(self, batch: pa.RecordBatch, estimates: _Estimates) -> None:
        width = len(estimates.coefficients) + 2
        matrix = as_matrix(batch["cells"], width)
        lengths = batch["cells"].value_lengths().to_numpy() // width
        self.starts = lengths.cumsum() - lengths
        self.entity = np.repeat(np.arange(len(lengths)), lengths)
        self.period = matrix[:, 0].astype(int)
        self.label = matrix[:, 1]
        self.inputs = matrix[:, 2:]
        self.offset = (
            self.inputs @ estimates.coefficients + estimates.period_effects[self.period]
        )
        self.variance = estimates.entity_variance

    def per_entity(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts)

    def modes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each entity effect's posterior mode and the log-density curvature at the mode."""
        effects = np.zeros(len(self.starts))
        for _ in range(50):
            fitted = _sigmoid(self.offset + effects[self.entity])
            curvature = self.per_entity(fitted * (1 - fitted)) + 1 / self.variance
            step = (
                self.per_entity(self.label - fitted) - effects / self.variance
            ) / curvature
            effects += np.clip(step, -1.0, 1.0)
            if np.abs(step).max() < 1e-8:
                break
        return effects, curvature

    def posterior(self) -> tuple[np.ndarray, np.ndarray]:
        """Return quadrature points around each entity's mode and their posterior probabilities."""
        modes, curvature = self.modes()
        nodes, node_weights = np.polynomial.hermite_e.hermegauss(_QUADRATURE_NODES)
        effects = modes[:, None] + nodes / np.sqrt(curvature)[:, None]
        log_odds = self.offset[:, None] + effects[self.entity]
        log_lik = self.per_entity(
            self.label[:, None] * log_odds - np.logaddexp(0.0, log_odds)
        )
        log_mass = (
            log_lik
            - effects**2 / (2 * self.variance)
            + nodes**2 / 2
            + np.log(node_weights)
        )
        mass = np.exp(log_mass - log_mass.max(axis=1, keepdims=True))
        return effects, mass / mass.sum(axis=1, keepdims=True)


def _compute_batch_stats(batch: pa.RecordBatch, estimates: _Estimates) -> np.ndarray:
    """Return two sums for the entity variance update, the gradient and three Hessian components.

    The components are the coefficient block, the coefficient-period cross block and the per-period
    weights. The full period-by-period block is never stored.
    """
    entities = _EntityBatch(batch, estimates)
    sum_by_period = partial(
        np.bincount, entities.period, minlength=len(estimates.period_effects)
    )
    effects, probs = entities.posterior()
    posterior_mean = (probs * effects).sum(axis=1)
    posterior_var = (probs * effects**2).sum(axis=1) - posterior_mean**2

    fitted = _sigmoid(entities.offset[:, None] + effects[entities.entity])
    residual = entities.label - (probs[entities.entity] * fitted).sum(axis=1)
    weight = (probs[entities.entity] * fitted * (1 - fitted)).sum(axis=1)
    gradient = np.append(residual @ entities.inputs, sum_by_period(residual))

    # The entity effect absorbs part of any parameter change, which reduces the curvature.
    cross_terms = entities.per_entity(entities.inputs * weight[:, None])
    shrunk_means = cross_terms / (cross_terms[:, :1] + 1 / entities.variance)
    weighted_inputs = (entities.inputs - shrunk_means[entities.entity]) * weight[
        :, None
    ]
    hessian_parts = [
        (weighted_inputs.T @ entities.inputs).ravel(),
        *map(sum_by_period, weighted_inputs.T),
        sum_by_period(weight),
    ]

    variance_sums = [
        posterior_mean @ posterior_mean,
        (1 - posterior_var / entities.variance).sum(),
    ]
    return np.concatenate([variance_sums, gradient, *hessian_parts])


def _batch_stat_sizes(estimates: _Estimates) -> list[int]:
    n_fixed = len(estimates.coefficients)
    n_periods = len(estimates.period_effects)
    return [2, n_fixed, n_periods, n_fixed * n_fixed, n_fixed * n_periods, n_periods]


def _estimate_variance(sum_squares: float, degrees_of_freedom: float) -> float:
    return max(
        sum_squares / degrees_of_freedom if degrees_of_freedom > 0 else 0.0,
        _MIN_VARIANCE,
    )


def _newton_step(
    estimates: _Estimates, stats: np.ndarray
) -> tuple[_Estimates, np.ndarray]:
    """Take one Newton step and return the updated estimates and the coefficient variances.

    The period block of the Hessian is approximated as a diagonal minus a rank-one matrix, which is
    exact when all entities weight the periods alike. This affects the step size, not the solution.
    """
    parts = np.split(stats, np.cumsum(_batch_stat_sizes(estimates))[:-1])
    (
        variance_sums,
        fixed_gradient,
        period_gradient,
        fixed_block,
        cross_block,
        weights,
    ) = parts
    n_fixed = len(fixed_gradient)
    n_periods = len(period_gradient)
    cross_block = cross_block.reshape(n_fixed, n_periods)
    diagonal = weights + 1 / estimates.period_variance
    correction = weights - cross_block[0]
    ratios = correction / diagonal
    rank_one = ratios / math.sqrt(correction @ (1 - ratios) or 1.0)

    def solve_period_block(rhs: np.ndarray) -> np.ndarray:
        return rhs / diagonal + np.multiply.outer(rhs @ rank_one, rank_one)

    period_rhs = period_gradient - estimates.period_effects / estimates.period_variance
    solved_cross = solve_period_block(cross_block)
    schur = (
        fixed_block.reshape(n_fixed, n_fixed)
        - solved_cross @ cross_block.T
        + _RIDGE * np.eye(n_fixed)
    )
    fixed_rhs = (
        fixed_gradient - _RIDGE * estimates.coefficients - solved_cross @ period_rhs
    )
    fixed_step = np.linalg.solve(schur, fixed_rhs)
    step = np.append(
        fixed_step, solve_period_block(period_rhs) - fixed_step @ solved_cross
    )
    current = np.append(estimates.coefficients, estimates.period_effects)
    coefficients, effects = np.split(
        current + step / max(1.0, np.abs(step).max()), [n_fixed]
    )

    scaled_trace = (
        (1 / diagonal).sum() + rank_one @ rank_one
    ) / estimates.period_variance
    variances = _estimate_variance(*variance_sums), _estimate_variance(
        effects @ effects, n_periods - scaled_trace
    )
    return _Estimates(coefficients, effects, *variances), np.diag(np.linalg.inv(schur))


def _standard_error(variance: float) -> float | None:
    """Return the standard error, or None if only the ridge penalty identifies the coefficient."""
    return math.sqrt(variance) if 0 < variance * _RIDGE < _RIDGE_SHARE else None


def intraclass_correlations(variances: Mapping[str, float]) -> dict[str, float]:
    """Return each grouping's share of the latent variance, with a logistic residual of pi^2 / 3."""
    total = sum(variances.values()) + math.pi**2 / 3
    return {name: variance / total for name, variance in variances.items()}


@dataclass(eq=False)
class MixedLogitModel(FittedStage):
    """Fitted model that adds ``fixed_part``, ``entity_effect``, ``period_effect`` and the score.

    The score is the sigmoid of their sum. Entities and periods unseen in training have effect 0.
    """

    spec: PanelSpec
    intercept: float
    slopes: dict[str, float]
    standard_errors: dict[str, float | None]
    entity_variance: float
    period_variance: float
    entity_effects: DataFrame
    period_effects: DataFrame
    rows: int
    iterations: int
    converged: bool

    @property
    def coefficients(self) -> dict[str, float]:
        return {INTERCEPT: self.intercept, **self.slopes}

    def coefficient_table(self) -> DataFrame:
        """Return each coefficient with its standard error and two-sided Wald test, if identified."""
        rows = []
        for term, estimate in self.coefficients.items():
            z = p_value = None
            if std_error := self.standard_errors[term]:
                z = estimate / std_error
                p_value = math.erfc(abs(z) / math.sqrt(2))
            rows.append((term, estimate, std_error, z, p_value))
        schema = "term string, estimate double, std_error double, z_value double, p_value double"
        return create_local_df(self.period_effects.sparkSession, rows, schema)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        terms = [
            f"{double_literal(slope)} * {quoted(name)}"
            for name, slope in self.slopes.items()
        ]
        effects_df = (
            dataset.join(self.entity_effects, self.spec.entity, "left")
            .join(materialize_lookup(self.period_effects), self.spec.time, "left")
            .select(
                *dataset.columns,
                expr(" + ".join([double_literal(self.intercept), *terms])).alias(
                    "fixed_part"
                ),
                *(
                    zeroifnull(name).alias(name)
                    for name in ("entity_effect", "period_effect")
                ),
            )
        )
        log_odds = expr("fixed_part + entity_effect + period_effect")
        return effects_df.withColumn(SCORE, sigmoid(log_odds))


@dataclass(eq=False)
class MixedLogit(StageEstimator):
    """Mixed logit estimator. Expects 0/1 labels and non-null ``inputs`` of similar scale."""

    spec: PanelSpec
    inputs: Sequence[str]
    max_iterations: int = 50
    tolerance: float = 1e-3

    def _fit(self, dataset: DataFrame) -> MixedLogitModel:
        spec = self.spec
        rates = sorted(positive_rate_by_period(dataset, spec).collect())
        periods = [rate[spec.time] for rate in rates]
        n_rows, n_positive = (
            sum(rate[name] for rate in rates) for name in ("n_rows", "n_positive")
        )
        period_field = (
            f"{quoted(spec.time)} {dataset.schema[spec.time].dataType.simpleString()}"
        )

        def create_period_df(values: Sequence, field: str) -> DataFrame:
            pairs = zip(periods, values, strict=True)
            return create_local_df(
                dataset.sparkSession, pairs, f"{period_field}, {field}"
            )

        period_index_df = create_period_df(range(len(periods)), "_period int")
        histories = self._histories(dataset.join(period_index_df, spec.time))

        coefficients = np.zeros(len(self.inputs) + 1)
        coefficients[0] = math.log((n_positive + 0.5) / (n_rows - n_positive + 0.5))
        initial = _Estimates(coefficients, np.zeros(len(periods)), 1.0, 0.1)
        with cached(histories, eager=False):
            estimates, variances, iterations, converged = self._iterate(
                histories, initial
            )

        intercept, *slopes = estimates.coefficients.tolist()
        std_errors = map(_standard_error, variances.tolist())
        return MixedLogitModel(
            spec=spec,
            intercept=intercept,
            slopes=dict(zip(self.inputs, slopes, strict=True)),
            standard_errors=dict(
                zip([INTERCEPT, *self.inputs], std_errors, strict=True)
            ),
            entity_variance=float(estimates.entity_variance),
            period_variance=float(estimates.period_variance),
            entity_effects=self._entity_effects(histories, estimates),
            period_effects=create_period_df(
                estimates.period_effects.tolist(), "period_effect double"
            ),
            rows=n_rows,
            iterations=iterations,
            converged=converged,
        )

    def _iterate(
        self, histories: DataFrame, estimates: _Estimates
    ) -> tuple[_Estimates, np.ndarray, int, bool]:
        """Return the estimates, coefficient variances, iteration count and convergence flag."""
        for iteration in itertools.count(1):
            compute_stats = partial(_compute_batch_stats, estimates=estimates)
            stats = sum_over_batches(
                histories, compute_stats, sum(_batch_stat_sizes(estimates))
            )
            previous, (estimates, variances) = estimates, _newton_step(estimates, stats)
            converged = (
                np.abs(np.hstack(estimates) - np.hstack(previous)).max()
                < self.tolerance
            )
            if converged or iteration >= self.max_iterations:
                return estimates, variances, iteration, bool(converged)

    def _histories(self, panel: DataFrame) -> DataFrame:
        """Flatten each entity's rows into ``cells``: period index, label, 1 and inputs per row."""
        with_intercept = panel.withColumn("_one", lit(1))
        row_array = to_double_array(["_period", self.spec.label, "_one", *self.inputs])
        return checkpoint(
            with_intercept.repartition(self.spec.entity)
            .groupBy(self.spec.entity)
            .agg(flatten(collect_list(row_array)).alias("cells"))
        )

    def _entity_effects(self, histories: DataFrame, estimates: _Estimates) -> DataFrame:
        entity = self.spec.entity

        def compute_modes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                effects, _ = _EntityBatch(batch, estimates).modes()
                yield pa.record_batch({entity: batch[entity], "entity_effect": effects})

        entity_type = histories.schema[entity].dataType.simpleString()
        return histories.mapInArrow(
            compute_modes, f"{quoted(entity)} {entity_type}, entity_effect double"
        )
