"""Logistic models: a trainable baseline and a scorer that applies saved weights."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelspark.functions.columns import double_literal, quoted
from panelspark.functions.numeric import sigmoid
from panelspark.models.base import (
    BALANCED,
    SCORE,
    WEIGHT,
    ClassCounts,
    Classifier,
    ProbabilityModel,
    compute_class_weights,
    with_class_weights,
)
from panelspark.runtime import collect_bounded
from panelspark.stages import FittedStage


@dataclass(eq=False)
class LogisticClassifier(Classifier):
    """Class-weighted logistic regression, invariant to feature scale."""

    penalty: float = 0.0
    positive_weight: float | str = BALANCED
    max_iterations: int = 300
    tolerance: float = 1e-8

    def _train(self, rows: DataFrame, counts: ClassCounts) -> ProbabilityModel:
        estimator = LogisticRegression(
            regParam=self.penalty,
            maxIter=self.max_iterations,
            tol=self.tolerance,
            weightCol=WEIGHT,
        )
        weighted_df = with_class_weights(
            rows, compute_class_weights(self.positive_weight, counts)
        )
        return ProbabilityModel(estimator.fit(weighted_df))


@dataclass(eq=False)
class LinearScorer(FittedStage):
    """Scores named columns with fixed weights, imputing nulls with each column's fill value."""

    intercept: float
    weights: dict[str, float]
    fill_values: dict[str, float]

    @classmethod
    def from_table(
        cls, weights_df: DataFrame, input_cols: Sequence[str]
    ) -> "LinearScorer":
        """Build a scorer from a table of ``feature``, ``fill_value`` and ``weight``.

        Features not in ``input_cols`` always take their fill value, so their contribution is added
        to the intercept.
        """
        rows = sorted(
            collect_bounded(
                weights_df.select("feature", "fill_value", "weight"), "weights"
            )
        )
        input_rows = [row for row in rows if row.feature in input_cols]
        return cls(
            intercept=sum(
                row.fill_value * row.weight for row in rows if row not in input_rows
            ),
            weights={row.feature: row.weight for row in input_rows},
            fill_values={row.feature: row.fill_value for row in input_rows},
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        terms = [
            f"{double_literal(weight)}"
            f" * coalesce({quoted(name)}, {double_literal(self.fill_values[name])})"
            for name, weight in self.weights.items()
        ]
        log_odds = expr(" + ".join([double_literal(self.intercept), *terms]))
        return dataset.withColumn(SCORE, sigmoid(log_odds))
