"""Stages that fit per-column statistics: caps, bin edges, medians, means, standard deviations."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, stddev_pop, stddev_samp, when

from panelspark.features.transforms import fill_missing, one_hot
from panelspark.functions.columns import double_literal, quoted, with_expressions
from panelspark.operators.quantiles import column_quantiles
from panelspark.operators.reshape import SERIES, VALUE, to_long
from panelspark.stages import FittedStage, StageEstimator


@dataclass(eq=False)
class QuantileCapperModel(FittedStage):
    caps: dict[str, float]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cap_literals = {name: double_literal(cap) for name, cap in self.caps.items()}
        return with_expressions(
            dataset,
            {
                name: f"if({quoted(name)} > {cap}, {cap}, {quoted(name)})"
                for name, cap in cap_literals.items()
            },
        )


@dataclass(eq=False)
class QuantileCapper(StageEstimator):
    """Cap each column at its exact ``upper`` quantile. Nulls are preserved."""

    columns: Sequence[str]
    upper: float = 0.99

    def _fit(self, dataset: DataFrame) -> QuantileCapperModel:
        quantiles = column_quantiles(dataset, self.columns, [self.upper])
        return QuantileCapperModel({name: cap for name, (cap,) in quantiles.items()})


@dataclass(eq=False)
class QuantileBinnerModel(FittedStage):
    column: str
    inner_edges: Sequence[float]
    labels: Sequence[str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        value = quoted(self.column)
        bin_col = f"{self.column}_bin"
        edge_terms = "".join(
            f" + int({value} > {double_literal(edge)})" for edge in self.inner_edges
        )
        binned_df = with_expressions(
            dataset, {bin_col: f"if({value} IS NULL, NULL, 0{edge_terms})"}
        )
        label_bins = [[index] for index in range(len(self.labels))]
        label_bins[-1] += range(len(self.labels), len(self.inner_edges) + 1)
        indicator_cols = [f"{self.column}_binned_{label}" for label in self.labels]
        return one_hot(
            binned_df, bin_col, dict(zip(indicator_cols, label_bins, strict=True))
        )


@dataclass(eq=False)
class QuantileBinner(StageEstimator):
    """Add ``<column>_bin`` for right-closed, equal-frequency bins, and an indicator per label.

    Duplicate edges are merged, so there may be fewer than ``bins`` bins. The last label also covers
    all higher bins, which keeps the output schema independent of the data.
    """

    column: str
    labels: Sequence[str]
    bins: int = 5

    @property
    def shares(self) -> list[float]:
        return [edge / self.bins for edge in range(self.bins + 1)]

    def with_edges(self, edges: Sequence[float]) -> QuantileBinnerModel:
        """Build a model from the quantiles at ``shares``, which are empty for an all-null column."""
        return QuantileBinnerModel(self.column, sorted(set(edges))[1:-1], self.labels)

    def _fit(self, dataset: DataFrame) -> QuantileBinnerModel:
        quantiles = column_quantiles(dataset, [self.column], self.shares)
        return self.with_edges(quantiles.get(self.column, []))


@dataclass(eq=False)
class MedianImputerModel(FittedStage):
    medians: dict[str, float]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return fill_missing(dataset, self.medians)


@dataclass(eq=False)
class MedianImputer(StageEstimator):
    """Impute missing values with the column's exact median, or 0 if all values are missing.

    MLlib's ``Imputer`` is approximate and does not average the two middle values of an even count.
    """

    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> MedianImputerModel:
        quantiles = column_quantiles(dataset, self.columns, [0.5])
        return MedianImputerModel(
            {name: quantiles.get(name, [0.0])[0] for name in self.columns}
        )


@dataclass(eq=False)
class StandardizerModel(FittedStage):
    means: dict[str, float | None]
    deviations: dict[str, float]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_expressions(
            dataset,
            {
                name: f"({quoted(name)} - {double_literal(mean)})"
                f" / {double_literal(self.deviations[name])}"
                for name, mean in self.means.items()
            },
        )


@dataclass(eq=False)
class Standardizer(StageEstimator):
    """Center columns and scale them by the population (or ``sample``) standard deviation.

    A constant column is only centered. A column with no values at fit time becomes all null.
    """

    columns: Sequence[str]
    sample: bool = False

    def _fit(self, dataset: DataFrame) -> StandardizerModel:
        stddev_fn = stddev_samp if self.sample else stddev_pop
        has_variance = F.min(VALUE) < F.max(VALUE)
        stats_df = (
            to_long(dataset, self.columns)
            .groupBy(SERIES)
            .agg(avg(VALUE), when(has_variance, stddev_fn(VALUE)).otherwise(1.0))
        )
        means = dict.fromkeys(self.columns)
        stddevs = dict.fromkeys(self.columns, 1.0)
        for col_index, mean, stddev in stats_df.collect():
            means[self.columns[col_index]], stddevs[self.columns[col_index]] = (
                mean,
                stddev,
            )
        return StandardizerModel(means, stddevs)
