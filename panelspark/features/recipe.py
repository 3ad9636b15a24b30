"""End-to-end feature pipeline that turns a panel's raw measures into a model-ready table.

Each step consumes the output of the previous one:

1. log transforms and outlier capping
2. nearest-donor imputation for entities with no grade
3. ratios, signs, grade interactions and bins, rolling statistics and recency, then imputation
4. lags and trailing statistics of the imputed measures, then imputation

The last step makes the table twenty times wider than the panel. Fitting therefore caches only the
panel, shuffled once by entity, and never materializes the wide table.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from panelspark.features.donors import DONOR, NearestDonorImputer, NearestDonorModel
from panelspark.features.history_medians import history_medians
from panelspark.features.scaling import (
    MedianImputer,
    MedianImputerModel,
    QuantileBinner,
    QuantileBinnerModel,
    QuantileCapper,
    QuantileCapperModel,
)
from panelspark.features.transforms import (
    add_interactions,
    add_ratios,
    add_sign_magnitude,
    cast_to_double,
    log_columns,
)
from panelspark.operators import history
from panelspark.operators.quantiles import column_quantiles
from panelspark.runtime import (
    cached,
    run_concurrently,
    partition_by,
    recommended_settings,
)
from panelspark.spec import PanelSpec
from panelspark.stages import FittedStage, StageEstimator

CAUSAL = "causal"
BACKFILL = "backfill"

_POSITION_DECIMALS = 9
_PLAN_GROWTH_FACTOR = 20
_RAW_GRADE = "_unfilled_grade"


@dataclass(frozen=True)
class FeatureConfig:
    """Input columns for each feature step, and the imputation strategy.

    ``fill="causal"`` imputes missing features with the column median. ``fill="backfill"`` first
    uses the entity's next non-null value. This leaks future data, including the first row's own
    label as its recency flag, so it is suitable for exploration but not for training.

    Columns in ``further_history`` get lags and trailing statistics but are not imputed themselves.
    """

    spec: PanelSpec
    measures: Sequence[str]
    logged: Sequence[str]
    capped: Sequence[str]
    ratios: Mapping[str, Sequence[str]]
    signed: Sequence[str]
    grade: str
    grade_similarity: str
    grade_products: Sequence[str]
    grade_labels: Sequence[str]
    event_count: str
    recency_name: str
    recent_count_name: str
    further_history: Sequence[str] = ()
    fill: str = CAUSAL

    def __post_init__(self) -> None:
        if self.fill not in (CAUSAL, BACKFILL):
            raise ValueError(f"fill is {CAUSAL!r} or {BACKFILL!r}, not {self.fill!r}")


def _apply_log_transform(panel: DataFrame, config: FeatureConfig) -> DataFrame:
    return log_columns(cast_to_double(panel, config.measures), config.logged)


def _add_row_features(base_df: DataFrame, config: FeatureConfig) -> DataFrame:
    df = add_sign_magnitude(add_ratios(base_df, config.ratios), config.signed)
    return add_interactions(df, config.grade, config.grade_products)


def _add_recent_features(df: DataFrame, config: FeatureConfig) -> DataFrame:
    spec = config.spec
    df = history.add_recency_flag(df, spec, config.recency_name)
    df = history.add_recent_count(
        df, spec, config.event_count, config.recent_count_name
    )
    df = history.add_rolling(df, spec, config.measures)
    return history.add_history(df, spec, config.further_history)


def _backfill_if_enabled(
    df: DataFrame, config: FeatureConfig, columns: Sequence[str]
) -> DataFrame:
    return history.backfill(df, config.spec, columns) if config.fill == BACKFILL else df


def _add_history_features(imputed_df: DataFrame, config: FeatureConfig) -> DataFrame:
    history_fn = (
        history.add_backfilled_history
        if config.fill == BACKFILL
        else history.add_history
    )
    return history_fn(imputed_df, config.spec, config.measures)


@dataclass(eq=False)
class PanelFeaturesModel(FittedStage):
    """Add all features to a panel. The input must contain each entity's full history."""

    recipe: FeatureConfig
    caps: QuantileCapperModel
    donors: NearestDonorModel
    bins: QuantileBinnerModel
    first_fill: MedianImputerModel
    history_fill: MedianImputerModel

    def _transform(self, dataset: DataFrame) -> DataFrame:
        capped_df = self.caps.transform(_apply_log_transform(dataset, self.recipe))
        return self.widen(self.donors.transform(capped_df).drop(DONOR))

    def widen(self, base_df: DataFrame) -> DataFrame:
        """Add derived and history features (steps 3 and 4) to the output of steps 1 and 2."""
        config = self.recipe
        df = self.bins.transform(_add_row_features(base_df, config)).drop(
            f"{config.grade}_bin"
        )
        df = _add_recent_features(df, config)
        df = _backfill_if_enabled(df, config, list(self.first_fill.medians))
        return self.history_fill.transform(
            _add_history_features(self.first_fill.transform(df), config)
        )


@dataclass(eq=False)
class PanelFeatures(StageEstimator):
    """Fit the caps, donors, bin edges and medians for a feature configuration.

    Fit on the whole panel so that histories are complete, and select the training rows with the
    ``training`` predicate. The panel should be read from storage or checkpointed.
    """

    recipe: FeatureConfig
    training: Column | None = None

    def fit_transform(self, panel: DataFrame) -> tuple[PanelFeaturesModel, DataFrame]:
        """Return the fitted model and the panel's feature table, reusing intermediate results."""
        model, base_df = self._learn(panel)
        return model, model.widen(base_df)

    def _fit(self, dataset: DataFrame) -> PanelFeaturesModel:
        return self._learn(dataset)[0]

    def _learn(self, panel: DataFrame) -> tuple[PanelFeaturesModel, DataFrame]:
        config, spec = self.recipe, self.recipe.spec
        imputer = NearestDonorImputer(
            spec.entity,
            config.grade,
            config.grade_similarity,
            _POSITION_DECIMALS,
            self.training,
        )
        sorted_df = partition_by(
            panel, spec.entity, _PLAN_GROWTH_FACTOR
        ).sortWithinPartitions(spec.keys)
        # Caching preserves partitioning and sort order, which a checkpoint would lose.
        with cached(sorted_df), recommended_settings(panel.sparkSession):
            log_df = _apply_log_transform(sorted_df, config)
            caps = QuantileCapper(config.capped).fit(self._training_rows(log_df))
            donors, imputed_df = imputer.fit_transform(caps.transform(log_df))
            base_df = imputed_df.drop(DONOR)
            fit_fns = [
                lambda: self._from_measures(base_df),
                lambda: self._derived_fill(base_df),
            ]
            (bins, measure_fill, history_fill), derived_fill = run_concurrently(
                panel.sparkSession, fit_fns
            )
        first_fill = MedianImputerModel(measure_fill.medians | derived_fill.medians)
        return (
            PanelFeaturesModel(config, caps, donors, bins, first_fill, history_fill),
            base_df,
        )

    def _training_rows(self, df: DataFrame) -> DataFrame:
        return df if self.training is None else df.filter(self.training)

    def _from_measures(
        self, base_df: DataFrame
    ) -> tuple[QuantileBinnerModel, MedianImputerModel, MedianImputerModel]:
        """Fit the grade bins and measure medians in shared passes, then the step 4 medians."""
        config = self.recipe
        binner = QuantileBinner(config.grade, config.grade_labels)
        df = base_df.withColumn(_RAW_GRADE, col(config.grade))
        df = _backfill_if_enabled(df, config, config.measures)
        columns = [*config.measures, _RAW_GRADE]
        quantiles = column_quantiles(
            self._training_rows(df), columns, [0.5, *binner.shares]
        )
        measure_fill = MedianImputerModel(
            {name: quantiles.get(name, [0.0])[0] for name in config.measures}
        )
        bins = binner.with_edges(quantiles.get(_RAW_GRADE, [])[1:])
        imputed_df = measure_fill.transform(df)
        use_backfill = config.fill == BACKFILL
        medians = history_medians(
            imputed_df, config.spec, config.measures, self.training, use_backfill
        )
        return bins, measure_fill, MedianImputerModel(medians)

    def _derived_fill(self, base_df: DataFrame) -> MedianImputerModel:
        """Fit a median imputer on the nullable columns added in step 3."""
        config = self.recipe
        df = _add_recent_features(_add_row_features(base_df, config), config)
        new_cols = [
            field.name for field in df.schema[len(base_df.columns) :] if field.nullable
        ]
        return MedianImputer(new_cols).fit(
            self._training_rows(_backfill_if_enabled(df, config, new_cols))
        )
