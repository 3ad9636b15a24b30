"""Distributions of the account measures and their correlations with each other and the label."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from panelspark.credit import (
    ACTIVITY_COLUMNS,
    APPLICATION_COLUMNS,
    APPLIED,
    CREDIT_SPEC,
    GRADE,
    KEYS,
    MEASURE_COLUMNS,
    MONTH,
    TOTAL_COUNT,
)
from panelspark.functions.periods import is_valid_period
from panelspark.operators.correlation import correlation_matrix, entity_means
from panelspark.operators.distributions import (
    approximate_quantiles,
    box_stats,
    kernel_density,
    pairwise_histogram,
)
from panelspark.operators.history import add_lags
from panelspark.operators.panel import filter_labelled
from panelspark.operators.profiling import row_count_subquery, zscore_outliers
from panelspark.operators.quantiles import quantile_table
from panelspark.plans.inputs import load, load_panel
from panelspark.runtime import ensure_min_partitions

PERCENTILES = (0, 20, 40, 50, 60, 80, 99, 100)
CORRELATION_COLUMNS = [*APPLICATION_COLUMNS, *MEASURE_COLUMNS]


def _load_checkpointed_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load ``columns`` for all warehouse rows, with enough partitions for heavy per-row work."""
    return ensure_min_partitions(
        load(spark, data_dir, "client_months").select(*columns)
    )


def measure_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute exact percentiles per measure, by default the median, quintile edges and p99."""
    return quantile_table(
        load(spark, data_dir, "client_months"), MEASURE_COLUMNS, percents
    )


def monthly_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each measure's monthly median and 99th percentile, within 0.1% rank error."""
    df = _load_checkpointed_columns(spark, data_dir, MONTH, *MEASURE_COLUMNS).filter(
        is_valid_period(MONTH)
    )
    quantiles_df = approximate_quantiles(df, MEASURE_COLUMNS, [0.5, 0.99], [MONTH])
    stat_exprs = ["lowest", "quantiles[0] AS p50", "quantiles[1] AS p99", "highest"]
    return quantiles_df.selectExpr(MONTH, "measure", "n_values", *stat_exprs)


def measure_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per measure for months with and without an application."""
    labelled_df = filter_labelled(load(spark, data_dir, "client_months"), CREDIT_SPEC)
    return box_stats(labelled_df, MEASURE_COLUMNS, APPLIED)


def measure_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's density for months with and without an application."""
    labelled_df = filter_labelled(
        _load_checkpointed_columns(spark, data_dir, APPLIED, *MEASURE_COLUMNS),
        CREDIT_SPEC,
    )
    return kernel_density(labelled_df, MEASURE_COLUMNS, [APPLIED])


def activity_pairs(df: DataFrame) -> DataFrame:
    return pairwise_histogram(
        df.filter(isnotnull(GRADE)), list(combinations(ACTIVITY_COLUMNS, 2)), [GRADE]
    )


def measure_pair_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram for every pair of activity measures, by risk grade."""
    return activity_pairs(
        _load_checkpointed_columns(spark, data_dir, GRADE, *ACTIVITY_COLUMNS)
    )


def count_transitions(panel: DataFrame) -> DataFrame:
    lagged_df = filter_labelled(
        add_lags(panel, CREDIT_SPEC, [TOTAL_COUNT], [1]), CREDIT_SPEC
    )
    return pairwise_histogram(
        lagged_df, [(f"{TOTAL_COUNT}_lag_1", TOTAL_COUNT)], [APPLIED]
    ).selectExpr(APPLIED, "bin_x AS bin_previous", "bin_y AS bin_current", "n_rows")


def lag_pair_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of transaction counts in consecutive observed months, by label."""
    return count_transitions(load_panel(spark, data_dir))


def row_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of application columns and measures over all stored rows."""
    return correlation_matrix(
        _load_checkpointed_columns(spark, data_dir, *CORRELATION_COLUMNS),
        CORRELATION_COLUMNS,
    )


def client_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of per-client means, so every client has equal weight."""
    means = entity_means(
        load(spark, data_dir, "client_months"), CREDIT_SPEC, CORRELATION_COLUMNS
    )
    return correlation_matrix(means, CORRELATION_COLUMNS)


def transaction_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose transaction count has a z-score above 3, with the number of outliers."""
    df = load(spark, data_dir, "client_months").select(*KEYS, "load_seq", TOTAL_COUNT)
    outliers = zscore_outliers(df, TOTAL_COUNT)
    return outliers.withColumn("n_outliers", row_count_subquery(outliers))
