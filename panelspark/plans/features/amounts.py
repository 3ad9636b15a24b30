"""Transformation, encoding and imputation of monthly measures."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from panelspark.credit import (
    BALANCE_COLUMNS,
    CLIENT,
    CREDIT_SPEC,
    GRADE,
    KEYS,
    MEASURE_COLUMNS,
    TEST_START,
    TRANSACTION_COLUMNS,
)
from panelspark.features.donors import DONOR, KnnImputer, NearestDonorImputer
from panelspark.features.scaling import (
    MedianImputer,
    QuantileBinner,
    QuantileCapper,
    Standardizer,
)
from panelspark.features.transforms import (
    add_interactions,
    add_ratios,
    add_sign_magnitude,
    cast_to_double,
    log_columns,
)
from panelspark.operators.history import backfill
from panelspark.operators.sampling import (
    SPLIT_COL,
    TEST,
    TRAIN,
    filter_split,
    split_by_period,
)
from panelspark.plans.features.tables import CREDIT_RECIPE
from panelspark.plans.inputs import get_current_rows, load, load_panel
from panelspark.runtime import checkpoint

AMOUNTS = [*TRANSACTION_COLUMNS, *BALANCE_COLUMNS]


def amount_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transform and cap skewed measures, then add ratios and balance sign and magnitude."""
    amounts_df = cast_to_double(
        load_panel(spark, data_dir).select(*KEYS, *AMOUNTS), AMOUNTS
    )
    log_df = checkpoint(log_columns(amounts_df, CREDIT_RECIPE.logged))
    capped_df = QuantileCapper(CREDIT_RECIPE.capped).fit(log_df).transform(log_df)
    return add_sign_magnitude(
        add_ratios(capped_df, CREDIT_RECIPE.ratios), CREDIT_RECIPE.signed
    )


def grade_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build grade-by-activity interaction terms and encode the risk grade in quantile bins."""
    panel = checkpoint(
        load_panel(spark, data_dir).select(*KEYS, GRADE, *TRANSACTION_COLUMNS)
    )
    interactions_df = add_interactions(panel, GRADE, CREDIT_RECIPE.grade_products)
    binned_df = (
        QuantileBinner(GRADE, CREDIT_RECIPE.grade_labels)
        .fit(panel)
        .transform(interactions_df)
    )
    return binned_df.drop(GRADE, *TRANSACTION_COLUMNS)


def nearest_donor_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute risk grades for clients that have none, using the nearest client by typical debit volume."""
    similarity_col = CREDIT_RECIPE.grade_similarity
    panel = checkpoint(load_panel(spark, data_dir).select(*KEYS, GRADE, similarity_col))
    _, imputed_df = NearestDonorImputer(CLIENT, GRADE, similarity_col).fit_transform(
        panel
    )
    return imputed_df.drop(similarity_col).withColumnRenamed(DONOR, "donor_nr")


def nearest_rows_imputation(
    spark: SparkSession, data_dir: str, k: int = 3, slack: float = 1.0
) -> DataFrame:
    """Impute each missing risk grade with the mean grade of the ``k`` nearest client-months.

    Donors are identified by ``load_seq``. On a large table, a ``slack`` of 1.25 skips most of the
    search, but the k-th donor may be up to 25% further away than in an exact search.
    """
    current_df = get_current_rows(load(spark, data_dir, "client_months"))
    panel = checkpoint(current_df.select(*KEYS, *MEASURE_COLUMNS, "load_seq"))
    imputer = KnnImputer(KEYS, GRADE, AMOUNTS, "load_seq", k, slack).fit(panel)
    return imputer.imputations(panel).withColumnRenamed("donors", "donor_seqs")


def _count_missing_measures() -> Column:
    return expr(" + ".join(f"int({name} IS NULL)" for name in MEASURE_COLUMNS))


def backfilled_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill measures per client, impute remaining nulls with medians, and count each fill type."""
    panel = load_panel(spark, data_dir).select(
        *KEYS, *MEASURE_COLUMNS, _count_missing_measures().alias("gaps")
    )
    backfilled_df = checkpoint(
        backfill(panel, CREDIT_SPEC, MEASURE_COLUMNS).select(
            *KEYS,
            *MEASURE_COLUMNS,
            (col("gaps") - _count_missing_measures()).alias("n_backfilled"),
            _count_missing_measures().alias("n_median_filled"),
        )
    )
    return MedianImputer(MEASURE_COLUMNS).fit(backfilled_df).transform(backfilled_df)


def standardized_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize all measures using the means and standard deviations of the training months."""
    split_df = split_by_period(
        load_panel(spark, data_dir), CREDIT_SPEC, {TEST: TEST_START}
    )
    scaler = Standardizer(MEASURE_COLUMNS).fit(filter_split(split_df, TRAIN))
    return scaler.transform(split_df).select(*KEYS, SPLIT_COL, *MEASURE_COLUMNS)
