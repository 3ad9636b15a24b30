"""Walk-forward backtest of a periodically retrained model."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count,
    isnotnull,
    lead,
    lit,
    when,
)

from panelspark.credit import (
    APPLICATION_COUNT,
    APPLIED,
    CLIENT,
    CREDIT_SPEC,
    DECLARED_COLUMNS,
    KEYS,
    MONTH,
    SEED,
    has_valid_key,
)
from panelspark.functions.periods import period_to_date
from panelspark.models.base import (
    SCORE,
    Classifier,
    fit_preprocessor,
    select_training_columns,
)
from panelspark.models.trees import BoostedTrees
from panelspark.operators.metrics import roc_auc
from panelspark.operators.panel import feature_columns, filter_labelled, get_latest_rows
from panelspark.operators.sampling import class_counts
from panelspark.plans.features.tables import with_last_half_year
from panelspark.plans.inputs import load
from panelspark.runtime import checkpoint, checkpoint_columnar, run_fits
from panelspark.sources.artifacts import open_run

CUTOFFS = (201509, 201512, 201603, 201606)


def _known_at_cutoff(cutoff: int) -> Column:
    was_loaded = col("loaded_at") < period_to_date(lit(cutoff)).cast("timestamp_ntz")
    return was_loaded & (col(MONTH) < cutoff)


def _visible_versions(rows: DataFrame, cutoffs: Sequence[int]) -> DataFrame:
    """Keep the latest version of each client-month per interval between consecutive cutoffs.

    ``cutoffs`` must be ascending. No other version can be current at a cutoff or after the last
    one, regardless of how often a month is restated.
    """
    first_visible_cutoff = coalesce(
        *(when(_known_at_cutoff(cutoff), cutoff) for cutoff in cutoffs)
    )
    valid_df = rows.filter(has_valid_key()).withColumn(
        "_known_from", first_visible_cutoff
    )
    return get_latest_rows(valid_df, [*KEYS, "_known_from"], "load_seq").drop(
        "_known_from"
    )


def _build_labelled_features(versions: DataFrame) -> DataFrame:
    """Deduplicate to the latest version per client-month, add features and keep labelled rows.

    Each month has few visible versions, so deduplication reuses the sort that the features need.
    """
    next_row_month = lead(MONTH).over(
        Window.partitionBy(CLIENT).orderBy(MONTH, "load_seq")
    )
    flagged_df = versions.withColumn(
        "_is_current", ~next_row_month.eqNullSafe(col(MONTH))
    )
    return filter_labelled(
        with_last_half_year(flagged_df.filter("_is_current").select(DECLARED_COLUMNS)),
        CREDIT_SPEC,
    )


def _backtest_cutoff(
    rows: DataFrame, ahead: DataFrame, cutoff: int, classifier: Classifier
) -> DataFrame:
    """Train on the warehouse data as of ``cutoff`` and score that cutoff's test rows in ``ahead``."""
    train_df = checkpoint(
        _build_labelled_features(rows.filter(_known_at_cutoff(cutoff)))
    )
    label_counts = class_counts(train_df, APPLIED)
    test_df = ahead.filter(col("cutoff") == cutoff)
    if min(label_counts):
        feature_cols = feature_columns(
            train_df.schema, CREDIT_SPEC, exclude=[APPLICATION_COUNT]
        )
        preprocessor = fit_preprocessor(train_df, feature_cols)
        model = classifier.fit(
            select_training_columns(preprocessor.transform(train_df), APPLIED)
        )
        scored_df = PipelineModel([*preprocessor.stages, model]).transform(test_df)
    else:
        scored_df = test_df.withColumn(SCORE, lit(None).cast("double"))
    n_train = lit(sum(label_counts)).cast("long").alias("n_train")
    return scored_df.select(*KEYS, APPLIED, "cutoff", n_train, SCORE)


def _compute_monthly_metrics(scored_df: DataFrame) -> DataFrame:
    group_cols = ["cutoff", MONTH]
    auc_df = roc_auc(
        scored_df.filter(isnotnull(SCORE)), APPLIED, SCORE, group_cols
    ).select(*group_cols, "roc_area")
    counts_df = scored_df.groupBy(group_cols).agg(
        count("*").alias("n_rows"), F.sum(APPLIED).alias("positives")
    )
    return counts_df.join(auc_df, group_cols, "left")


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    cutoffs: Sequence[int] = CUTOFFS,
    iterations: int = 100,
    depth: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Refit boosted trees at each cutoff month and score the months up to the next cutoff.

    Training data is point-in-time: it excludes later months and rows loaded or restated after the
    cutoff. Scores are null if either class is missing from the training data. Row counts, positive
    counts and ROC AUC are written per cutoff and month.
    """
    cutoff_months = sorted(set(cutoffs))
    rows = checkpoint_columnar(
        _visible_versions(load(spark, data_dir, "client_months"), cutoff_months)
    )
    latest_cutoff = array_max(
        F.filter(lit(cutoff_months), lambda cutoff: cutoff <= col(MONTH))
    )
    features_df = _build_labelled_features(rows).withColumn("cutoff", latest_cutoff)
    test_df = checkpoint(features_df.filter(isnotnull("cutoff")))
    classifier = BoostedTrees(iterations, depth, seed=seed)
    results = run_fits(
        test_df,
        [
            partial(_backtest_cutoff, rows, test_df, month, classifier)
            for month in cutoff_months
        ],
    )
    scored_df = checkpoint(reduce(DataFrame.union, results))
    run = open_run(spark, "walk_forward_backtest", output_dir, run_id)
    run.write("reports/monthly_results", _compute_monthly_metrics(scored_df))
    return scored_df
