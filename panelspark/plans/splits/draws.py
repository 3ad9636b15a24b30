"""Train/test splits, cross-validation folds and class-balanced samples.

Results are deterministic for a given seed, regardless of input order or partitioning.
"""

from pyspark.sql import DataFrame, SparkSession

from panelspark.credit import (
    APPLIED,
    CLIENT,
    CREDIT_SPEC,
    KEYS,
    SEED,
    TEST_FRACTION,
    TEST_START,
    VALIDATION_START,
)
from panelspark.operators import sampling
from panelspark.operators.sampling import SPLIT_COL, TEST, TRAIN, VALIDATION
from panelspark.plans.inputs import load, load_labelled_panel, load_panel
from panelspark.runtime import checkpoint, materialize_lookup
from panelspark.sources.artifacts import open_run


def client_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Randomly split all stored rows 80/20 by client, so no client appears in both splits."""
    rows = (
        load(spark, data_dir, "client_months")
        .dropna(subset=[CLIENT])
        .select(*KEYS, "load_seq")
    )
    return sampling.split_entities(rows, CREDIT_SPEC, TEST_FRACTION, seed)


def stratified_client_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Split clients 80/20, stratified by whether they ever applied, and write a balance report."""
    panel = checkpoint(load_panel(spark, data_dir).select(*KEYS, APPLIED))
    split_df = sampling.split_entities_stratified(
        panel, CREDIT_SPEC, TEST_FRACTION, seed
    )
    run = open_run(spark, "stratified_client_split", output_dir, run_id)
    run.write("reports/split_balance", sampling.split_balance(split_df, CREDIT_SPEC))
    return split_df.withColumnRenamed("ever_positive", "ever_applied")


def period_split_balance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Split the panel by date into train, validation and test sets.

    Writes each split's rows with their weights. Returns the class balance and weights per split.
    """
    split_starts = {VALIDATION: VALIDATION_START, TEST: TEST_START}
    panel = load_labelled_panel(spark, data_dir)
    split_df = checkpoint(sampling.split_by_period(panel, CREDIT_SPEC, split_starts))
    balance_df = materialize_lookup(
        sampling.class_balance(split_df, CREDIT_SPEC, [SPLIT_COL])
    )
    weighted_df = sampling.add_class_weights(split_df, balance_df, [SPLIT_COL, APPLIED])
    open_run(spark, "period_split_balance", output_dir, run_id).write_all(
        "sides",
        {
            split: sampling.filter_split(weighted_df, split)
            for split in (TRAIN, *split_starts)
        },
    )
    return balance_df.withColumnRenamed("n_entities", "n_clients")


def client_folds(
    spark: SparkSession, data_dir: str, folds: int = 3, seed: int = SEED
) -> DataFrame:
    """Assign cross-validation folds grouped by client, so each client is in exactly one fold."""
    return sampling.group_folds(
        load_panel(spark, data_dir).select(KEYS), CLIENT, folds, seed
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = 3, seed: int = SEED
) -> DataFrame:
    """Assign labelled client-months to shuffled folds, stratified by label."""
    rows = checkpoint(load_labelled_panel(spark, data_dir).select(*KEYS, APPLIED))
    return sampling.stratified_folds(rows, KEYS, APPLIED, folds, seed)


def balanced_undersample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Undersample the majority class to the size of the minority class and write the sample.

    Returns all labelled client-months, with ``kept`` flagging those in the sample.
    """
    rows = checkpoint(load_labelled_panel(spark, data_dir))
    (is_sampled,) = sampling.balanced_sample_filters(rows, KEYS, APPLIED, 1, seed)
    run = open_run(spark, "balanced_undersample", output_dir, run_id)
    run.write("samples/balanced", rows.filter(is_sampled))
    return rows.select(*KEYS, APPLIED, is_sampled.alias("kept"))
