"""Splits, folds, undersampling and class weights.

Each key is assigned a seeded hash. When a sample must have an exact size, :func:`order_statistics`
finds the hash at that rank, which is used as a threshold. Sampling is then a plain filter, which
avoids sorting any class or shuffling the rows themselves.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    pmod,
    when,
)

from panelspark.functions.lottery import random_hash, uniform
from panelspark.functions.numeric import is_positive
from panelspark.operators.quantiles import order_statistics
from panelspark.runtime import checkpoint, materialize_lookup
from panelspark.spec import PanelSpec

SPLIT_COL = "side"
FOLD_COL = "fold"
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"


def filter_split(df: DataFrame, split: str) -> DataFrame:
    return df.filter(col(SPLIT_COL) == split)


def split_rows(
    df: DataFrame, keys: Sequence[str], test_fraction: float, seed: int
) -> DataFrame:
    """Add ``side``, assigning each key to test with probability ``test_fraction``, else train."""
    return df.withColumn(
        SPLIT_COL,
        when(uniform(keys, seed, "split") < test_fraction, TEST).otherwise(TRAIN),
    )


def split_entities(
    df: DataFrame, spec: PanelSpec, test_fraction: float, seed: int
) -> DataFrame:
    """Add a random ``side``, keeping all rows of an entity in the same split."""
    return split_rows(df, [spec.entity], test_fraction, seed)


def split_by_period(
    df: DataFrame, spec: PanelSpec, start_periods: Mapping[str, object]
) -> DataFrame:
    """Add ``side`` based on each split's start period. Rows before the first start are train."""
    split = lit(TRAIN)
    for name, start in sorted(start_periods.items(), key=lambda item: item[1]):
        split = when(col(spec.time) >= start, name).otherwise(split)
    return df.withColumn(SPLIT_COL, split)


def _assign_stratified_split(
    df: DataFrame, stratum: str, key_hash: Column, boundary_ranks: Sequence[str]
) -> Column:
    """Return each row's split index, dividing each stratum's hashes after the given ranks."""
    hashed_df = df.select(stratum, key_hash.alias("_ticket"))
    split_index = lit(None).cast("int")
    for (value, _), thresholds in order_statistics(
        hashed_df, ["_ticket"], boundary_ranks, stratum
    ).items():
        n_exceeded = sum(
            (key_hash > threshold).cast("int") for threshold in thresholds.values
        )
        split_index = when(col(stratum).eqNullSafe(value), n_exceeded).otherwise(
            split_index
        )
    return split_index


def stratified_entity_splits(
    df: DataFrame, spec: PanelSpec, fractions: Mapping[str, float], seed: int
) -> DataFrame:
    """Return one row per entity with ``ever_positive`` and ``side``.

    Within each ``ever_positive`` stratum, each split in ``fractions`` gets exactly its fraction of
    entities, rounded up and capped at the number still unassigned. The remainder goes to train.
    """
    if not all(0 < fraction <= 1 for fraction in fractions.values()):
        raise ValueError("each side's share lies above 0 and at most at 1")
    strata = checkpoint(
        df.groupBy(spec.entity).agg(
            bool_or(is_positive(spec.label)).alias("ever_positive")
        )
    )
    sizes = [
        f"bigint(ceil({fraction:.12f}BD * total))" for fraction in fractions.values()
    ]
    boundary_ranks = [
        f"least({cum_size}, total) - 1"
        for cum_size in accumulate(sizes, "{} + {}".format)
    ]
    split_index = _assign_stratified_split(
        strata,
        "ever_positive",
        random_hash([spec.entity], seed, "split"),
        boundary_ranks,
    )
    return strata.withColumn(SPLIT_COL, lit([*fractions, TRAIN])[split_index])


def split_entities_stratified(
    panel: DataFrame, spec: PanelSpec, test_fraction: float, seed: int
) -> DataFrame:
    """Add ``ever_positive`` and an entity-level train/test ``side`` stratified by it."""
    return panel.join(
        stratified_entity_splits(panel, spec, {TEST: test_fraction}, seed), spec.entity
    )


def group_folds(df: DataFrame, group: str, n_folds: int, seed: int) -> DataFrame:
    """Add a random ``fold``, keeping all rows of a group in the same fold."""
    return df.withColumn(
        FOLD_COL, pmod(random_hash([group], seed, "folds"), n_folds).cast("int")
    )


def stratified_folds(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    n_folds: int,
    seed: int,
    labels_df: DataFrame | None = None,
) -> DataFrame:
    """Add a random ``fold``; within each label, fold sizes differ by at most one.

    Finding the fold boundaries takes several passes. If given, ``labels_df`` is scanned instead of
    ``df``; it must have the same keys and labels and should be cheaper to scan.
    """
    if n_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    boundary_ranks = [
        f"(total * {fold} - 1) div {n_folds}" for fold in range(1, n_folds)
    ]
    source_df = df if labels_df is None else labels_df
    return df.withColumn(
        FOLD_COL,
        _assign_stratified_split(
            source_df, label, random_hash(keys, seed, "folds"), boundary_ranks
        ),
    )


def class_counts(df: DataFrame, label: str) -> tuple[int, int]:
    """Return the counts of rows labelled 0 and 1."""
    negatives, positives = df.agg(
        *(count_if(col(label) == value) for value in (0, 1))
    ).first()
    return negatives, positives


def balanced_sample_filters(
    df: DataFrame, keys: Sequence[str], label: str, n_samples: int, seed: int
) -> list[Column]:
    """Return filters that each undersample the majority class to the exact minority class size.

    Samples are drawn independently, each without replacement, and are computed in the same passes.
    ``keys`` must uniquely identify a row. If either class is absent, the samples are empty.
    """
    counts = class_counts(df, label)
    minority_size = min(counts)
    if minority_size == 0:
        return [lit(False)] * n_samples
    is_minority = col(label) == counts.index(minority_size)
    is_majority = col(label) == 1 - counts.index(minority_size)
    hashes = {
        f"_ticket_{n}": random_hash(keys, seed, f"sample {n}") for n in range(n_samples)
    }
    majority_df = df.filter(is_majority).withColumns(hashes)
    thresholds = order_statistics(majority_df, list(hashes), [str(minority_size - 1)])
    return [
        is_minority | is_majority & (key_hash <= thresholds[None, name].values[0])
        for name, key_hash in hashes.items()
    ]


def class_balance(df: DataFrame, spec: PanelSpec, by: Sequence[str]) -> DataFrame:
    """Return row and entity counts, class share and balanced class weight per group and label."""
    group_rows = F.sum("n_rows").over(Window.partitionBy(*by))
    return (
        df.groupBy(*by, spec.label)
        .agg(
            count("*").alias("n_rows"), count_distinct(spec.entity).alias("n_entities")
        )
        .withColumn("share", col("n_rows") / group_rows)
        .withColumn("class_weight", group_rows / (2 * col("n_rows")))
    )


def add_class_weights(
    df: DataFrame, balance_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join ``class_weight`` from :func:`class_balance` on ``keys``, its group and label columns."""
    weights = materialize_lookup(balance_df.select(*keys, "class_weight"))
    return df.join(weights, list(keys)).select(*df.columns, "class_weight")


def split_balance(df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Return entity and row counts and the positive rate among labelled rows for each split."""
    label = col(spec.label)
    return df.groupBy(SPLIT_COL).agg(
        count_distinct(spec.entity).alias("n_entities"),
        count("*").alias("n_rows"),
        avg(when(label.isin(0, 1), label)).alias("positive_share"),
    )
