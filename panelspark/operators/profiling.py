"""Summary statistics by period, entity and label."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    desc,
    first,
    lit,
    stddev_pop,
    try_divide,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType, StructType

from panelspark.functions.arrays import small_group_median
from panelspark.functions.numeric import is_binary, is_positive
from panelspark.operators.joins import HOT_ROWS, hot_keys
from panelspark.operators.ordering import sort_with_index
from panelspark.operators.quantiles import exact_quantiles
from panelspark.operators.reshape import SERIES, series_name, summarize_columns
from panelspark.runtime import checkpoint, create_local_df, materialize_lookup
from panelspark.spec import PanelSpec


def positive_rate_by_period(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    """Count total, labelled and positive rows per period; ``rate`` is positive over labelled."""
    return (
        panel.groupBy(spec.time)
        .agg(
            count("*").alias("n_rows"),
            count_if(is_binary(spec.label)).alias("n_labelled"),
            count_if(is_positive(spec.label)).alias("n_positive"),
        )
        .withColumn("rate", try_divide("n_positive", "n_labelled"))
    )


def _aggregate_profile(
    df: DataFrame,
    spec: PanelSpec,
    columns: Sequence[str],
    median_fn: Callable[[str], Column],
) -> DataFrame:
    aggregates = {
        "mean": avg,
        "median": median_fn,
        "max": lambda name: F.max(name).cast("double"),
    }
    return df.groupBy(spec.entity).agg(
        count("*").alias("n_rows"),
        bool_or(is_positive(spec.label)).alias("ever_positive"),
        *(
            agg_fn(name).alias(f"{name}_{stat}")
            for name in columns
            for stat, agg_fn in aggregates.items()
        ),
    )


def entity_profile(
    df: DataFrame, spec: PanelSpec, columns: Sequence[str], hot_rows: int = HOT_ROWS
) -> DataFrame:
    """Compute ``n_rows``, ``ever_positive`` and column means, exact medians and maxima per entity.

    ``df`` need not be a panel. A median normally collects all of an entity's values in one task,
    so rows with hot keys are checkpointed separately and use :func:`exact_quantiles` instead.
    """
    entity = col(spec.entity)
    hot_entities = [key for key, _ in hot_keys(df, [spec.entity], hot_rows).collect()]
    regular_df = df.filter(entity.isNotNull() & ~entity.isin(hot_entities)).repartition(
        entity
    )
    regular_profile = _aggregate_profile(regular_df, spec, columns, small_group_median)
    if not hot_entities:
        return regular_profile
    hot_df = checkpoint(df.filter(entity.isin(hot_entities)))
    quantiles = exact_quantiles(hot_df, columns, [0.5], spec.entity)
    median_by_series = {series: median for series, (_, [median]) in quantiles.items()}
    medians = create_local_df(
        df.sparkSession,
        [
            (key, [median_by_series.get((key, name)) for name in columns])
            for key in hot_entities
        ],
        StructType([df.schema[spec.entity]]).add("_medians", ArrayType(DoubleType())),
    )
    hot_profile = _aggregate_profile(
        hot_df.join(broadcast(medians), spec.entity),
        spec,
        columns,
        lambda name: first(col("_medians")[columns.index(name)]),
    )
    return regular_profile.union(hot_profile)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count the occurrences of each non-missing value, most frequent first."""
    counts = df.dropna(subset=[column]).groupBy(column).agg(count("*").alias("n_rows"))
    return counts.orderBy(desc("n_rows"), column)


def label_counts(df: DataFrame, label_col: str, category_col: str) -> DataFrame:
    """Count rows per non-missing category and label, with category totals and ranks by total."""
    counts = materialize_lookup(
        df.dropna(subset=[category_col])
        .groupBy(category_col, label_col)
        .agg(count("*").alias("n_rows"))
    )
    totals = counts.groupBy(category_col).agg(F.sum("n_rows").alias("category_rows"))
    ranked = sort_with_index(totals, [desc("category_rows"), category_col], "_index")
    rank = (col("_index") + 1).cast("int")
    return (
        counts.join(ranked, category_col)
        .withColumn("category_rank", rank)
        .drop("_index")
    )


def class_means(df: DataFrame, columns: Sequence[str], label_col: str) -> DataFrame:
    """Compute each column's non-missing count and mean per label."""
    means = summarize_columns(
        df, columns, [label_col], n_values="count({x})", mean="avg({x})"
    )
    return means.select(series_name(columns).alias("measure"), "*").drop(SERIES)


def entity_period_ranges(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    """Compute ``n_periods``, ``first_period`` and ``last_period`` per entity."""
    return panel.groupBy(spec.entity).agg(
        count("*").alias("n_periods"),
        F.min(spec.time).alias("first_period"),
        F.max(spec.time).alias("last_period"),
    )


def row_count_subquery(df: DataFrame) -> Column:
    """Return the row count of ``df`` as a scalar subquery."""
    return df.agg(count("*")).scalar()


def zscore_outliers(df: DataFrame, column: str, threshold: float = 3.0) -> DataFrame:
    """Return rows over ``threshold`` population standard deviations above the mean, with ``z``."""
    value = col(column)
    mean, stddev = df.agg(
        avg(value), when(F.min(value) < F.max(value), stddev_pop(value))
    ).first()
    z = (value - lit(mean).cast("double")) / lit(stddev).cast("double")
    return df.withColumn("z", z).filter(col("z") > threshold)
