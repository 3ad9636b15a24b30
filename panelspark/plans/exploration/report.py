"""Write all profiling tables for a new pair of exports in a single run."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from panelspark.credit import (
    APPLIED,
    CREDIT_SPEC,
    DECLARED_COLUMNS,
    FULL_HISTORY_MONTHS,
    GRADE,
    MEASURE_COLUMNS,
    TOTAL_COUNT,
)
from panelspark.functions.numeric import is_positive
from panelspark.operators.correlation import correlation_matrix, entity_means
from panelspark.operators.distributions import box_stats, kernel_density
from panelspark.operators.joins import entities
from panelspark.operators.panel import filter_labelled
from panelspark.operators.profiling import (
    class_means,
    entity_period_ranges,
    label_counts,
    positive_rate_by_period,
    zscore_outliers,
)
from panelspark.operators.reshape import trajectories
from panelspark.operators.validation import missing_cells
from panelspark.plans.exploration.clients import (
    TRACKED_COUNTS,
    history_length_label_stats,
)
from panelspark.plans.exploration.measures import (
    CORRELATION_COLUMNS,
    activity_pairs,
    count_transitions,
)
from panelspark.plans.warehouse.exports import (
    load_exports,
    build_merged_panel,
    join_exports,
)
from panelspark.runtime import run_concurrently
from panelspark.sources.artifacts import open_run


def _profile_builders(
    rows: DataFrame, panel: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder function for each profiling table, keyed by table name.

    Distributions use all merged ``rows``. Time-based tables need one row per key, so use ``panel``.
    """
    labelled_df = filter_labelled(rows, CREDIT_SPEC)
    has_short_history = col("n_periods") < FULL_HISTORY_MONTHS
    return {
        "missing_cells": lambda: missing_cells(rows, DECLARED_COLUMNS),
        "grade_label_counts": lambda: label_counts(rows, APPLIED, GRADE),
        "box_stats": lambda: box_stats(labelled_df, MEASURE_COLUMNS, APPLIED),
        "class_means": lambda: class_means(labelled_df, MEASURE_COLUMNS, APPLIED),
        "densities": lambda: kernel_density(labelled_df, MEASURE_COLUMNS, [APPLIED]),
        "activity_pairs": lambda: activity_pairs(rows),
        "row_correlations": lambda: correlation_matrix(rows, CORRELATION_COLUMNS),
        "client_correlations": lambda: correlation_matrix(
            entity_means(rows, CREDIT_SPEC, CORRELATION_COLUMNS), CORRELATION_COLUMNS
        ),
        "transaction_outliers": lambda: zscore_outliers(rows, TOTAL_COUNT),
        "applicants": lambda: entities(rows, CREDIT_SPEC, is_positive(APPLIED)),
        "monthly_rate": lambda: positive_rate_by_period(panel, CREDIT_SPEC),
        "trajectories": lambda: trajectories(panel, CREDIT_SPEC, TRACKED_COUNTS),
        "count_transitions": lambda: count_transitions(panel),
        "history_length_correlation": lambda: history_length_label_stats(panel),
        "short_histories": lambda: entity_period_ranges(panel, CREDIT_SPEC).filter(
            has_short_history
        ),
    }


def exploration_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Merge the two exports and write all tables used by the exploratory charts.

    Returns a manifest with each table's name, columns and row count.
    """
    run = open_run(spark, "exploration_report", output_dir, run_id)
    exports = load_exports(spark, data_dir)
    merged = run.write_all(
        "exports",
        {"rows": join_exports(*exports), "panel": build_merged_panel(*exports)},
    )

    def write_table(name: str, builder: Callable[[], DataFrame]) -> DataFrame:
        written_df = run.write(f"exploration/{name}", builder())
        return written_df.agg(
            lit(name).alias("table_name"),
            lit(", ".join(written_df.columns)).alias("column_names"),
            count("*").alias("n_rows"),
        )

    write_tasks = [
        partial(write_table, name, builder)
        for name, builder in _profile_builders(**merged).items()
    ]
    return reduce(DataFrame.union, run_concurrently(spark, write_tasks))
