"""Client profiles, history lengths, cohorts and application rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, isnotnull, isnull, when

from panelspark.credit import (
    APPLIED,
    CLIENT,
    CREDIT_SPEC,
    DECLARED_COLUMNS,
    FULL_HISTORY_MONTHS,
    GRADE,
    MEASURE_COLUMNS,
    MONTH,
    TOTAL_COUNT,
)
from panelspark.functions.numeric import is_positive
from panelspark.functions.periods import period_to_date
from panelspark.operators.correlation import pearson
from panelspark.operators.history import add_history_length, add_recent_count
from panelspark.operators.joins import attach, cohort
from panelspark.operators.panel import filter_labelled
from panelspark.operators.profiling import (
    entity_profile,
    entity_period_ranges,
    label_counts,
    positive_rate_by_period,
    row_count_subquery,
    value_counts,
)
from panelspark.operators.reshape import trajectories
from panelspark.plans.inputs import load, load_panel
from panelspark.runtime import checkpoint
from panelspark.sources.artifacts import open_run

TRACKED_COUNTS = [TOTAL_COUNT, "nr_debit_trx"]


def monthly_application_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of labelled clients that applied for credit in each month."""
    return positive_rate_by_period(load_panel(spark, data_dir), CREDIT_SPEC).select(
        period_to_date(MONTH).alias("month_start"),
        col("n_rows").alias("n_clients"),
        "n_labelled",
        col("n_positive").alias("n_applied"),
        "rate",
    )


def repeat_application_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly application rates for clients with and without a recent application.

    Recent means within the client's six preceding observed months.
    """
    panel = load_panel(spark, data_dir).withColumn(
        "applied", is_positive(APPLIED).cast("int")
    )
    return (
        filter_labelled(
            add_recent_count(panel, CREDIT_SPEC, "applied", "recent"), CREDIT_SPEC
        )
        .groupBy(
            MONTH, when(col("recent") > 0, 1).otherwise(0).alias("applied_recently")
        )
        .agg(count("*").alias("n_rows"), F.sum("applied").alias("n_applied"))
        .withColumn("rate", col("n_applied") / col("n_rows"))
    )


def client_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all stored rows of each client into the mean, median and max of each measure."""
    return entity_profile(
        load(spark, data_dir, "client_months"), CREDIT_SPEC, MEASURE_COLUMNS
    ).select(
        CLIENT,
        "n_rows",
        col("ever_positive").alias("ever_applied"),
        isnull(f"{GRADE}_max").alias(f"{GRADE}_all_missing"),
        *(
            f"{name}_{statistic}"
            for name in MEASURE_COLUMNS
            for statistic in ("mean", "median", "max")
        ),
    )


def grade_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per risk grade and label, and rank the grades by frequency."""
    counts = label_counts(load(spark, data_dir, "client_months"), APPLIED, GRADE)
    return counts.withColumnsRenamed(
        {"category_rows": "grade_rows", "category_rank": "grade_rank"}
    )


def history_length_label_stats(panel: DataFrame) -> DataFrame:
    """Return the count, mean history length and length-label correlation of the labelled rows."""
    return filter_labelled(
        add_history_length(panel, CREDIT_SPEC, "length"), CREDIT_SPEC
    ).agg(
        count("*").alias("n_rows"),
        avg("length").alias("mean_length"),
        pearson("length", APPLIED).alias("pearson_r"),
    )


def history_length_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between client history length and the application label."""
    return history_length_label_stats(load_panel(spark, data_dir))


def history_length_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clients by number of observed months."""
    counts = value_counts(
        entity_period_ranges(load_panel(spark, data_dir), CREDIT_SPEC), "n_periods"
    )
    return counts.toDF("n_months", "n_clients")


def short_histories(
    spark: SparkSession, data_dir: str, full: int = FULL_HISTORY_MONTHS
) -> DataFrame:
    """Return the clients observed for fewer than ``full`` months, with their total count."""
    short_history_df = (
        entity_period_ranges(load_panel(spark, data_dir), CREDIT_SPEC)
        .toDF(CLIENT, "n_months", "first_month", "last_month")
        .filter(col("n_months") < full)
    )
    return short_history_df.withColumn(
        "n_short_clients", row_count_subquery(short_history_df)
    )


def client_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's transaction counts as time series."""
    series = trajectories(load_panel(spark, data_dir), CREDIT_SPEC, TRACKED_COUNTS)
    return series.withColumnRenamed(MONTH, "yearmonths")


def applicant_histories(
    spark: SparkSession, data_dir: str, applied: bool = True
) -> DataFrame:
    """Return current rows for clients that ever applied, or never did if ``applied`` is false."""
    panel = checkpoint(load_panel(spark, data_dir))
    return cohort(
        panel, CREDIT_SPEC, is_positive(APPLIED), "any" if applied else "none"
    )


def applicant_cohorts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Tag each row with its client's cohort: ``applicant`` if they ever applied, else ``never``.

    Also writes the list of clients in each cohort.
    """
    df = (
        load(spark, data_dir, "client_months")
        .filter(isnotnull(CLIENT))
        .select(DECLARED_COLUMNS)
    )
    cohort_name = when(bool_or(is_positive(APPLIED)), "applicant").otherwise("never")
    clients = checkpoint(df.groupBy(CLIENT).agg(cohort_name.alias("cohort")))
    open_run(spark, "applicant_cohorts", output_dir, run_id).write_all(
        "cohorts",
        {
            name: clients.filter(col("cohort") == name).select(CLIENT)
            for name in ("applicant", "never")
        },
    )
    return attach(df, clients, [CLIENT])
