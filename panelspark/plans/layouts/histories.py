"""Reshape each client's history into a wide row, a calendar-aligned series or a padded sequence."""

from pyspark.sql import DataFrame, SparkSession

from panelspark.credit import (
    ACTIVITY_COLUMNS,
    APPLIED,
    CREDIT_SPEC,
    FIRST_MONTH,
    FULL_HISTORY_MONTHS,
    MEASURE_COLUMNS,
    TARGET_MONTH,
    has_valid_key,
)
from panelspark.functions.arrays import znormalize
from panelspark.functions.numeric import is_positive
from panelspark.functions.periods import month_range
from panelspark.operators.reshape import (
    distinct_periods,
    flatten_sequences,
    pad_sequences,
    series_matrix,
    snapshot_lists,
    unpack_snapshot,
)
from panelspark.plans.inputs import (
    get_current_rows,
    load,
    load_labelled_panel,
    load_panel,
)
from panelspark.sources.artifacts import open_run

SNAPSHOT_COLUMNS = [*ACTIVITY_COLUMNS, APPLIED]


def wide_snapshot(
    spark: SparkSession,
    data_dir: str,
    first_month: int = FIRST_MONTH,
    target_month: int = TARGET_MONTH,
    packed: bool = True,
) -> DataFrame:
    """Pivot to one row per client: monthly values before ``target_month`` and that month's label.

    Returns one array column per measure, or one column per measure and month if ``packed=False``.
    """
    months = month_range(first_month, target_month)
    panel = load_panel(spark, data_dir)
    snapshot = snapshot_lists(
        panel, CREDIT_SPEC, SNAPSHOT_COLUMNS, months, target_month
    )
    if not packed:
        return unpack_snapshot(snapshot, CREDIT_SPEC, SNAPSHOT_COLUMNS, months)
    return snapshot.withColumnsRenamed(
        {name: f"{name}_by_month" for name in SNAPSHOT_COLUMNS}
    )


def application_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a calendar-aligned binary application series per client, both raw and z-normalized."""
    rows = load(spark, data_dir, "client_months").filter(has_valid_key())
    panel = get_current_rows(rows).withColumn(
        "series", is_positive(APPLIED).cast("double")
    )
    matrix = series_matrix(
        panel, CREDIT_SPEC, ["series"], distinct_periods(rows, CREDIT_SPEC)
    )
    return matrix.withColumn("scaled", znormalize("series"))


def padded_sequences(
    spark: SparkSession, data_dir: str, length: int = FULL_HISTORY_MONTHS
) -> DataFrame:
    """Build padded feature, label and mask sequences from each client's latest labelled months."""
    panel = load_labelled_panel(spark, data_dir)
    return pad_sequences(panel, CREDIT_SPEC, MEASURE_COLUMNS, length).drop("periods")


def sequence_steps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    length: int = FULL_HISTORY_MONTHS,
) -> DataFrame:
    """Write the padded sequences, then flatten them to one row per time step, excluding padding."""
    sequences = pad_sequences(
        load_labelled_panel(spark, data_dir), CREDIT_SPEC, MEASURE_COLUMNS, length
    )
    run = open_run(spark, "sequence_steps", output_dir, run_id)
    return flatten_sequences(
        run.write("sequences/padded", sequences), CREDIT_SPEC, MEASURE_COLUMNS
    )
