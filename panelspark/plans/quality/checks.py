"""Data quality reports on schemas, keys, missing values and malformed lines."""

from pyspark.sql import DataFrame, SparkSession

from panelspark.credit import CREDIT_SPEC, DECLARED_COLUMNS, DECLARED_SCHEMA
from panelspark.operators.validation import (
    find_key_violations,
    missing_cells,
    schema_report,
)
from panelspark.plans.inputs import UPLOAD_FORMAT, load, load_raw
from panelspark.runtime import checkpoint
from panelspark.sources.artifacts import open_run
from panelspark.sources.tables import nan_to_null
from panelspark.sources.uploads import LINE_KEYS, upload_chunks


def warehouse_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the warehouse table with the declared schema, column by column."""
    warehouse_df = nan_to_null(load_raw(spark, data_dir, "client_months"))
    return schema_report(warehouse_df, DECLARED_SCHEMA)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in the warehouse table, per declared column and in total."""
    return missing_cells(load(spark, data_dir, "client_months"), DECLARED_COLUMNS)


def panel_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys that violate the constraint of one row per client and month."""
    return find_key_violations(
        load(spark, data_dir, "client_months"), CREDIT_SPEC, DECLARED_COLUMNS
    )


def upload_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Validate uploaded lines and return the status of each.

    Valid lines are written as typed rows. Invalid lines are quarantined with the rejection reason.
    """
    lines = checkpoint(
        UPLOAD_FORMAT.read_lines(upload_chunks(load(spark, data_dir, "upload_files")))
    )
    open_run(spark, "upload_quarantine", output_dir, run_id).write_all(
        "uploads",
        {
            "valid": UPLOAD_FORMAT.sound_lines(lines),
            "invalid": UPLOAD_FORMAT.unsound_lines(lines),
        },
    )
    return lines.select(*LINE_KEYS, "line", "status")


def upload_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing columns, extra columns and invalid value counts for each uploaded file."""
    return UPLOAD_FORMAT.schema_report(
        upload_chunks(load(spark, data_dir, "upload_files"))
    )
