"""Detect data drift between a model's training data and the data it scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from panelspark.credit import MEASURE_COLUMNS, MONTH
from panelspark.operators.drift import SAMPLE, approximate_drift, drift_by_sample
from panelspark.plans.inputs import UPLOAD_FORMAT, load, load_panel
from panelspark.runtime import checkpoint, ensure_min_partitions
from panelspark.sources.uploads import upload_chunks


def monthly_drift(
    spark: SparkSession, data_dir: str, first_month: int = 201501
) -> DataFrame:
    """Test each measure for drift in every month from ``first_month`` on.

    The reference sample is all months before ``first_month``.
    """
    panel = checkpoint(load_panel(spark, data_dir).select(MONTH, *MEASURE_COLUMNS))
    report = drift_by_sample(
        panel, when(col(MONTH) >= first_month, col(MONTH)), MEASURE_COLUMNS
    )
    column_mapping = {SAMPLE: MONTH, "column_name": "measure", "n_current": "n_month"}
    return report.withColumnsRenamed(column_mapping)


def upload_drift_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate drift between the uploaded measures and the warehouse table using sketches."""
    lines = UPLOAD_FORMAT.read_lines(
        upload_chunks(load(spark, data_dir, "upload_files"))
    )
    reference_df = ensure_min_partitions(
        load(spark, data_dir, "client_months").select(MEASURE_COLUMNS)
    )
    report = approximate_drift(
        reference_df, UPLOAD_FORMAT.sound_lines(lines), MEASURE_COLUMNS
    )
    return report.withColumnsRenamed(
        {"column_name": "measure", "n_current": "n_upload"}
    )
