"""Snapshot, export and streaming upsert jobs for the client panel."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from panelspark.credit import DECLARED_COLUMNS, KEYS, MONTH, key_rules
from panelspark.operators.ordering import sort_with_index
from panelspark.operators.panel import add_calendar_columns
from panelspark.plans.inputs import get_current_rows, load, load_panel, load_stream
from panelspark.sources.artifacts import Run, open_run, resolve_output_dir
from panelspark.sources.tables import write_csv
from panelspark.sources.versions import KeyedTable
from panelspark.streaming.upsert import upsert_stream

SNAPSHOT_TABLE = "ingestion/panel"


def write_snapshot(run: Run, df: DataFrame, as_of_date: str) -> None:
    """Write a point-in-time snapshot of the panel as of the start of ``as_of_date``."""
    as_of_df = df.filter(col("loaded_at") < lit(as_of_date).cast("timestamp_ntz"))
    run.write(SNAPSHOT_TABLE, get_current_rows(as_of_df).select(DECLARED_COLUMNS))


def run_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Sequence[str] = ("2016-01-01", "2016-11-01", "2016-01-01"),
) -> DataFrame:
    """Snapshot the training input for each date in ``days``, using the date as the run ID.

    A repeated date is written again and overwrites only its own snapshot.
    """
    root = resolve_output_dir(spark, "run_snapshots", output_dir)
    client_months = load(spark, data_dir, "client_months")
    runs = {day: Run(spark, root, day) for day in days}
    for day in days:
        write_snapshot(runs[day], client_months, day)
    return reduce(DataFrame.union, [run.read(SNAPSHOT_TABLE) for run in runs.values()])


def sorted_panel_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Export the panel as CSV files sorted by client and month, with calendar columns added.

    Spark uses five-digit part numbers, so file names sort correctly for up to 100,000 files.
    """
    run = open_run(spark, "sorted_panel_export", output_dir, run_id)
    indexed_df = sort_with_index(load_panel(spark, data_dir), KEYS, "row_index")
    return write_csv(add_calendar_columns(indexed_df, MONTH), run.path("exports/panel"))


def panel_upsert_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally upsert the records loaded since the last call into the stored panel."""
    base_dir = resolve_output_dir(spark, "panel_upsert_stream", output_dir)
    stream = load_stream(spark, data_dir, "client_months")
    schema = stream.drop("loaded_at").schema
    table = KeyedTable(spark, f"{base_dir}/panel", schema, KEYS, col(MONTH), "load_seq")
    upsert_stream(stream, key_rules(), table, base_dir, interval).awaitTermination()
    return table.read()
