"""Loaders for the input tables of the credit jobs.

A job's ``data_dir`` is one of: a directory containing ``<table>.parquet`` or ``<table>.csv`` for
each table (a single file or a directory of files), ``catalog:<database>`` for a database in the
Spark catalog, or a JDBC URL for an external database.
"""

from pyspark.sql import DataFrame, SparkSession

from panelspark.credit import (
    CLIENT,
    CREDIT_SPEC,
    DECLARED_COLUMNS,
    DECLARED_SCHEMA,
    KEYS,
    MEASURE_COLUMNS,
    SCAN_COLUMNS,
    TABLE_SCHEMAS,
    has_valid_key,
)
from panelspark.operators.panel import filter_labelled, get_latest_rows
from panelspark.runtime import broadcast_if_small
from panelspark.sources import files
from panelspark.sources.tables import (
    conform_to_schema,
    infer_types,
    fetch_key_range,
    read_csv,
    read_table,
)
from panelspark.sources.uploads import UploadFormat
from panelspark.streaming.runner import read_parquet_stream, stream_reader

CATALOG_PREFIX = "catalog:"
JDBC_PREFIX = "jdbc:"
UPLOAD_FORMAT = UploadFormat(
    DECLARED_SCHEMA, required=[*KEYS, *MEASURE_COLUMNS], spec=CREDIT_SPEC
)


def _catalog_table_name(data_dir: str, table: str) -> str | None:
    return (
        f"{data_dir.removeprefix(CATALOG_PREFIX)}.{table}"
        if data_dir.startswith(CATALOG_PREFIX)
        else None
    )


def _csv_path(spark: SparkSession, data_dir: str, table: str) -> str | None:
    """Return the table's CSV path, or None if there is none or the table also exists as Parquet."""
    if data_dir.startswith((CATALOG_PREFIX, JDBC_PREFIX)):
        return None
    path = f"{data_dir}/{table}"
    is_csv_only = not files.exists(spark, f"{path}.parquet") and files.exists(
        spark, f"{path}.csv"
    )
    return f"{path}.csv" if is_csv_only else None


def _scan_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its source schema. CSV columns are read as strings."""
    if name := _catalog_table_name(data_dir, table):
        return read_table(spark, name)
    if data_dir.startswith(JDBC_PREFIX):
        partition_col = SCAN_COLUMNS.get(table, CLIENT)
        key_range = fetch_key_range(
            spark, data_dir, table, partition_col, spark.sparkContext.defaultParallelism
        )
        return read_table(spark, table, data_dir, key_range)
    if path := _csv_path(spark, data_dir, table):
        return read_csv(spark, path)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a table with its declared schema, replacing NaN with null.

    Columns are resolved by name. A missing column or a value of the wrong type fails the job.
    """
    schema = TABLE_SCHEMAS[table]
    return conform_to_schema(
        _scan_table(spark, data_dir, table), schema, by="name"
    ).selectExpr(schema.names)


def load_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a table without schema enforcement, for jobs that bind or validate its schema.

    Column names are lowercased. A CSV column gets its declared type if all its values match it.
    """
    raw_df = _scan_table(spark, data_dir, table)
    lowercased_df = raw_df.toDF(*map(str.lower, raw_df.columns))
    if _csv_path(spark, data_dir, table):
        return infer_types(lowercased_df, TABLE_SCHEMAS.get(table, DECLARED_SCHEMA))
    return lowercased_df


def can_stream(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether the table can be read with :func:`load_stream`."""
    return not (data_dir.startswith(JDBC_PREFIX) or _csv_path(spark, data_dir, table))


def load_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a catalog or Parquet table as a stream of appended rows."""
    schema = TABLE_SCHEMAS[table]
    if name := _catalog_table_name(data_dir, table):
        return conform_to_schema(
            stream_reader(spark).table(name), schema, by="name"
        ).select(schema.names)
    return read_parquet_stream(spark, f"{data_dir}/{table}.parquet", schema)


def get_current_rows(rows: DataFrame, version_col: str = "load_seq") -> DataFrame:
    """Return the latest version of each client-month that has a valid key."""
    return get_latest_rows(rows.filter(has_valid_key()), KEYS, version_col)


def get_current_rows_for_clients(rows: DataFrame, clients: DataFrame) -> DataFrame:
    """Return :func:`get_current_rows` inner-joined to ``clients``, which has one row per client.

    A small ``clients`` is broadcast to filter rows before the shuffle. A large one is joined after
    deduplication, once the many versions under hot client keys have been removed.
    """
    broadcast_clients = broadcast_if_small(clients)
    if broadcast_clients is None:
        return get_current_rows(rows).join(clients, CLIENT)
    return get_current_rows(rows.join(broadcast_clients, CLIENT))


def load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse table's declared columns, keeping the latest row per client-month."""
    return get_current_rows(load(spark, data_dir, "client_months")).select(
        DECLARED_COLUMNS
    )


def load_labelled_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_labelled(load_panel(spark, data_dir), CREDIT_SPEC)
