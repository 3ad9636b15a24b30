"""Parquet, CSV, catalog and JDBC table I/O with schema enforcement."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, lit, raise_error, when
from pyspark.sql.types import StructType

from panelspark.functions.columns import quoted, with_expressions
from panelspark.operators.validation import SchemaMismatch, get_required_casts
from panelspark.runtime import recommended_settings

# Spark's default format would truncate timestamps to milliseconds.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}
# Fits 2,048 doubles. Parquet falls back to plain encoding for columns with more distinct values.
_DICTIONARY_BYTES = 16 * 2**10
# Larger pages and a higher zstd level let the compressor find more repeated values.
_HIGH_COMPRESSION_OPTIONS = {
    "parquet.page.row.count.limit": 2**17,
    "parquet.compression.codec.zstd.level": 9,
}


@dataclass(frozen=True)
class KeyRange:
    """Partitioning of a JDBC read into ``partitions`` ranges of a numeric column.

    The bounds only determine the partition stride; rows outside them are still read.
    """

    column: str
    lower: int
    upper: int
    partitions: int


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all float and double columns."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return with_expressions(
        df,
        {
            name: f"if(isnan({quoted(name)}), NULL, {quoted(name)})"
            for name in float_columns
        },
    )


def align_column_names(
    df: DataFrame, schema: StructType, by: str = "position"
) -> DataFrame:
    """Rename columns to match ``schema``, by ``position`` or by case-insensitive ``name``.

    Extra columns keep their names and follow the schema's columns. Values are unchanged.
    """
    if by == "position":
        if len(df.columns) < len(schema):
            raise SchemaMismatch(
                f"expected at least {len(schema)} columns, not {len(df.columns)}"
            )
        return df.toDF(*schema.names, *df.columns[len(schema) :])
    if by != "name":
        raise ValueError(f"columns are matched by 'position' or 'name', not {by!r}")
    canonical_names = {name.lower(): name for name in schema.names}
    renamed_df = df.toDF(
        *(canonical_names.get(name.lower(), name) for name in df.columns)
    )
    if missing := [name for name in schema.names if name not in renamed_df.columns]:
        raise SchemaMismatch(f"declared columns are absent: {', '.join(missing)}")
    return renamed_df.selectExpr(
        *map(quoted, dict.fromkeys([*schema.names, *renamed_df.columns]))
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, by: str = "position"
) -> DataFrame:
    """Apply :func:`align_column_names`, cast to the schema's types and replace NaN with null.

    A value that does not fit its type raises an error at execution time that names the column. To
    quarantine such rows instead, apply :func:`~panelspark.operators.validation.type_rules` first.
    """
    aligned_df = align_column_names(df, schema, by)
    checked_casts = {
        name: when(expr(cast.fits), expr(cast.typed)).otherwise(
            raise_error(concat(lit(f"column {name} cannot hold "), quoted(name)))
        )
        for name, cast in get_required_casts(aligned_df, schema).items()
    }
    return nan_to_null(
        aligned_df.withColumns(checked_casts) if checked_casts else aligned_df
    )


def infer_types(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast each string column to its declared type if all values fit; otherwise leave it as is."""
    casts = get_required_casts(df, schema)
    invalid_count_exprs = [f"count_if(NOT ({cast.fits}))" for cast in casts.values()]
    invalid_counts = df.selectExpr(*invalid_count_exprs).first() if casts else ()
    castable_columns = (
        name for name, count in zip(casts, invalid_counts, strict=True) if not count
    )
    return with_expressions(df, {name: casts[name].typed for name in castable_columns})


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, overwriting existing output, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_features(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), tight: bool = False
) -> DataFrame:
    """Like :func:`write_parquet`, but tuned for computed double columns.

    Dictionary encoding only helps such columns at low cardinality, and Zstandard output is about
    25% smaller than Snappy. Setting ``tight`` losslessly saves about another 5% at the cost of a
    slower write.
    """
    writer = df.write.mode("overwrite").option(
        "parquet.dictionary.page.size", _DICTIONARY_BYTES
    )
    if tight:
        writer = writer.options(**_HIGH_COMPRESSION_OPTIONS)
    with recommended_settings(df.sparkSession):
        writer.partitionBy(*partition_by).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files with a common header, using ``schema`` if given and strings otherwise.

    The scan fails on a mismatched header, a wrong field count or a value of the wrong type.
    """
    reader = spark.read.options(**_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST")
    return nan_to_null(reader.csv(path, schema=schema))


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV files with headers, overwriting existing output, and read it back."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    return read_csv(df.sparkSession, path, df.schema)


def jdbc_options(url: str, table: str, split: KeyRange) -> dict[str, str]:
    """Build the reader options for a partitioned JDBC read."""
    return {
        "url": url,
        "dbtable": table,
        "partitionColumn": split.column,
        "lowerBound": str(split.lower),
        "upperBound": str(split.upper),
        "numPartitions": str(split.partitions),
        "fetchsize": "10000",
    }


def _read_jdbc(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    return spark.read.format("jdbc").options(**options).load()


def fetch_key_range(
    spark: SparkSession, url: str, table: str, column: str, partitions: int
) -> KeyRange:
    """Query the database for the lower and upper bounds of a numeric partition column."""
    query = f"SELECT min({column}) AS lowest, max({column}) AS highest FROM {table}"
    lower_bound, upper_bound = _read_jdbc(spark, {"url": url, "query": query}).first()
    return KeyRange(column, int(lower_bound or 0), int(upper_bound or 0), partitions)


def read_table(
    spark: SparkSession,
    table: str,
    url: str | None = None,
    split: KeyRange | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a catalog table, or a database table if a JDBC ``url`` is given.

    JDBC reads require ``split`` to avoid pulling the whole table through a single connection.
    """
    if url is None:
        return spark.read.options(**(options or {})).table(table)
    if split is None:
        raise ValueError("a database scan needs a key range to divide it")
    return _read_jdbc(spark, {**(options or {}), **jdbc_options(url, table, split)})


def save_table(
    df: DataFrame, name: str, schema: StructType, path: str | None = None
) -> DataFrame:
    """Create or replace a catalog table with exactly the columns in ``schema`` and return it."""
    writer = (
        conform_to_schema(df, schema, by="name")
        .select(schema.names)
        .write.format("parquet")
    )
    if path is not None:
        writer = writer.option("path", path)
    writer.mode("overwrite").saveAsTable(name)
    return read_table(df.sparkSession, name)
