"""Schema, row-level and key validation."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from panelspark.functions.columns import quoted
from panelspark.functions.periods import is_valid_period
from panelspark.spec import PanelSpec

# Maps each rejection reason to the condition that a valid row must satisfy.
Rules = Mapping[str, Column]


class SchemaMismatch(ValueError):
    """Raised when declared columns are missing or have the wrong type."""


class Cast(NamedTuple):
    """SQL expressions that cast a column to its declared type and check the cast is lossless."""

    typed: str
    fits: str


def _normalize_missing_sql(field: StructField) -> str:
    """Return SQL that converts NaN values, blank strings and the string "NaN" to null."""
    column = quoted(field.name)
    type_name = field.dataType.simpleString()
    if type_name == "string":
        return f"if(trim({column}) IN ('', 'NaN'), NULL, {column})"
    return f"nanvl({column}, NULL)" if type_name in ("float", "double") else column


def _build_cast(source: StructField, target: StructField) -> Cast:
    target_type = target.dataType
    value_sql = (
        quoted(source.name)
        if isinstance(target_type, StringType)
        else _normalize_missing_sql(source)
    )
    exact_sql = value_sql
    if isinstance(target_type, IntegralType) and not isinstance(
        source.dataType, IntegralType
    ):
        # A direct cast would reject the string "12.0" and truncate the number 12.5.
        decimal_sql = f"try_cast({value_sql} AS decimal(38, 18))"
        exact_sql = f"if({decimal_sql} % 1 = 0, {decimal_sql}, NULL)"
    cast_sql = f"try_cast({exact_sql} AS {target_type.simpleString()})"
    return Cast(cast_sql, f"{value_sql} IS NULL OR {cast_sql} IS NOT NULL")


def get_required_casts(df: DataFrame, schema: StructType) -> dict[str, Cast]:
    """Return a cast for each column of ``df`` whose type differs from its declared type."""
    return {
        field.name: _build_cast(field, schema[field.name])
        for field in df.schema
        if field.name in schema.names and field.dataType != schema[field.name].dataType
    }


def type_rules(df: DataFrame, schema: StructType) -> Rules:
    """Return ``bad_<column>`` rules that check values can be cast to their declared types."""
    return {
        f"bad_{name}": expr(cast.fits)
        for name, cast in get_required_casts(df, schema).items()
    }


def require_schema(df: DataFrame, schema: StructType) -> None:
    """Raise :class:`SchemaMismatch` listing any declared columns that are missing or mistyped."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} (declared {field.dataType.simpleString()}, "
        f"found {actual_types.get(field.name, 'nothing')})"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(
            f"columns differ from the declared schema: {', '.join(mismatches)}"
        )


def schema_report(df: DataFrame, schema: StructType) -> DataFrame:
    """Compare ``df`` with ``schema`` in one scan, returning one row per column in either.

    ``status`` is ``ok``, ``other_type``, ``absent`` or ``extra``. For declared columns that exist,
    ``n_missing`` counts nulls and ``n_uncastable`` counts values the declared type cannot hold.
    """
    declared_types = {field.name: field.dataType.simpleString() for field in schema}
    actual_types = dict(df.dtypes)
    casts = get_required_casts(df, schema)

    def describe_column(name: str) -> Column:
        missing_sql = uncastable_sql = "bigint(NULL)"
        if name not in actual_types:
            status = "absent"
        elif name not in declared_types:
            status = "extra"
        else:
            status = (
                "ok" if actual_types[name] == declared_types[name] else "other_type"
            )
            cast_sql, castable_sql = casts.get(name, Cast(quoted(name), "true"))
            missing_sql = f"count_if(({castable_sql}) AND {cast_sql} IS NULL)"
            uncastable_sql = f"count_if(NOT ({castable_sql}))"
        return struct(
            lit(name).alias("column_name"),
            lit(status).alias("status"),
            lit(declared_types.get(name)).cast("string").alias("declared_type"),
            lit(actual_types.get(name)).cast("string").alias("found_type"),
            expr(missing_sql).alias("n_missing"),
            expr(uncastable_sql).alias("n_uncastable"),
        )

    report = array(*map(describe_column, {**declared_types, **actual_types}))
    return df.agg(report.alias("report")).select(inline("report"))


def quarantine(df: DataFrame, rules: Rules) -> tuple[DataFrame, DataFrame]:
    """Return valid and rejected rows. Rejected rows get their first failed rule as ``reason``."""
    failure_reasons = [
        when(~rule.eqNullSafe(True), name) for name, rule in rules.items()
    ]
    valid_df = df
    for rule in rules.values():
        valid_df = valid_df.filter(rule)
    return valid_df, df.withColumn("reason", coalesce(*failure_reasons)).filter(
        "reason IS NOT NULL"
    )


def find_key_violations(
    df: DataFrame, spec: PanelSpec, columns: Sequence[str]
) -> DataFrame:
    """Return invalid or duplicate panel keys with their row and distinct version counts.

    ``problem`` is the first that applies: ``null_key``, ``bad_month``, ``conflict`` if the key's
    rows differ in ``columns``, and ``repeat`` if they are duplicates.
    """
    value_columns = [name for name in columns if name not in spec.keys]
    key_counts = (
        df.groupBy(*spec.keys, *value_columns)
        .agg(count("*").alias("_copies"))
        .groupBy(*spec.keys)
        .agg(F.sum("_copies").alias("n_rows"), count("*").alias("n_versions"))
    )
    violation = (
        when(isnull(spec.entity) | isnull(spec.time), "null_key")
        .when(~is_valid_period(spec.time), "bad_month")
        .when(col("n_versions") > 1, "conflict")
        .when(col("n_rows") > 1, "repeat")
    )
    report = key_counts.select(
        *spec.keys, violation.alias("problem"), "n_rows", "n_versions"
    )
    return report.filter("problem IS NOT NULL")


def missing_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls per column, plus a total across ``columns`` in a row named ``all``."""
    null_counts_sql = ", ".join(f"count_if({quoted(name)} IS NULL)" for name in columns)
    counts_df = df.agg(
        count("*").alias("n_rows"), expr(f"array({null_counts_sql}) AS nulls")
    )
    exploded_df = counts_df.selectExpr(
        "n_rows",
        "posexplode(array_append(nulls, aggregate(nulls, 0L, (total, n) -> total + n)))"
        " AS (slot, n_missing)",
    )
    n_cells = col("n_rows") * when(col("slot") == len(columns), len(columns)).otherwise(
        1
    )
    return exploded_df.select(
        lit([*columns, "all"])[col("slot")].alias("column_name"),
        n_cells.alias("n_cells"),
        "n_missing",
        try_divide("n_missing", n_cells).alias("missing_share"),
    )
