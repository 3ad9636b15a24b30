"""Stateless feature transforms that require no fitting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from panelspark.functions.columns import double_literal, quoted, with_expressions


def cast_to_double(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return with_expressions(df, {name: f"double({quoted(name)})" for name in columns})


def log_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``x`` with ``ln(1 + x)``, which is null for ``x <= -1``."""
    return with_expressions(df, {name: f"log1p({quoted(name)})" for name in columns})


def signed_log_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``x`` with ``sign(x) * ln(1 + |x|)``, for amounts that can be negative."""
    return with_expressions(
        df,
        {
            name: f"signum({quoted(name)}) * log1p(abs(double({quoted(name)})))"
            for name in columns
        },
    )


def add_ratios(df: DataFrame, ratios: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add a ratio column per ``name: (numerator, denominator)`` entry; null on division by zero."""
    return with_expressions(
        df,
        {
            name: f"try_divide({quoted(numerator)}, {quoted(denominator)})"
            for name, (numerator, denominator) in ratios.items()
        },
    )


def add_sign_magnitude(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_negative_flag`` (0 for null) and ``<column>_abs`` (``ln(1 + |x|)``)."""
    expressions = {}
    for name in columns:
        expressions[f"{name}_negative_flag"] = f"if({quoted(name)} < 0, 1, 0)"
        expressions[f"{name}_abs"] = f"log1p(abs(double({quoted(name)})))"
    return with_expressions(df, expressions)


def add_interactions(df: DataFrame, factor: str, columns: Sequence[str]) -> DataFrame:
    """Add the product of ``factor`` and each column as ``<factor>_<column>``."""
    return with_expressions(
        df,
        {
            f"{factor}_{name}": f"double({quoted(factor)}) * {quoted(name)}"
            for name in columns
        },
    )


def one_hot(
    df: DataFrame, column: str, categories: Mapping[str, Sequence]
) -> DataFrame:
    """Add a 0/1 indicator per category, set if ``column`` is in its values; null gives zeros."""
    return df.withColumns(
        {
            name: when(col(column).isin(*values), 1).otherwise(0)
            for name, values in categories.items()
        }
    )


def fill_missing(df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Cast the given columns to double and replace null and NaN with each column's fill value."""
    literals = {name: double_literal(value) for name, value in fill_values.items()}
    return with_expressions(
        df,
        {
            name: f"nanvl(coalesce({quoted(name)}, {fill}), {fill})"
            for name, fill in literals.items()
        },
    )


def fill_constant(
    df: DataFrame, columns: Sequence[str], value: float = 0.0
) -> DataFrame:
    return fill_missing(df, dict.fromkeys(columns, value))
