"""Helpers for building expressions and wide projections.

Every ``Column`` method call is a round trip to the JVM, which adds up to seconds for a table with
several hundred features. Wide projections are therefore built as SQL strings and sent in one call.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float | None) -> str:
    """Format a double as a SQL literal without loss of precision."""
    if value is None:
        return "double(NULL)"
    return (
        f"({float(value)!r}D)" if math.isfinite(value) else f"double('{float(value)}')"
    )


def doubles_literal(values: Sequence[float]) -> str:
    """Return SQL for a constant double array, encoded as one string to keep query planning fast."""
    return f"CAST(split('{' '.join(map(str, values))}', ' ') AS array<double>)"


def to_double_array(columns: Sequence[str]) -> Column:
    """Pack the given columns into one array of doubles."""
    return expr(f"array({', '.join(f'double({quoted(name)})' for name in columns)})")


def to_select_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Convert a name-to-SQL mapping to aliased expressions for ``selectExpr``."""
    return [f"{sql} AS {quoted(name)}" for name, sql in expressions.items()]


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Like ``withColumns`` for SQL strings: replace existing columns in place, append new ones."""
    if expressions.keys().isdisjoint(df.columns):
        return df.selectExpr("*", *to_select_exprs(expressions))
    projection = {name: quoted(name) for name in df.columns}
    projection.update(zip(expressions, to_select_exprs(expressions), strict=True))
    return df.selectExpr(*projection.values())
