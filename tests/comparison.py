"""Helpers for comparing results regardless of row order, with a floating-point tolerance."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from panelspark.credit import TABLE_SCHEMAS
from panelspark.plans.statements import render_statement


def run_statement(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table)
        return connection.sql(render_statement(name)).to_arrow_table()


def _nulls_first_key(value):
    if isinstance(value, list):
        return (1, [_nulls_first_key(item) for item in value])
    return (0, 0) if value is None else (1, value)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return the rows sorted by non-double columns first, so rounding errors cannot reorder them."""
    is_double = ["double" in str(field.type) for field in table.schema]
    sort_columns = sorted(range(table.num_columns), key=is_double.__getitem__)
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows, key=lambda row: [_nulls_first_key(row[index]) for index in sort_columns]
    )


def _close(actual, expected) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(map(_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    left, right = (
        df.toArrow() if isinstance(df, DataFrame) else df for df in (actual, expected)
    )
    assert left.column_names == right.column_names
    assert left.num_rows == right.num_rows
    for row, expected_row in zip(_sorted_rows(left), _sorted_rows(right), strict=True):
        assert row == expected_row or _close(
            row, expected_row
        ), f"{row} != {expected_row}"
