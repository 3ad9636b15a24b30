"""Build a panel from raw rows, and select rows and columns from it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, row_number
from pyspark.sql.types import NumericType, StructType

from panelspark.functions.columns import quoted
from panelspark.functions.numeric import is_binary
from panelspark.functions.periods import month_of, period_to_date, year_of
from panelspark.spec import PanelSpec


def get_latest_rows(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``order_by`` values.

    Rows that tie must be exact duplicates. This uses an aggregation so that the many versions of
    a hot key are combined before the shuffle.
    """
    version = (
        quoted(order_by[0])
        if len(order_by) == 1
        else f"struct({', '.join(map(quoted, order_by))})"
    )
    latest_values = [
        expr(f"max_by({quoted(name)}, {version}) AS {quoted(name)}")
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*latest_values)


def filter_labelled(df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Return the rows whose label is 0 or 1."""
    return df.filter(is_binary(spec.label))


def get_last_n_periods(panel: DataFrame, spec: PanelSpec, n: int) -> DataFrame:
    """Return each entity's latest ``n`` rows, with a ``step`` index that ends at ``n - 1``."""
    latest_first = Window.partitionBy(spec.entity).orderBy(desc(spec.time))
    return panel.withColumn("step", n - row_number().over(latest_first)).filter(
        "step >= 0"
    )


def add_calendar_columns(df: DataFrame, period_col: str) -> DataFrame:
    """Add ``year``, ``month`` and ``month_start`` derived from a ``yyyyMM`` column."""
    return df.withColumns(
        {
            "year": year_of(period_col),
            "month": month_of(period_col),
            "month_start": period_to_date(period_col),
        }
    )


def numeric_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, NumericType)]


def feature_columns(
    schema: StructType, spec: PanelSpec, exclude: Sequence[str] = ()
) -> list[str]:
    """Return the numeric feature columns, omitting the keys, the label and ``exclude``."""
    excluded = {*spec.keys, spec.label, *exclude}
    return [name for name in numeric_columns(schema) if name not in excluded]
