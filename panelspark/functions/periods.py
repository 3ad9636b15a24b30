"""Helpers for monthly periods encoded as ``yyyyMM`` integers."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, make_date, when

from panelspark.functions.columns import ColumnOrName, as_column


def year_of(period: ColumnOrName) -> Column:
    return floor(as_column(period) / 100).cast("int")


def month_of(period: ColumnOrName) -> Column:
    return (as_column(period) % 100).cast("int")


def is_valid_period(period: ColumnOrName) -> Column:
    """Return true for six digits ending in 01 to 12 and false for anything else, including null."""
    value = as_column(period)
    return (
        value.isNotNull()
        & value.between(100001, 999912)
        & month_of(value).between(1, 12)
    )


def period_to_date(period: ColumnOrName) -> Column:
    """Return the first day of the month, or null for an invalid period."""
    return when(
        is_valid_period(period), make_date(year_of(period), month_of(period), lit(1))
    )


def month_range(start: int, stop: int) -> list[int]:
    """Return the calendar months from ``start`` (inclusive) to ``stop`` (exclusive)."""
    return [period for period in range(start, stop) if 1 <= period % 100 <= 12]
