"""Column expressions for per-entity time series stored as arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_repeat,
    ceil,
    collect_list,
    concat,
    count,
    floor,
    get,
    lit,
    size,
    sort_array,
    sqrt,
    transform,
    when,
)

from panelspark.functions.columns import ColumnOrName, as_column


def znormalize(series: ColumnOrName) -> Column:
    """Scale a series to mean 0 and population variance 1; a constant series becomes zeros."""
    values = as_column(series)
    length = size(values)

    # Pass each sum to aggregate's finish function so it is computed once, not per element.
    def standardize(mean: Column) -> Column:
        return aggregate(
            values,
            lit(0.0),
            lambda acc, x: acc + (x - mean) * (x - mean),
            lambda sum_sq: transform(
                values, lambda x: (x - mean) / sqrt(sum_sq / length)
            ),
        )

    scaled = aggregate(
        values,
        lit(0.0),
        lambda acc, x: acc + x,
        lambda total: standardize(total / length),
    )
    zeros = array_repeat(lit(0.0), length)
    return when(array_min(values) < array_max(values), scaled).otherwise(zeros)


def pad_or_truncate(series: ColumnOrName, length: int, padding: Column) -> Column:
    """Return the last ``length`` elements, left-padded if the series is shorter."""
    return F.slice(concat(array_repeat(padding, length), series), -length, length)


def small_group_median(value: ColumnOrName) -> Column:
    """Return an exact median aggregate for groups that fit in an array, such as an entity's rows.

    For many small groups this is several times faster than Spark's ``median``.
    """
    sorted_values = sort_array(collect_list(as_column(value).cast("double")))
    midpoint = (count(value) - 1) / 2
    lower, upper = (
        get(sorted_values, fn(midpoint).cast("int")) for fn in (floor, ceil)
    )
    return (lower + upper) / 2
