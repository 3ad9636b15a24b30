"""Column expressions over whole texts."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    inline,
    lit,
    regexp_extract_all,
    sequence,
    transform,
    when,
)

from panelspark.functions.columns import ColumnOrName, as_column, quoted

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SENTENCE_MARKS = ".!?…。！？"
CLOSING_MARKS = "\"'”’»)"
SENTENCE_END_PATTERN = f"[{SENTENCE_MARKS}][{CLOSING_MARKS}]*"


def null_to_empty(text: ColumnOrName) -> Column:
    return coalesce(as_column(text), lit(""))


def words(text: ColumnOrName) -> Column:
    """The runs of characters between ASCII white space. A null text has none."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def words_with_whitespace(text: ColumnOrName) -> Column:
    """:func:`words` with the white space around them, so that they add up to the text."""
    return regexp_extract_all(
        null_to_empty(text),
        lit(f"(?:^{WHITESPACE_PATTERN}++)?{WORD_PATTERN}{WHITESPACE_PATTERN}*"),
        0,
    )


def indices(count: Column) -> Column:
    """The array 0, 1, ... of that length; empty unless it is positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("long"), lambda total, number: total + number)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    An expression that stands inside an array function's lambda is otherwise computed anew for every
    element, which is quadratic in the length of a text.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def columns_except(df: DataFrame, names: Iterable[str] = ()) -> list[str]:
    """The quoted columns of ``df`` that results of these names would not replace."""
    taken = {name.lower() for name in names}
    return [quoted(column) for column in df.columns if column.lower() not in taken]


def unique_column_name(df: DataFrame, name: str) -> str:
    """A name for a working column that ``df`` does not have."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, result: Column) -> DataFrame:
    """Adds the fields of a struct as columns.

    The struct goes through a generator, so that it is computed once per row however many of its
    fields later projections and filters use.
    """
    names = df.select(result).schema[0].dataType.names
    return df.select(*columns_except(df, names), inline(array(result)))
