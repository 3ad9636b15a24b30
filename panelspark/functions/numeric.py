"""Numeric column expressions for measures, labels and probabilities."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    exp,
    greatest,
    length,
    lit,
    rint,
    sequence,
    signum,
    sqrt,
    try_divide,
    try_subtract,
    when,
)

from panelspark.functions.columns import ColumnOrName, as_column


def is_binary(label: ColumnOrName) -> Column:
    return as_column(label).isin(0, 1)


def is_positive(label: ColumnOrName) -> Column:
    """Return true for label 1 and false for anything else, including null."""
    return as_column(label).eqNullSafe(1)


def is_probability(score: ColumnOrName) -> Column:
    """Return true for scores in [0, 1]. NaN is excluded, as Spark orders it above every number."""
    return as_column(score).between(0.0, 1.0)


def is_finite(value: ColumnOrName) -> Column:
    return F.abs(value) < float("inf")


def safe_divide(numerator: Column, denominator: Column, default: float = 0.0) -> Column:
    """Divide two columns, returning ``default`` for a zero denominator or a null operand."""
    return coalesce(try_divide(numerator, denominator), lit(default))


def sigmoid(log_odds: ColumnOrName) -> Column:
    return 1.0 / (1.0 + exp(-as_column(log_odds)))


def classify(
    score: ColumnOrName, threshold: Column | float, inclusive: bool = False
) -> Column:
    """Return 1 if the score exceeds the threshold (or equals it, if ``inclusive``), else 0."""
    value = as_column(score)
    return (value >= threshold if inclusive else value > threshold).cast("int")


def pearson_residual(label: ColumnOrName, score: ColumnOrName) -> Column:
    """Return the prediction error in standard deviations; null for a score of exactly 0 or 1."""
    probability = as_column(score)
    return try_divide(
        as_column(label) - probability, sqrt(probability * (1 - probability))
    )


def magnitude_bin(value: ColumnOrName) -> Column:
    """Return an integer's sign times its bit length, a log-scale bin that needs no fitting."""
    number = as_column(value)
    # Only the minimum long overflows on negation, and its binary form already has 64 bits.
    magnitude = greatest(number, try_subtract(lit(0), number))
    return signum(number).cast("int") * length(F.bin(magnitude))


def probability_bin(score: ColumnOrName, bins: int) -> Column:
    """Return the bin index of a score in [0, 1]: how many edges ``1/bins, 2/bins, ...`` it exceeds.

    Floating-point error can put ``score * bins`` on the wrong side of an integer, so the score is
    compared directly with the nearest edge.
    """
    value = as_column(score)
    nearest = rint(value * bins)
    return greatest(lit(0), nearest.cast("int") - (value <= nearest / bins).cast("int"))


def kolmogorov_p_value(statistic: Column, n1: Column, n2: Column) -> Column:
    """Return the asymptotic p-value of a two-sample Kolmogorov-Smirnov test (Stephens, 1970)."""
    sqrt_n = sqrt(try_divide(n1.cast("double") * n2, n1 + n2))
    scaled = (sqrt_n + 0.12 + try_divide(lit(0.11), sqrt_n)) * statistic
    series_sum = aggregate(
        sequence(lit(1), lit(100)),
        lit(0.0),
        lambda acc, k: acc + F.pow(-1.0, k - 1) * exp(-2.0 * F.pow(k * scaled, 2.0)),
    )
    return when(scaled < 0.2, 1.0).otherwise(2.0 * series_sum)
