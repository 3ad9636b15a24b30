"""Aggregations for distribution charts: box plots, densities, histograms and 2D histograms."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    expr,
    first,
    lit,
    when,
)
from pyspark.sql.types import StructType

from panelspark.functions.columns import doubles_literal, quoted
from panelspark.functions.numeric import magnitude_bin, probability_bin
from panelspark.operators.quantiles import exact_quantiles
from panelspark.operators.reshape import (
    SERIES,
    VALUE,
    series_name,
    summarize_columns,
    to_long,
)
from panelspark.runtime import create_local_df, materialize_lookup

WHISKER_IQR_MULTIPLIER = 1.5

_CELLS_PER_BANDWIDTH = 64
_KERNEL_CUTOFF = 10


def box_stats(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """Compute the mean, exact quartiles, whiskers and outlier count per column and non-null group.

    The whiskers end at the outermost values within 1.5 interquartile ranges of the box.
    """
    quartiles = exact_quantiles(df, columns, [0.25, 0.5, 0.75], by)
    fields = StructType.fromDDL(f"{SERIES} int, q1 double, median double, q3 double")
    quartiles_df = create_local_df(
        df.sparkSession,
        [
            (group, columns.index(name), *box.values)
            for (group, name), box in quartiles.items()
        ],
        StructType([df.schema[by], *fields]),
    )
    max_whisker_length = WHISKER_IQR_MULTIPLIER * (col("q3") - col("q1"))
    value = col(VALUE)
    is_inlier = value.between(
        col("q1") - max_whisker_length, col("q3") + max_whisker_length
    )
    summary = (
        to_long(df, columns, [by])
        .join(broadcast(quartiles_df), [SERIES, by])
        .groupBy(SERIES, by)
        .agg(
            count("*").alias("n_values"),
            avg(value).alias("mean"),
            *(first(name).alias(name) for name in ("q1", "median", "q3")),
            F.min(when(is_inlier, value)).alias("whisker_low"),
            F.max(when(is_inlier, value)).alias("whisker_high"),
            count_if(~is_inlier).alias("n_outliers"),
        )
    )
    return summary.select(series_name(columns).alias("measure"), "*").drop(SERIES)


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str] = (),
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate ``quantiles`` and exact count, min and max per group and column.

    Combinations with no non-null values are omitted.
    """
    probabilities_sql = doubles_literal(probabilities)
    summary = summarize_columns(
        df,
        columns,
        by,
        n_values="count({x})",
        lowest="min({x})",
        highest="max({x})",
        quantiles=f"percentile_approx({{x}}, {probabilities_sql}, {math.ceil(2 / rank_error)})",
    )
    named_df = summary.withColumn(SERIES, series_name(columns)).withColumnRenamed(
        SERIES, "measure"
    )
    return named_df.filter("n_values > 0")


def kernel_density(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), points: int = 200
) -> DataFrame:
    """Estimate Gaussian kernel densities per column and non-null group, using Scott's bandwidth.

    Each curve extends three bandwidths beyond the data range; constant columns are skipped. Values
    are first grouped into bins of 1/64 bandwidth, each represented by its mean, which changes the
    density by far less than 1%. The kernel is then evaluated per bin and nearby grid point instead
    of per row.
    """
    keys = [SERIES, *by]
    valid_df = df.dropna(subset=list(by))
    long_df = to_long(valid_df, columns, by)
    kde_params_df = materialize_lookup(
        summarize_columns(
            valid_df,
            columns,
            by,
            size="count({x})",
            low="min({x})",
            high="max({x})",
            bandwidth="stddev_samp({x}) * pow(count({x}), -0.2D)",
        )
        .filter("low < high")
        .withColumn("start", expr("low - 3 * bandwidth"))
        .withColumn("step", expr(f"(high + 3 * bandwidth - start) / {points - 1}"))
    )
    binned_df = (
        long_df.join(kde_params_df, keys)
        .groupBy(
            *keys, expr(f"rint(({VALUE} - low) / bandwidth * {_CELLS_PER_BANDWIDTH})")
        )
        .agg(count("*").alias("n"), avg(VALUE).alias("centre"))
    )
    first_point = (
        f"greatest(0, floor((centre - {_KERNEL_CUTOFF} * bandwidth - start) / step))"
    )
    last_point = f"least({points - 1}, ceil((centre + {_KERNEL_CUTOFF} * bandwidth - start) / step))"
    mass_df = (
        binned_df.join(kde_params_df, keys)
        .withColumn(
            "point", expr(f"explode(sequence(int({first_point}), int({last_point})))")
        )
        .withColumn("z", expr("(start + point * step - centre) / bandwidth"))
        .select(*keys, "point", expr("n * exp(-z * z / 2) AS mass"))
    )
    grid_df = kde_params_df.select(
        *keys, expr(f"explode(sequence(0, {points - 1})) AS point"), lit(0.0)
    )
    return (
        mass_df.union(grid_df)
        .groupBy(*keys, "point")
        .agg(F.sum("mass").alias("mass"))
        .join(kde_params_df, keys)
        .select(
            series_name(columns).alias("measure"),
            *by,
            "point",
            expr("start + point * step AS x"),
            "bandwidth",
            expr("mass / (size * bandwidth * sqrt(2 * pi())) AS density"),
        )
    )


def score_histogram(
    df: DataFrame, score: str, bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Count probability scores in equal-width, right-closed bins."""
    counts = df.groupBy(*by, probability_bin(score, bins).alias("bin")).agg(
        count("*").alias("n_rows")
    )
    return counts.select(
        *by,
        "bin",
        (col("bin") / bins).alias("lower"),
        ((col("bin") + 1) / bins).alias("upper"),
        "n_rows",
    )


def pairwise_histogram(
    df: DataFrame, pairs: Sequence[tuple[str, str]], by: Sequence[str]
) -> DataFrame:
    """Compute a 2D histogram with signed log-scale bins per pair of integer columns and group.

    This replaces a scatter plot with output whose size does not grow with the data. A row with a
    null is excluded only from the pairs that include that column.
    """
    columns = list(dict.fromkeys(name for pair in pairs for name in pair))
    structs = ", ".join(
        f"struct({pair_index} AS pair, {quoted(x)} AS bin_x, {quoted(y)} AS bin_y)"
        for pair_index, (x, y) in enumerate(pairs)
    )
    return (
        df.select(*by, *(magnitude_bin(name).alias(name) for name in columns))
        .select(*by, expr(f"inline(array({structs}))"))
        .filter("bin_x IS NOT NULL AND bin_y IS NOT NULL")
        .groupBy("pair", *by, "bin_x", "bin_y")
        .agg(count("*").alias("n_rows"))
        .select(
            series_name([x for x, _ in pairs], "pair").alias("measure_x"),
            series_name([y for _, y in pairs], "pair").alias("measure_y"),
            *by,
            "bin_x",
            "bin_y",
            "n_rows",
        )
    )
