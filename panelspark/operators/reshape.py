"""Reshape a panel to long format or to one row per entity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    col,
    collect_list,
    element_at,
    expr,
    lit,
    map_from_arrays,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from panelspark.functions.arrays import pad_or_truncate
from panelspark.functions.columns import to_select_exprs, to_double_array, quoted
from panelspark.functions.numeric import is_positive
from panelspark.spec import PanelSpec

SERIES = "series"
VALUE = "value"


def to_long(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to rows of ``series`` (the column index) and ``value``, dropping nulls and NaNs.

    An index is cheaper to group and shuffle than a name; :func:`series_name` restores the name.
    """
    long_df = df.select(
        *id_columns, posexplode(to_double_array(columns)).alias(SERIES, VALUE)
    )
    return long_df.filter(f"{VALUE} IS NOT NULL AND NOT isnan({VALUE})")


def summarize_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), **aggregates: str
) -> DataFrame:
    """Compute the named SQL aggregates, with one row per group and column index ``series``.

    In an aggregate, ``{x}`` expands to the column as a double, with NaN replaced by null, and
    ``{series}`` to its index. Columns are aggregated in wide form; only the results are unpivoted.
    """
    summary_template = f"struct({', '.join(to_select_exprs(aggregates))})"
    summaries = [
        summary_template.format(x=f"nanvl(double({quoted(name)}), NULL)", series=series)
        for series, name in enumerate(columns)
    ]
    return (
        df.groupBy(*by)
        .agg(expr(f"array({', '.join(summaries)}) AS _summaries"))
        .select(*by, posexplode("_summaries").alias(SERIES, "_summary"))
        .select(*by, SERIES, "_summary.*")
    )


def series_name(columns: Sequence[str], index_col: str = SERIES) -> Column:
    return lit(list(columns))[col(index_col)]


def distinct_periods(panel: DataFrame, spec: PanelSpec) -> list:
    """Collect the sorted distinct periods. Their count is bounded by the calendar, not data size."""
    return sorted(period for (period,) in panel.select(spec.time).distinct().collect())


def _collect_steps(
    panel: DataFrame, spec: PanelSpec, fields: Sequence[Column | str]
) -> DataFrame:
    """Aggregate each entity into ``steps``, a time-ordered array of period and ``fields`` structs."""
    sorted_steps = sort_array(collect_list(struct(spec.time, *fields)))
    # Partial aggregation does not shrink collected lists, so shuffle the plain rows instead.
    return (
        panel.repartition(spec.entity)
        .groupBy(spec.entity)
        .agg(sorted_steps.alias("steps"))
    )


def trajectories(
    panel: DataFrame, spec: PanelSpec, columns: Sequence[str]
) -> DataFrame:
    """Return each entity's periods and ``columns`` as equal-length arrays in time order."""
    arrays = [col("steps")[name].alias(name) for name in (spec.time, *columns)]
    return _collect_steps(panel, spec, columns).select(spec.entity, *arrays)


def series_matrix(
    panel: DataFrame, spec: PanelSpec, columns: Sequence[str], periods: Sequence
) -> DataFrame:
    """Return each entity's ``columns`` as arrays aligned to ``periods``, with 0 where missing."""
    steps_by_period = map_from_arrays(col("steps")[spec.time], "steps")
    aligned_steps = transform(
        lit(list(periods)), lambda period: col("by_period")[period]
    )
    aligned_df = (
        _collect_steps(panel, spec, columns)
        .select(spec.entity, steps_by_period.alias("by_period"))
        .select(
            spec.entity,
            when(col("by_period").isNotNull(), aligned_steps).alias("slots"),
        )
    )
    zero_filled = [
        transform(col("slots")[name], zeroifnull).alias(name) for name in columns
    ]
    return aligned_df.select(spec.entity, *zero_filled)


def snapshot_lists(
    panel: DataFrame,
    spec: PanelSpec,
    columns: Sequence[str],
    periods: Sequence,
    target_period,
) -> DataFrame:
    """Return each entity's ``columns`` as arrays over ``periods``, plus ``<label>_target``.

    The target is 1 if the entity is positive in ``target_period``. No other data from that period
    is included.
    """
    if any(period >= target_period for period in periods):
        raise ValueError("the history must end before the target period")
    target_col = f"{spec.label}_target"
    with_target = panel.withColumn(target_col, is_positive(spec.label).cast("int"))
    matrix = series_matrix(
        with_target, spec, [*columns, target_col], [*periods, target_period]
    )
    return matrix.select(
        spec.entity,
        *(F.slice(name, 1, len(periods)).alias(name) for name in columns),
        element_at(target_col, -1).alias(target_col),
    )


def unpack_snapshot(
    snapshot: DataFrame, spec: PanelSpec, columns: Sequence[str], periods: Sequence
) -> DataFrame:
    """Expand the arrays from :func:`snapshot_lists` into ``<column>_<period>`` columns."""
    period_exprs = [
        f"{quoted(name)}[{i}] AS {quoted(f'{name}_{period}')}"
        for name in columns
        for i, period in enumerate(periods)
    ]
    return snapshot.selectExpr(
        quoted(spec.entity), *period_exprs, quoted(f"{spec.label}_target")
    )


def pad_sequences(
    panel: DataFrame, spec: PanelSpec, columns: Sequence[str], length: int
) -> DataFrame:
    """Return each entity's latest ``length`` rows as sequences, left-padded with zeros.

    ``features`` holds the columns as 32-bit floats with nulls replaced by 0, ``labels`` holds each
    step's label and ``periods`` its period. ``mask`` is false for padding steps.
    """
    features = array(*(zeroifnull(name).cast("float") for name in columns))
    steps = _collect_steps(
        panel,
        spec,
        [features.alias("features"), col(spec.label).cast("float").alias("labels")],
    )
    zero = lit(0).cast("float")
    return steps.select(
        spec.entity,
        pad_or_truncate(
            "steps.features", length, array_repeat(zero, len(columns))
        ).alias("features"),
        pad_or_truncate("steps.labels", length, zero).alias("labels"),
        pad_or_truncate(
            array_repeat(lit(True), size("steps")), length, lit(False)
        ).alias("mask"),
        pad_or_truncate(col("steps")[spec.time], length, lit(None)).alias("periods"),
    )


def flatten_sequences(
    sequences: DataFrame,
    spec: PanelSpec,
    columns: Sequence[str],
    drop_padding: bool = True,
) -> DataFrame:
    """Explode the output of :func:`pad_sequences` into one row per step."""
    zipped = arrays_zip("periods", "labels", "features", "mask")
    steps = sequences.select(spec.entity, posexplode(zipped).alias("step", "cell"))
    if drop_padding:
        steps = steps.filter("cell.mask")
    return steps.select(
        spec.entity,
        "step",
        col("cell.periods").alias(spec.time),
        col("cell.labels").cast("int").alias(spec.label),
        *(col("cell.features")[i].alias(name) for i, name in enumerate(columns)),
    )
