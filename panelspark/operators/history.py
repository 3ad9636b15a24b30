"""Lag and window features computed over each entity's history.

Windows count rows, not calendar periods, so gaps in a history are skipped. Nulls count toward the
window size but are otherwise ignored. All operators share the same partitioning, so any number of
them requires only one shuffle.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from panelspark.functions.columns import to_select_exprs, quoted, with_expressions
from panelspark.spec import PanelSpec

LAGS = (1, 2, 3, 4, 5, 6)
TRAILING_WINDOWS = (2, 3, 4, 5, 6)
ROLLING_STATS = ("mean", "std", "sum")
TRAILING_STATS = ("min", "max", "mean", "std")

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


class _WindowStat(NamedTuple):
    """A statistic over the values at the given row lags, ordered most recent first."""

    stat: str
    lags: Sequence[int]


def _rolling_window_stats(window: int, stats: Sequence[str]) -> dict[str, _WindowStat]:
    return {
        f"rolling_{stat}_{window}": _WindowStat(stat, range(window)) for stat in stats
    }


def _trailing_window_stats(
    windows: Sequence[int], stats: Sequence[str]
) -> dict[str, _WindowStat]:
    return {
        f"{stat}_last_{k}": _WindowStat(stat, range(1, k + 1))
        for k in windows
        for stat in stats
    }


_HISTORY_WINDOW_STATS = {
    **{f"lag_{lag}": _WindowStat("value", [lag]) for lag in LAGS},
    **_trailing_window_stats(TRAILING_WINDOWS, TRAILING_STATS),
}


def _over_clause(spec: PanelSpec, frame: str = "", direction: str = "ASC") -> str:
    partition_keys = ", ".join(
        quoted(name) for name in (spec.entity, spec.series) if name
    )
    return f"OVER (PARTITION BY {partition_keys} ORDER BY {quoted(spec.time)} {direction} {frame})"


def _preceding_frame(n_rows: int | str) -> str:
    return f"ROWS BETWEEN {n_rows} PRECEDING AND 1 PRECEDING"


def _window_stat_sql(window_stat: _WindowStat, col_index: int) -> str:
    """Build the SQL for a statistic from the helper columns added by :func:`_add_window_stats`."""
    lag_cols = [f"_value_{col_index}_{lag}" for lag in window_stat.lags]
    n = f"({' + '.join(f'{lag_col}_known' for lag_col in lag_cols)})"
    # The most recent value is either the origin itself or null, so its offset is always 0.
    offset_cols = [f"{lag_col}_offset" for lag_col in lag_cols[1:]] or ["0D"]
    sum_offsets = f"({' + '.join(offset_cols)})"
    sum_squares = f"({' + '.join(f'{offset} * {offset}' for offset in offset_cols)})"
    total = f"{n} * _origin_{col_index} + {sum_offsets}"
    return {
        "value": lag_cols[0],
        "min": f"least({', '.join(lag_cols)}, NULL)",
        "max": f"greatest({', '.join(lag_cols)}, NULL)",
        "sum": f"if({n} > 0D, {total}, NULL)",
        "mean": f"try_divide({total}, {n})",
        "std": f"sqrt(try_divide({n} * {sum_squares} - {sum_offsets} * {sum_offsets}, {n} * ({n} - 1D)))",
    }[window_stat.stat]


def _add_window_stats(
    panel: DataFrame,
    spec: PanelSpec,
    columns: Sequence[str],
    window_stats: Mapping[str, _WindowStat],
) -> DataFrame:
    """Add a double column ``<column>_<name>`` for each named window statistic.

    Spark recomputes a sliding aggregate for every row and frame. Computing the lags once and
    combining them in a projection is about three times as fast. Values are summed as offsets from
    the latest non-null value, which is numerically stable and gives constant values a standard
    deviation of exactly 0.
    """
    lags = sorted(
        {lag for window_stat in window_stats.values() for lag in window_stat.lags}
    )
    lag_exprs, helper_exprs, feature_exprs = {}, {}, {}
    for col_index, name in enumerate(columns):
        value_sql = f"double({quoted(name)})"
        lag_cols = {f"_value_{col_index}_{lag}": lag for lag in lags}
        origin = helper_exprs[f"_origin_{col_index}"] = (
            f"coalesce({', '.join(lag_cols)}, 0D)"
        )
        for lag_col, lag in lag_cols.items():
            lag_exprs[lag_col] = (
                f"lag({value_sql}, {lag}) {_over_clause(spec)}" if lag else value_sql
            )
            helper_exprs[f"{lag_col}_known"] = f"if({lag_col} IS NULL, 0D, 1D)"
            helper_exprs[f"{lag_col}_offset"] = f"coalesce({lag_col} - {origin}, 0D)"
        feature_exprs |= {
            f"{name}_{suffix}": _window_stat_sql(window_stat, col_index)
            for suffix, window_stat in window_stats.items()
        }
    prepared_df = with_expressions(with_expressions(panel, lag_exprs), helper_exprs)
    passthrough_cols = [
        quoted(name) for name in panel.columns if name not in feature_exprs
    ]
    return prepared_df.selectExpr(*passthrough_cols, *to_select_exprs(feature_exprs))


def rolling_column_names(column: str, window: int = 3) -> list[str]:
    """Return the column names that :func:`add_rolling` adds by default for one input column."""
    return [
        f"{column}_{suffix}" for suffix in _rolling_window_stats(window, ROLLING_STATS)
    ]


def history_column_names(column: str) -> list[str]:
    """Return the column names that :func:`add_history` adds for one input column."""
    return [f"{column}_{suffix}" for suffix in _HISTORY_WINDOW_STATS]


def add_history_length(
    panel: DataFrame, spec: PanelSpec, name: str = "number_rows"
) -> DataFrame:
    """Add the entity's row count to each of its rows."""
    return with_expressions(
        panel, {name: f"count(*) {_over_clause(spec, _UNBOUNDED_FRAME)}"}
    )


def add_rolling(
    panel: DataFrame,
    spec: PanelSpec,
    columns: Sequence[str],
    window: int = 3,
    stats: Sequence[str] = ROLLING_STATS,
) -> DataFrame:
    """Add ``<column>_rolling_<stat>_<window>`` over a window that ends at the current row."""
    return _add_window_stats(panel, spec, columns, _rolling_window_stats(window, stats))


def add_cumulative(
    panel: DataFrame, spec: PanelSpec, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_cumulative``, the entity's running total including the current row."""
    over = _over_clause(spec, _CUMULATIVE_FRAME)
    return with_expressions(
        panel, {f"{name}_cumulative": f"sum({quoted(name)}) {over}" for name in columns}
    )


def add_expanding_means(
    panel: DataFrame, spec: PanelSpec, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_earlier_mean``, the mean over all of the entity's preceding rows."""
    over = _over_clause(spec, _preceding_frame("UNBOUNDED"))
    return with_expressions(
        panel,
        {f"{name}_earlier_mean": f"avg({quoted(name)}) {over}" for name in columns},
    )


def add_recency_flag(
    panel: DataFrame, spec: PanelSpec, name: str, window: int = 6
) -> DataFrame:
    """Add the maximum label over the preceding ``window`` rows, excluding the current row."""
    max_label = (
        f"max({quoted(spec.label)}) {_over_clause(spec, _preceding_frame(window))}"
    )
    return with_expressions(panel, {name: max_label})


def add_recent_count(
    panel: DataFrame, spec: PanelSpec, column: str, name: str, window: int = 6
) -> DataFrame:
    """Add the sum of ``column`` over the preceding ``window`` rows, excluding the current row."""
    total = f"sum({quoted(column)}) {_over_clause(spec, _preceding_frame(window))}"
    return with_expressions(panel, {name: total})


def add_previous_value(
    panel: DataFrame, spec: PanelSpec, column: str, name: str, default: int = 0
) -> DataFrame:
    """Add the previous row's value, or ``default`` if it is null or there is no previous row."""
    previous = f"coalesce(lag({quoted(column)}) {_over_clause(spec)}, {default})"
    return with_expressions(panel, {name: previous})


def add_lags(
    panel: DataFrame,
    spec: PanelSpec,
    columns: Sequence[str],
    lags: Sequence[int] = LAGS,
) -> DataFrame:
    """Add ``<column>_lag_<k>``, the value ``k`` rows earlier, preserving the column's data type."""
    return with_expressions(
        panel,
        {
            f"{name}_lag_{lag}": f"lag({quoted(name)}, {lag}) {_over_clause(spec)}"
            for name in columns
            for lag in lags
        },
    )


def add_trailing_stats(
    panel: DataFrame,
    spec: PanelSpec,
    columns: Sequence[str],
    windows: Sequence[int] = TRAILING_WINDOWS,
    stats: Sequence[str] = TRAILING_STATS,
) -> DataFrame:
    """Add ``<column>_<stat>_last_<k>`` over the preceding ``k`` rows, excluding the current row."""
    return _add_window_stats(
        panel, spec, columns, _trailing_window_stats(windows, stats)
    )


def add_history(panel: DataFrame, spec: PanelSpec, columns: Sequence[str]) -> DataFrame:
    """Add six lags and trailing statistics over two to six rows (26 doubles per input column)."""
    return _add_window_stats(panel, spec, columns, _HISTORY_WINDOW_STATS)


def backfill(panel: DataFrame, spec: PanelSpec, columns: Sequence[str]) -> DataFrame:
    """Fill each null with the entity's next non-null value. This leaks future data."""
    # A cumulative frame in descending order runs in linear time, whereas an UNBOUNDED FOLLOWING
    # frame is recomputed for every row.
    over = _over_clause(spec, _CUMULATIVE_FRAME, "DESC")
    return with_expressions(
        panel, {name: f"last({quoted(name)}, true) {over}" for name in columns}
    )


def add_backfilled_history(
    panel: DataFrame, spec: PanelSpec, columns: Sequence[str]
) -> DataFrame:
    """Add the :func:`add_history` features and backfill them. ``columns`` must not contain nulls.

    Features are then null only in an entity's first rows, and the fill values can be derived from
    its first two values. This avoids the second sort of the wide rows that :func:`backfill` needs.
    """
    over = _over_clause(spec, _UNBOUNDED_FRAME)
    helper_exprs = {"_length": f"count(*) {over}"}
    backfill_exprs = {}
    for col_index, name in enumerate(columns):
        first = f"_first_{col_index}"
        second = f"_second_{col_index}"
        helper_exprs[first] = f"first({quoted(name)}) {over}"
        helper_exprs[second] = f"nth_value({quoted(name)}, 2) {over}"
        for feature, window_stat in zip(
            history_column_names(name), _HISTORY_WINDOW_STATS.values(), strict=True
        ):
            if window_stat.stat == "std":
                fill_value = (
                    f"if(_length > 2L, abs({first} - {second}) / sqrt(2D), NULL)"
                )
            else:
                fill_value = f"if(_length > {window_stat.lags[0]}L, {first}, NULL)"
            backfill_exprs[feature] = f"coalesce({quoted(feature)}, {fill_value})"
    history_df = add_history(with_expressions(panel, helper_exprs), spec, columns)
    return history_df.selectExpr(
        *map(quoted, panel.columns), *to_select_exprs(backfill_exprs)
    )
