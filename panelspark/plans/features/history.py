"""Lag, rolling and recency features per client, and incremental refresh of the feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, to_date, when

from panelspark.credit import (
    APPLICATION_COUNT,
    CLIENT,
    CREDIT_SPEC,
    KEYS,
    MEASURE_COLUMNS,
    MONTH,
    TRANSACTION_COLUMNS,
    has_valid_key,
)
from panelspark.features.transforms import cast_to_double
from panelspark.functions.columns import to_double_array
from panelspark.functions.numeric import is_finite
from panelspark.operators.history import (
    add_cumulative,
    add_history,
    add_lags,
    add_previous_value,
    add_recency_flag,
    add_recent_count,
    add_rolling,
    add_trailing_stats,
    history_column_names,
    rolling_column_names,
)
from panelspark.plans.features.tables import CREDIT_RECIPE
from panelspark.plans.inputs import (
    get_current_rows,
    get_current_rows_for_clients,
    load,
    load_panel,
)
from panelspark.sources import files
from panelspark.sources.artifacts import resolve_output_dir
from panelspark.sources.versions import KeyedTable, complete_versions, new_version
from panelspark.spec import PanelSpec

USER_DAYS = PanelSpec(entity="user_id", time="event_day", label="purchased")


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three-month rolling statistics for all measures and cumulative transaction totals."""
    panel = load_panel(spark, data_dir).select(*KEYS, *MEASURE_COLUMNS)
    df = add_rolling(
        add_cumulative(panel, CREDIT_SPEC, TRANSACTION_COLUMNS),
        CREDIT_SPEC,
        MEASURE_COLUMNS,
    )
    rolling_cols = [
        name for measure in MEASURE_COLUMNS for name in rolling_column_names(measure)
    ]
    return df.select(
        *KEYS, *rolling_cols, *(f"{name}_cumulative" for name in TRANSACTION_COLUMNS)
    )


def application_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recency flag, recent count and lagged count of applications per client-month."""
    flag_col = CREDIT_RECIPE.recency_name
    count_col = CREDIT_RECIPE.recent_count_name
    lag_col = f"lag_{APPLICATION_COUNT}"
    df = add_recency_flag(load_panel(spark, data_dir), CREDIT_SPEC, flag_col)
    df = add_recent_count(df, CREDIT_SPEC, APPLICATION_COUNT, count_col)
    df = add_previous_value(df, CREDIT_SPEC, APPLICATION_COUNT, lag_col)
    return df.select(*KEYS, flag_col, count_col, lag_col)


def lag_trailing_features(
    spark: SparkSession, data_dir: str, packed: bool = True
) -> DataFrame:
    """Compute six lags per measure and trailing statistics over two to six observed months.

    Returns one array column per measure, or 208 named columns if ``packed=False``.
    """
    panel = cast_to_double(
        load_panel(spark, data_dir).select(*KEYS, *MEASURE_COLUMNS), MEASURE_COLUMNS
    )
    df = add_history(panel, CREDIT_SPEC, MEASURE_COLUMNS)
    if not packed:
        return df.drop(*MEASURE_COLUMNS)
    return df.select(
        *KEYS,
        *(
            to_double_array(history_column_names(name)).alias(f"{name}_history")
            for name in MEASURE_COLUMNS
        ),
    )


def _build_recent_features(panel: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compute each measure's lag 1, three-month rolling mean and mean of the prior six months."""
    df = cast_to_double(
        panel.select(*KEYS, *passthrough_cols, *MEASURE_COLUMNS), MEASURE_COLUMNS
    )
    df = add_lags(df, CREDIT_SPEC, MEASURE_COLUMNS, [1])
    df = add_rolling(df, CREDIT_SPEC, MEASURE_COLUMNS, 3, ["mean"])
    df = add_trailing_stats(df, CREDIT_SPEC, MEASURE_COLUMNS, [6], ["mean"])
    suffixes = ("lag_1", "rolling_mean_3", "mean_last_6")
    return df.select(
        *KEYS,
        *passthrough_cols,
        *(f"{name}_{suffix}" for name in MEASURE_COLUMNS for suffix in suffixes),
    )


def refresh_features(
    table: KeyedTable, all_rows: DataFrame, new_rows: DataFrame
) -> None:
    """Upsert features for clients with new rows, starting at each client's earliest new month."""
    changed_clients = (
        new_rows.filter(has_valid_key())
        .groupBy(CLIENT)
        .agg(F.min(MONTH).alias("since"))
    )
    histories = get_current_rows_for_clients(all_rows, changed_clients)
    table.upsert(
        _build_recent_features(histories, "since").filter(col(MONTH) >= col("since"))
    )


def feature_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    built_until: str = "2016-09-10",
) -> DataFrame:
    """Incrementally update the history feature table with rows loaded since the last refresh.

    If the table does not exist, it is first built from rows loaded before the date ``built_until``.
    The result matches a full rebuild, but unchanged clients are not recomputed and unchanged month
    partitions are not rewritten. The ``loaded_at`` watermark is inclusive: the last load is
    reprocessed because it may still have been in progress.
    """
    rows = load(spark, data_dir, "client_months")
    output_path = resolve_output_dir(spark, "feature_refresh", output_dir)
    last_progress_path = next(complete_versions(spark, f"{output_path}/progress"), None)
    watermark = (
        files.read_text(spark, f"{last_progress_path}/loaded_at")
        if last_progress_path
        else built_until
    )
    is_new = col("loaded_at") >= lit(watermark).cast("timestamp_ntz")
    initial_features = _build_recent_features(get_current_rows(rows.filter(~is_new)))
    table = KeyedTable(
        spark, f"{output_path}/features", initial_features.schema, KEYS, col(MONTH)
    )
    if not table.exists():
        table.replace(initial_features)
    (new_watermark,) = (
        rows.filter(is_new).agg(F.max("loaded_at").cast("string")).first()
    )
    if new_watermark:
        refresh_features(table, rows, rows.filter(is_new))
        with new_version(spark, f"{output_path}/progress", "refresh") as path:
            files.write_text(spark, f"{path}/loaded_at", new_watermark)
    return table.read()


def daily_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the event log into a user-day panel and add history features."""
    daily_panel = (
        load(spark, data_dir, "events")
        .dropna(subset=["user_id", "ts"])
        .groupBy("user_id", to_date("ts").alias("event_day"))
        .agg(
            count("*").alias("n_events"),
            F.sum(when(is_finite("value"), col("value"))).alias("total_value"),
            bool_or(col("event_type").eqNullSafe("purchase"))
            .cast("int")
            .alias("purchased"),
        )
    )
    df = add_rolling(daily_panel, USER_DAYS, ["total_value"], 3, ["mean"])
    df = add_lags(df, USER_DAYS, ["n_events"], [1])
    df = add_trailing_stats(df, USER_DAYS, ["n_events"], [6], ["std"])
    return add_recency_flag(df, USER_DAYS, "recency_6")
