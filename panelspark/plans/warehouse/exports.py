"""Jobs that merge the analysts' application and account activity exports into one table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when

from panelspark.credit import (
    APPLICATION_COLUMNS,
    CREDIT_SPEC,
    DECLARED_SCHEMA,
    KEYS,
    MEASURE_COLUMNS,
    MONTH,
    key_rules,
)
from panelspark.operators.joins import (
    entities,
    entities_except,
    entities_union,
    merge_panels,
)
from panelspark.operators.validation import quarantine
from panelspark.plans.inputs import get_current_rows, load, load_panel
from panelspark.runtime import checkpoint, run_concurrently
from panelspark.sources.artifacts import open_run, resolve_output_dir
from panelspark.sources.tables import save_table, write_csv
from panelspark.sources.versions import KeyedTable

SOURCES = ("applications", "activity")


def load_exports(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "application_export"), load(
        spark, data_dir, "activity_export"
    )


def join_exports(applications: DataFrame, activity: DataFrame) -> DataFrame:
    """Full outer join the two exports on client and month."""
    left = applications.drop("row_nr")
    right = activity.drop("row_nr")
    return merge_panels(left, right, CREDIT_SPEC, "full", SOURCES)


def build_merged_panel(applications: DataFrame, activity: DataFrame) -> DataFrame:
    """Return one row per valid key in either export, using the latest record from each."""
    return _deduplicate_export(applications).join(
        _deduplicate_export(activity), KEYS, "full"
    )


def _deduplicate_export(export: DataFrame) -> DataFrame:
    return get_current_rows(export, "row_nr").drop("row_nr")


def merge_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Merge the two exports, keeping all rows from both, and write the result as CSV."""
    run = open_run(spark, "merge_exports", output_dir, run_id)
    return write_csv(
        join_exports(*load_exports(spark, data_dir)), run.path("exports/merged")
    )


def warehouse_table_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    table: str = "client_panel",
) -> DataFrame:
    """Create or replace a catalog table from the exports, with one typed row per client and month.

    Rows with an invalid key are quarantined along with the rejection reason.
    """
    run = open_run(spark, "warehouse_table_load", output_dir, run_id)
    exports = load_exports(spark, data_dir)
    invalid_by_source = {
        source: quarantine(export, key_rules())[1]
        for source, export in zip(SOURCES, exports, strict=True)
    }
    panel = build_merged_panel(*exports)
    saved_df, _ = run_concurrently(
        spark,
        [
            lambda: save_table(
                panel, table, DECLARED_SCHEMA, run.path("warehouse/table")
            ),
            lambda: run.write_all("quarantine", invalid_by_source),
        ],
    )
    return saved_df


def upsert_delivery(
    table: KeyedTable, applications: DataFrame, activity: DataFrame
) -> None:
    """Upsert each export's columns by key, rewriting only the month partitions that change."""

    def pack_struct(df: DataFrame, name: str, columns: Sequence[str]) -> DataFrame:
        return df.select(*KEYS, struct(*columns).alias(name))

    value_columns = [*APPLICATION_COLUMNS, *MEASURE_COLUMNS]
    app_df = pack_struct(
        _deduplicate_export(applications), "applications", APPLICATION_COLUMNS
    )
    activity_df = pack_struct(
        _deduplicate_export(activity), "activity", MEASURE_COLUMNS
    )
    updates = checkpoint(app_df.join(activity_df, KEYS, "full"))
    joined = updates.join(
        pack_struct(table.read_for(updates), "stored", value_columns), KEYS, "left"
    )
    merge_exprs = [
        f"if({source} IS NULL, stored.{name}, {source}.{name}) AS {name}"
        for source, columns in zip(
            SOURCES, (APPLICATION_COLUMNS, MEASURE_COLUMNS), strict=True
        )
        for name in columns
    ]
    table.upsert(
        joined.selectExpr(*KEYS, *merge_exprs, "stored")
        .filter(~col("stored").eqNullSafe(struct(*value_columns)))
        .withColumn("change", when(isnull("stored"), "inserted").otherwise("updated"))
    )


def exports_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert both exports into the stored panel, seeding it from the warehouse on the first run.

    The ``change`` column records whether a row was last inserted or updated, or is unchanged.
    """
    panel = load_panel(spark, data_dir).withColumn("change", lit("unchanged"))
    base_dir = resolve_output_dir(spark, "exports_upsert", output_dir)
    table = KeyedTable(spark, f"{base_dir}/panel", panel.schema, KEYS, col(MONTH))
    if not table.exists():
        table.replace(panel)
    upsert_delivery(table, *load_exports(spark, data_dir))
    return table.read()


def unmatched_export_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clients found in only one export, whose merged rows lack labels or measures."""
    app_clients, activity_clients = (
        entities(export, CREDIT_SPEC) for export in load_exports(spark, data_dir)
    )
    return entities_union(
        entities_except(app_clients, activity_clients).withColumn(
            "only_in", lit(SOURCES[0])
        ),
        entities_except(activity_clients, app_clients).withColumn(
            "only_in", lit(SOURCES[1])
        ),
    )
