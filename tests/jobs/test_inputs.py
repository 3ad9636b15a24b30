"""Tests for reading and validating input tables from Parquet, CSV, the catalog and JDBC."""

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from panelspark.plans import inputs
from panelspark.plans.catalog import discover_all_jobs
from panelspark.sources import tables
from panelspark.sources.tables import write_csv, write_parquet
from tests.comparison import assert_same_rows, run_statement

TABLES = ["client_months", "application_export", "activity_export"]


@pytest.fixture(scope="module")
def csv_dir(spark, odd_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("csv")
    for table in TABLES:
        write_csv(inputs.load(spark, odd_dir, table), str(output_dir / f"{table}.csv"))
    return str(output_dir)


@pytest.fixture(scope="module")
def database(spark, odd_dir) -> str:
    spark.sql("CREATE DATABASE bank")
    for table in TABLES:
        inputs.load_raw(spark, odd_dir, table).write.saveAsTable(f"bank.{table}")
    return "catalog:bank"


@pytest.mark.parametrize("name", ["merge_exports"])
def test_reads_tables_from_csv(spark, odd_dir, csv_dir, name):
    assert_same_rows(
        discover_all_jobs()[name](spark, csv_dir), run_statement(name, odd_dir)
    )


@pytest.mark.parametrize("name", ["merge_exports", "panel_upsert_stream"])
def test_reads_tables_from_catalog(spark, odd_dir, database, name):
    assert_same_rows(
        discover_all_jobs()[name](spark, database), run_statement(name, odd_dir)
    )


def test_jdbc_read_is_partitioned_by_key_range(spark, odd_dir, monkeypatch):
    # The URL is a placeholder and the JDBC reader is stubbed, so no connection is made.
    url = "jdbc:postgresql://database.invalid/bank"
    scans = []
    source_df = inputs.load_raw(spark, odd_dir, "client_months")

    def fake_read_jdbc(_, options):
        if "query" in options:
            return spark.sql(
                options["query"].replace("client_months", "{rows}"), rows=source_df
            )
        scans.append(options)
        return source_df.toDF(*map(str.upper, source_df.columns))

    monkeypatch.setattr(tables, "_read_jdbc", fake_read_jdbc)
    assert_same_rows(
        discover_all_jobs()["null_profile"](spark, url),
        run_statement("null_profile", odd_dir),
    )

    bounds = map(str, source_df.agg(F.min("load_seq"), F.max("load_seq")).first())
    option_names = ["url", "dbtable", "partitionColumn", "lowerBound", "upperBound"]
    assert [scans[0][name] for name in option_names] == [
        url,
        "client_months",
        "load_seq",
        *bounds,
    ]


@pytest.fixture(params=["csv", "parquet"])
def altered(request, spark, odd_dir, tmp_path):
    """Return a function that writes a transformed copy of a table and returns its directory."""

    def write_altered_table(transform, table="client_months") -> str:
        write = write_csv if request.param == "csv" else write_parquet
        write(
            transform(inputs.load(spark, odd_dir, table)),
            f"{tmp_path}/{table}.{request.param}",
        )
        return str(tmp_path)

    return write_altered_table


def inject_non_numeric_amount(condition: str):
    """Return a transform that sets ``min_balance`` to a non-numeric value in matching rows."""
    amount = expr(f"if({condition}, '12k', string(min_balance))")
    return lambda df: df.withColumn("min_balance", amount)


def collect_balance_schema_errors(spark, data_dir):
    report_df = discover_all_jobs()["warehouse_schema_report"](spark, data_dir)
    errors_df = report_df.where("status NOT IN ('ok', 'extra')")
    return errors_df.select("column_name", "status", "n_uncastable").collect()


def test_reordered_columns_are_resolved_by_name(spark, odd_dir, altered):
    input_dir = altered(lambda df: df.select(df.columns[::-1]))

    assert collect_balance_schema_errors(spark, input_dir) == []
    assert_same_rows(
        inputs.load_panel(spark, input_dir), run_statement("current_panel", odd_dir)
    )
