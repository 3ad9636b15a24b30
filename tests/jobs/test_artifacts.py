"""Tests for job output artifacts and idempotent reruns."""

import shutil
from datetime import datetime
from pathlib import Path

import pandas as pd
import pytest
from panelspark.plans.evaluation.tracking import metric_tracking
from panelspark.plans.features.history import feature_refresh
from panelspark.plans.inputs import load, load_panel
from panelspark.plans.warehouse.exports import warehouse_table_load
from tests.brute_force import roc_area
from tests.comparison import assert_same_rows, run_statement
from tests.odd_tables import write_table


def read_csv_files(directory: Path) -> pd.DataFrame:
    parts = [pd.read_csv(part) for part in sorted(directory.glob("*.csv"))]
    return pd.concat([part for part in parts if len(part)], ignore_index=True)


def test_incremental_refresh_resumes_from_last_processed_load(spark, tmp_path):
    table_dir = tmp_path / "client_months.parquet"
    output_dir = tmp_path / "output"
    table_dir.mkdir()
    for month in (1, 2, 3, 4):
        row = [
            1,
            201600 + month,
            0,
            0,
            *[month] * 8,
            month,
            datetime(2016, month + 1, 1),
        ]
        write_table(table_dir / f"{month}.parquet", "client_months", [row])
        features_df = feature_refresh(
            spark, str(tmp_path), str(output_dir), built_until="2016-02-15"
        )
    rewritten = sorted(
        path.name for path in max(output_dir.glob("features/*")).glob("part=*")
    )

    assert rewritten == ["part=201603", "part=201604"]
    assert_same_rows(features_df, run_statement("feature_refresh", str(tmp_path)))
