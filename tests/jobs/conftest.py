"""Helpers for running jobs end to end, each at most once per input directory."""

import inspect
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

RUN_ID = "first"

# One fit per model family. Hyperparameter tuning is tested on the narrow table of
# ``model_search_stage``.
UNTUNED_GRIDS = {
    "weighted_boosting": {"iterations": [5], "depth": [3]},
    "undersampled_ensemble": {"bags": [3], "iterations": [2], "depth": [2]},
    "random_forest": {"trees": [20], "depth": [6]},
    "balanced_boosting": {"iterations": [5], "depth": [3]},
    "adaptive_boosting": {"iterations": [3], "learning_rate": [0.5]},
}


def write_upload_files(
    data_dir: str, landing_dir: Path, id_filter=lambda upload_id: True
) -> str:
    """Write each non-null upload that passes ``id_filter`` to ``<upload_id>.csv``."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    for upload in pq.read_table(f"{data_dir}/upload_files.parquet").to_pylist():
        if upload["body"] is not None and id_filter(upload["upload_id"]):
            (landing_dir / f"{upload['upload_id']}.csv").write_bytes(
                upload["body"].encode()
            )
    return str(landing_dir)


@dataclass
class JobResult:
    """A job's result table and its output directory."""

    table: pa.Table
    folder: Path

    @cached_property
    def rows(self) -> pd.DataFrame:
        return self.table.to_pandas()

    def path(self, name: str) -> Path:
        return self.folder / f"run_id={RUN_ID}" / name

    def stored(self, name: str) -> pd.DataFrame:
        return pd.read_parquet(self.path(name))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
