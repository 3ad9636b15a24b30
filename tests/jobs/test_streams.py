"""Tests that streaming matches batch results despite arrival order, restarts and batch replays."""

import random
import shutil
from functools import partial
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from panelspark.plans.catalog import discover_all_jobs
from panelspark.plans.inputs import load_panel
from panelspark.runtime import checkpoint
from panelspark.streaming import runner, scoring, upsert
from tests.comparison import assert_same_rows, run_statement
from tests.jobs.conftest import write_upload_files


def start_and_fail_before_commit(stream, handle_batch, *options):
    def write_then_fail(batch_df, batch_id):
        handle_batch(batch_df, batch_id)
        raise RuntimeError("stopped after writing")

    return runner.start_stream(stream, write_then_fail, *options)


def test_landing_files_are_scored_exactly_once_after_restart(
    spark, odd_dir, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    job = partial(
        discover_all_jobs()["csv_folder_scoring"],
        spark,
        odd_dir,
        str(landing_dir),
        output_dir,
    )

    write_upload_files(odd_dir, landing_dir, lambda _: False)
    assert job().isEmpty()
    write_upload_files(odd_dir, landing_dir, lambda upload_id: upload_id % 2 == 0)
    job()
    write_upload_files(odd_dir, landing_dir)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(scoring, "start_stream", start_and_fail_before_commit)
        job()

    assert_same_rows(job(), run_statement("csv_folder_scoring", odd_dir))


def test_batch_mode_overwrites_previous_output(spark, odd_dir, tmp_path):
    job = partial(
        discover_all_jobs()["csv_folder_scoring"],
        spark,
        odd_dir,
        output_dir=str(tmp_path),
    )
    landing_dir = write_upload_files(odd_dir, tmp_path / "inbox")
    job(landing_dir, stream=False)
    # This file is deliberately malformed.
    Path(landing_dir, "a+b 100%.csv").write_bytes(b"no header\n\xff\x00")

    assert_same_rows(
        job(landing_dir, stream=False), run_statement("csv_folder_scoring", odd_dir)
    )
    quarantined = pd.read_parquet(tmp_path / "quarantine").set_index("source_file")
    assert quarantined.loc["a+b 100%.csv", ["line_no", "reason"]].tolist() == [
        2,
        "header",
    ]


def test_backlog_is_processed_in_bounded_micro_batches(
    spark, odd_dir, tmp_path, monkeypatch
):
    table = pq.read_table(Path(odd_dir, "client_months.parquet"))
    source_dir = tmp_path / "client_months.parquet"
    source_dir.mkdir()
    for part in range(3):
        pq.write_table(table[part::3], source_dir / f"{part}.parquet")
    monkeypatch.setattr(runner, "MAX_BATCH_BYTES", 1)

    panel_df = discover_all_jobs()["panel_upsert_stream"](
        spark, str(tmp_path), str(tmp_path / "output")
    )

    assert len(list((tmp_path / "output" / "quarantine").glob("batch_id=*"))) == 3
    assert_same_rows(panel_df, run_statement("panel_upsert_stream", odd_dir))
