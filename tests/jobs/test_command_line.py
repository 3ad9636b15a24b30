import pandas as pd
import pytest

from panelspark.__main__ import main
from panelspark.plans import inputs
from panelspark.plans.catalog import discover_jobs


def test_passes_options_to_job_and_writes_result(spark, odd_dir, tmp_path):
    options = [f"output_dir={tmp_path}", "run_id=2016", "threshold=0.25"]
    main(["metric_tracking", odd_dir, *options, "--result", str(tmp_path / "result")])

    assert set(pd.read_parquet(tmp_path / "result")["threshold"]) == {0.25}
    assert (tmp_path / "metric_log" / "run_id=2016").exists()


def test_rejects_unknown_option(odd_dir):
    with pytest.raises(SystemExit, match="no option 'bins'"):
        main(["null_profile", odd_dir, "bins=3"])


def test_job_discovery_excludes_input_helpers():
    assert discover_jobs(inputs) == {}
