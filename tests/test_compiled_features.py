"""Tests that wide feature tables use compiled code even if the session does not set hugeMethodLimit."""

import pytest
from pyspark.sql import DataFrameWriter

from panelspark.sources.tables import write_features

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


@pytest.fixture
def session(spark):
    original_limit = spark.conf.get(HUGE_METHOD_LIMIT_KEY, None)
    spark.conf.unset(HUGE_METHOD_LIMIT_KEY)
    yield spark
    if original_limit is not None:
        spark.conf.set(HUGE_METHOD_LIMIT_KEY, original_limit)


def test_write_features_temporarily_sets_huge_method_limit(
    session, tmp_path, monkeypatch
):
    original_parquet = DataFrameWriter.parquet
    observed_limits = []

    def parquet_spy(*args, **kwargs):
        observed_limits.append(session.conf.get(HUGE_METHOD_LIMIT_KEY))
        original_parquet(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)

    assert write_features(session.range(3), str(tmp_path / "features")).count() == 3
    assert (
        observed_limits == ["8000"]
        and session.conf.get(HUGE_METHOD_LIMIT_KEY, None) is None
    )
