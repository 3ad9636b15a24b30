"""Tests that the backtest scans the warehouse once and is point-in-time correct at each cutoff."""

from datetime import datetime

from panelspark.credit import MEASURE_COLUMNS, TABLE_SCHEMAS
from panelspark.plans.studies import backtest
from panelspark.runtime import create_local_df

# Synthetic record versions for one client: (yearmonth, label, load_seq, load month).
VERSIONS = [
    (201501, None, 1, 2),
    (201501, 0, 2, 2),
    (201501, 0, 2, 2),
    (201501, None, 8, 4),
    (201502, 0, 7, 3),
    (201502, None, 3, 5),
    (201503, 0, 4, 4),
    (201504, 0, 5, 5),
    (201505, 0, 6, 5),
    (201505, 1, 9, 8),
    (201506, 0, 10, 7),
    (201513, 0, 11, 2),
]


def test_all_cutoffs_share_one_warehouse_scan(spark, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    schema = TABLE_SCHEMAS["client_months"]
    rows = [
        (
            1,
            month,
            label,
            0,
            *[1] * len(MEASURE_COLUMNS),
            load_seq,
            datetime(2015, load_month, 2),
        )
        for month, label, load_seq, load_month in VERSIONS
    ]
    warehouse_df = (
        create_local_df(spark, rows, schema).coalesce(1).mapInArrow(count_rows, schema)
    )
    monkeypatch.setattr(backtest, "load", lambda *_: warehouse_df)
    scored_df = backtest.walk_forward_backtest(
        spark, "", cutoffs=[201503, 201505, 201506]
    )
    actual = scored_df.select(
        "yearmonth", "credit_application", "cutoff", "n_train"
    ).collect()

    assert sorted(actual) == [
        (201503, 0, 201503, 1),
        (201504, 0, 201503, 1),
        (201505, 1, 201505, 2),
        (201506, 0, 201506, 4),
    ]
    assert rows_read.value == len(VERSIONS)
