"""Test that models recover known structure from synthetic data."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from panelspark import PanelSpec
from panelspark.functions.arrays import znormalize
from panelspark.models import calibration
from panelspark.models.base import make_assembler
from panelspark.models.calibration import (
    IsotonicCalibrator,
    SigmoidCalibrator,
)
from panelspark.models.kshape import KShape
from panelspark.models.mixed import MixedLogit
from tests import brute_force
from tests.comparison import assert_same_rows

SPEC = PanelSpec("e", "t", "y")


def to_spark(spark, pdf: pd.DataFrame):
    return spark.createDataFrame(
        pa.Table.from_pandas(pdf, preserve_index=False)
    ).coalesce(2)


@pytest.fixture(scope="module")
def corner(spark):
    """Return random points in the unit square, labeled positive in the upper-right corner."""
    pdf = pd.DataFrame(np.random.default_rng(0).random((600, 2)), columns=["a", "b"])
    in_corner = pdf.min(axis=1) > 0.6
    pdf = pdf.assign(id=pdf.index, fold=pdf.index % 2, label=in_corner * 1.0)
    return make_assembler(["a", "b"]).transform(to_spark(spark, pdf))


def test_isotonic_task_size_is_bounded(spark, monkeypatch):
    original_pool = calibration._pool_violators

    def pool_with_limit(blocks: pa.Table) -> pa.Table:
        if len(blocks) > 1_000:
            raise MemoryError(f"one task got {len(blocks)} blocks")
        return original_pool(blocks)

    scores = spark.range(100_000).selectExpr(
        "id / 1e5 AS score", "int(pmod(hash(id), 100000) < id) AS label"
    )
    baseline = IsotonicCalibrator().fit(scores)
    monkeypatch.setattr(calibration, "_pool_violators", pool_with_limit)

    assert_same_rows(
        IsotonicCalibrator(range_rows=400).fit(scores).curves, baseline.curves
    )


@pytest.mark.parametrize("kind", ["separable", "narrow", "one_label"])
def test_sigmoid_calibration_matches_brute_force_on_edge_cases(spark, kind):
    rng = np.random.default_rng(5)
    uniform = rng.random(9_000)
    scores = np.append(0.5 + uniform[1:] * 1e-4, 0.51) if kind == "narrow" else uniform
    labels = {
        "separable": scores > 0.7,
        "narrow": np.append(rng.random(8_999) < uniform[1:], True),
        "one_label": scores < 0,
    }[kind]
    pdf = pd.DataFrame({"score": scores, "label": labels * 1})
    df = to_spark(spark, pdf)
    actual = SigmoidCalibrator().fit(df).transform(df).toPandas()

    expected = brute_force.platt_curve(pdf, actual["score"].to_numpy())
    np.testing.assert_allclose(actual["calibrated"], expected, rtol=1e-3, atol=1e-6)


def test_kshape_recovers_shifted_and_scaled_shapes(spark):
    rng = np.random.default_rng(2)
    shapes = [[1], [1, 1, 1, 1, 1, 1, 1, 1], [1, -1, 1, -1, 1, -1]]
    series = [
        np.roll(np.pad(shape, (0, 32 - len(shape))), rng.integers(4, 20))
        * rng.uniform(1, 9)
        + rng.normal(0, 0.02, 32)
        for shape in shapes * 40
    ]
    pdf = pd.DataFrame({"kind": [0, 1, 2] * 40 + [3], "raw": [*series, np.zeros(32)]})
    df = to_spark(spark, pdf).withColumn("scaled", znormalize("raw"))
    actual = KShape("scaled").fit(df).transform(df).toPandas()
    varying = actual.query("kind < 3")

    assert (
        varying.groupby(["kind", "cluster"]).ngroups
        == varying["cluster"].nunique()
        == 3
    )
    assert actual.query("kind == 3")[["cluster", "distance"]].values.tolist() == [
        [0, 1]
    ]


def test_mixed_model_recovers_slopes_and_variances(spark):
    rng = np.random.default_rng(3)
    entity_effects = rng.normal(0, 1.2, 1_500)
    period_effects = rng.normal(0, 0.4, 24)
    entity, period = np.divmod(np.arange(1_500 * 24), 24)
    x = rng.normal(size=len(entity))
    prob = brute_force.sigmoid(
        -3 + 0.7 * x + entity_effects[entity] + period_effects[period]
    )
    pdf = pd.DataFrame({"e": entity, "t": period, "x": x, "y": rng.binomial(1, prob)})
    model = MixedLogit(SPEC, ["x"]).fit(to_spark(spark, pdf))

    assert model.converged
    assert model.intercept == pytest.approx(-3 + period_effects.mean(), abs=0.12)
    assert model.slopes["x"] == pytest.approx(0.7, abs=0.06)
    # Entity effects add little to a slope's standard error when its feature varies within entities.
    min_std_error = (prob * (1 - prob) * x**2).sum() ** -0.5
    assert min_std_error < model.standard_errors["x"] < 1.3 * min_std_error
    assert model.entity_variance == pytest.approx(entity_effects.var(), rel=0.12)
    assert model.period_variance == pytest.approx(period_effects.var(), rel=0.3)
    unseen_df = to_spark(spark, pd.DataFrame({"e": [-1], "t": [-1], "x": [0.0]}))
    score = model.transform(unseen_df).first().score
    assert score == pytest.approx(brute_force.sigmoid(model.intercept))


def test_mixed_model_fits_thousands_of_periods(spark):
    rng = np.random.default_rng(6)
    entity = np.arange(60_000) // 40
    period = rng.integers(0, 1_500, 60_000)
    x, entity_effects, period_effects = rng.normal(size=60_000), *rng.normal(
        size=(2, 1_500)
    )
    prob = brute_force.sigmoid(
        -1 + 0.7 * x + entity_effects[entity] + 0.6 * period_effects[period]
    )
    pdf = pd.DataFrame({"e": entity, "t": period, "x": x, "y": rng.binomial(1, prob)})
    model = MixedLogit(SPEC, ["x", "constant"]).fit(
        to_spark(spark, pdf.assign(constant=0.0))
    )

    assert model.converged and model.slopes["x"] == pytest.approx(0.7, abs=0.05)
    assert model.period_variance == pytest.approx(0.36, rel=0.15)
    assert model.coefficient_table().collect()[2][2:] == (None, None, None)
