"""Test operators and stages on panels with string entity keys, date periods and long format."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import median

from panelspark import PanelSpec
from panelspark.features.recipe import PanelFeatures, FeatureConfig
from panelspark.models.mixed import MixedLogit
from panelspark.operators.history import add_history
from panelspark.operators.profiling import entity_profile
from panelspark.operators.reshape import distinct_periods, series_matrix
from tests.comparison import assert_same_rows

SHOP_SPEC = PanelSpec(entity="shop", time="day", label="sold_out")


@pytest.fixture(scope="module")
def shops(spark):
    return spark.range(120).selectExpr(
        "concat('shop ', id div 10) AS shop",
        "date_add(DATE '2024-01-01', int(id % 10)) AS day",
        "int(id % 7 = 0) AS sold_out",
        "id % 3 AS refills",
        "if(id % 11 = 0, NULL, id * id % 97) AS sales",
        "if(id < 20, NULL, double(id div 30)) AS stars",
    )


def test_saved_feature_pipeline_matches_fit_transform(shops, tmp_path):
    config = FeatureConfig(
        spec=SHOP_SPEC,
        measures=["sales", "stars"],
        logged=["sales"],
        capped=["sales"],
        ratios={"sales_per_star": ("sales", "stars")},
        signed=[],
        grade="stars",
        grade_similarity="sales",
        grade_products=["sales"],
        grade_labels=["few", "many"],
        event_count="refills",
        recency_name="recently_sold_out",
        recent_count_name="recent_refills",
    )
    model, features_df = PanelFeatures(config).fit_transform(shops)
    PipelineModel([model]).save(str(tmp_path / "recipe"))
    expected = features_df.toArrow()

    assert expected.num_rows == 120 and not any(
        column.null_count for column in expected.columns
    )
    assert_same_rows(
        PipelineModel.load(str(tmp_path / "recipe")).transform(shops), expected
    )


def test_history_is_computed_per_series_in_long_format(shops):
    long_df = shops.unpivot(SHOP_SPEC.keys, ["sales", "stars"], "measure", "x")
    long_spec = PanelSpec("shop", "day", "sold_out", series="measure")
    actual = (
        add_history(long_df, long_spec, ["x"])
        .filter("measure = 'stars'")
        .drop("measure")
    )

    assert_same_rows(
        actual,
        add_history(shops.selectExpr(*SHOP_SPEC.keys, "stars AS x"), SHOP_SPEC, ["x"]),
    )


def test_medians_are_exact_for_hot_string_keys(shops):
    actual = entity_profile(shops, SHOP_SPEC, ["sales"], hot_rows=2).select(
        "shop", "sales_median"
    )
    assert_same_rows(
        actual, shops.groupBy("shop").agg(median("sales").alias("sales_median"))
    )


def test_series_matrix_aligns_to_date_periods(shops):
    matrix = series_matrix(
        shops.filter("refills > 0"),
        SHOP_SPEC,
        ["refills"],
        distinct_periods(shops, SHOP_SPEC),
    )
    assert matrix.filter("shop = 'shop 0'").first().refills == [0, 1, 2] * 3 + [0]


def test_mixed_model_supports_string_entities_and_date_periods(shops):
    scored_df = (
        MixedLogit(SHOP_SPEC, ["refills"], max_iterations=3).fit(shops).transform(shops)
    )
    assert scored_df.filter("score > 0 AND score < 1").count() == 120
