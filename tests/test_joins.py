import pytest

from panelspark import PanelSpec
from panelspark.operators.profiling import entity_profile
from tests.comparison import assert_same_rows

SPEC = PanelSpec("e", "t", "y")


def test_hot_key_handling_does_not_change_entity_profile(spark):
    df = spark.range(600).selectExpr(
        "if(id % 3 = 0, 0, id % 50) AS e",
        "int(id = 7) AS y",
        "id * id AS x",
        "double(NULL) AS z",
    )
    assert_same_rows(
        entity_profile(df, SPEC, ["x", "z"], 40), entity_profile(df, SPEC, ["x", "z"])
    )
