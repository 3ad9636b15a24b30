import pytest
from pyspark.sql.functions import expr

from panelspark import PanelSpec
from panelspark.operators import sampling
from tests.comparison import assert_same_rows

SPEC = PanelSpec("e", "t", "y")

SAMPLERS = {
    "rows": lambda df, seed: sampling.split_rows(df, SPEC.keys, 0.2, seed),
    "entities": lambda df, seed: sampling.split_entities(df, SPEC, 0.2, seed),
    "stratified": lambda df, seed: sampling.split_entities_stratified(
        df, SPEC, 0.2, seed
    ),
    "group_folds": lambda df, seed: sampling.group_folds(df, "e", 3, seed),
    "stratified_folds": lambda df, seed: sampling.stratified_folds(
        df, SPEC.keys, "y", 3, seed
    ),
    "undersample": lambda df, seed: df.filter(
        *sampling.balanced_sample_filters(df, SPEC.keys, "y", 1, seed)
    ),
}


@pytest.fixture
def panel(spark):
    return spark.range(400).selectExpr(
        "id div 4 AS e", "id % 4 AS t", "int(id % 27 = 0) AS y"
    )


@pytest.mark.parametrize("name", SAMPLERS)
def test_sampling_depends_on_seed_but_not_partitioning(panel, name):
    sampled_df = SAMPLERS[name](panel, 1)

    assert_same_rows(
        SAMPLERS[name](panel.repartition(5).sortWithinPartitions("t"), 1), sampled_df
    )
    assert sorted(SAMPLERS[name](panel, 2).collect()) != sorted(sampled_df.collect())


def test_integer_split_sizes_are_not_rounded_up(panel):
    splits_df = sampling.stratified_entity_splits(
        panel, SPEC, {"test": 0.2, "validation": 0.1}, 1
    )
    positive_counts = dict(
        splits_df.filter("ever_positive").groupBy("side").count().collect()
    )
    assert positive_counts == {"test": 3, "validation": 2, "train": 10}


def test_bagging_samples_are_balanced_and_distinct(panel):
    filters = sampling.balanced_sample_filters(panel, SPEC.keys, "y", 3, 1)
    bags = [panel.filter(condition).collect() for condition in filters]

    assert [(len(bag), sum(row.y for row in bag)) for bag in bags] == [(30, 15)] * 3
    assert len(set(map(frozenset, bags))) == 3


@pytest.mark.parametrize(
    ("label", "kept"), [("0", 0), ("int(t < 2)", 400), ("int(t > 0)", 200)]
)
def test_undersampling_handles_single_class_balanced_and_majority_positive(
    panel, label, kept
):
    relabelled_df = panel.withColumn("y", expr(label))
    (sample_filter,) = sampling.balanced_sample_filters(
        relabelled_df, SPEC.keys, "y", 1, 1
    )
    assert relabelled_df.filter(sample_filter).count() == kept


def test_rows_get_distinct_folds_when_fewer_rows_than_folds(panel):
    folds_df = sampling.stratified_folds(
        panel.filter("e = 1 AND t < 2"), SPEC.keys, "y", 3, 1
    )
    assert len({row.fold for row in folds_df.collect()}) == 2
