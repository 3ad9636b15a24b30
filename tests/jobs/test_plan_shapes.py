"""Tests for the physical plan properties that jobs need in order to scale."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from panelspark.plans.catalog import discover_all_jobs
from tests.comparison import run_statement


@pytest.fixture
def plan_of(spark, tiny_dir):
    def explain(name: str) -> str:
        with redirect_stdout(StringIO()) as stdout:
            discover_all_jobs()[name](spark, tiny_dir).explain("formatted")
        return stdout.getvalue()

    return explain


def get_plan_operators(plan: str) -> list[str]:
    """Return the plan's operator names in data flow order."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name", ["rolling_features", "application_recency", "lag_trailing_features"]
)
def test_history_features_add_one_shuffle_and_one_sort_to_panel_plan(plan_of, name):
    operators = get_plan_operators(plan_of(name))

    assert (operators.count("Exchange"), operators.count("Sort")) == (2, 1)
    assert not [op for op in operators if "Python" in op or "Arrow" in op]


def test_deduplication_uses_partial_aggregation_before_shuffle(plan_of):
    operators = get_plan_operators(plan_of("monthly_application_rate"))
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"


def test_scan_uses_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("monthly_application_rate")

    assert (
        "struct<client_nr:bigint,yearmonth:int,credit_application:int,load_seq:bigint>"
        in plan
    )
    filters = re.search(r"PushedFilters: .*", plan)[0]
    assert (
        "IsNotNull(client_nr)" in filters and "GreaterThanOrEqual(yearmonth" in filters
    )


@pytest.mark.parametrize(
    "name", ["client_split", "stratified_folds", "balanced_undersample"]
)
def test_random_sampling_does_not_shuffle(plan_of, name):
    assert "Exchange" not in get_plan_operators(plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "roc_area",
        "monthly_drift",
        "nearest_donor_grades",
        "measure_density",
        "row_correlations",
    ],
)
def test_order_based_jobs_avoid_cross_joins_and_single_partition(plan_of, name):
    plan = plan_of(name)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|SinglePartition", plan
    )


def test_correlation_matrix_scans_once_without_exploding_rows(plan_of):
    operators = get_plan_operators(plan_of("row_correlations"))
    assert (operators.count("Scan"), operators.count("Generate")) == (1, 0)


def test_exact_drift_uses_no_python_udfs(plan_of):
    assert not re.search("Python|Pandas|Arrow", plan_of("monthly_drift"))


@pytest.mark.parametrize(
    ("name", "most_shuffles", "most_scans"),
    [("nearest_donor_grades", 3, 3), ("client_profiles", 1, 3)],
)
def test_full_panel_shuffles_and_scans_are_bounded(
    spark, sample_dir, name, most_shuffles, most_scans
):
    sc = spark.sparkContext
    tracker = sc.statusTracker()
    scala_sc = sc._jsc.sc()
    sc.setLocalProperty("spark.jobGroup.id", name)
    discover_all_jobs()[name](spark, sample_dir).write.format("noop").mode(
        "overwrite"
    ).save()
    sc.setLocalProperty("spark.jobGroup.id", None)
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(name))
    stage_ids = filter(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    )
    stages = [scala_sc.statusStore().lastStageAttempt(stage) for stage in stage_ids]
    n_rows = run_statement("current_panel", sample_dir).num_rows

    def count_panel_sized(counts) -> int:
        return sum(0.7 * n_rows < count < 1.3 * n_rows for count in counts)

    assert (
        1
        <= count_panel_sized(stage.shuffleWriteRecords() for stage in stages)
        <= most_shuffles
    )
    assert (
        not most_scans
        or count_panel_sized(stage.inputRecords() for stage in stages) <= most_scans
    )
