"""Train individual classifiers on the monthly measures and score every labelled client-month."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit

from panelspark.credit import (
    APPLIED,
    CLIENT,
    CREDIT_SPEC,
    KEYS,
    MEASURE_COLUMNS,
    SEED,
    TEST_FRACTION,
    TEST_START,
    TOTAL_COUNT,
)
from panelspark.models.adaboost import DISCRETE, REAL, AdaBoost
from panelspark.models.bagging import balanced_forest, undersampled_ensemble
from panelspark.models.base import (
    FEATURES,
    SCORE,
    fit_preprocessor,
    select_training_columns,
)
from panelspark.models.histogram_trees import fit_estimators
from panelspark.models.linear import LogisticClassifier
from panelspark.models.trees import (
    LEAF,
    MAX_DEPTH,
    BoostedTrees,
    DecisionTree,
    RandomForest,
)
from panelspark.models.tuning import (
    Family,
    Fold,
    best_trial,
    grid_search,
    split_folds,
    trial_table,
)
from panelspark.operators.metrics import CONFUSION_COLUMNS
from panelspark.operators.sampling import (
    SPLIT_COL,
    TEST,
    TRAIN,
    group_folds,
    filter_split,
    split_by_period,
    split_entities,
)
from panelspark.plans.inputs import load_labelled_panel
from panelspark.plans.training.families import APPLICANT_WEIGHT, FOLDS
from panelspark.runtime import cached, checkpoint, run_concurrently
from panelspark.sources.artifacts import open_run
from panelspark.sources.registry import load_model, save_model

ROW_COLUMNS = [*KEYS, APPLIED, SPLIT_COL]
BOOSTING_GRID = {"learning_rate": [0.05, 0.1], "min_leaf_weight": [1, 5]}


def _split_by_client(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    panel = load_labelled_panel(spark, data_dir)
    return checkpoint(split_entities(panel, CREDIT_SPEC, TEST_FRACTION, seed))


def _fit_pipelines(
    train_df: DataFrame,
    classifiers: Sequence[Estimator],
    feature_cols: Sequence[str] = MEASURE_COLUMNS,
) -> list[PipelineModel]:
    """Fit one pipeline per classifier: imputation with the training medians, then the model."""
    preprocessor = fit_preprocessor(train_df, feature_cols)
    features_df = select_training_columns(
        preprocessor.transform(train_df), APPLIED, *KEYS
    )
    with cached(features_df, eager=False) as cached_df:
        models = fit_estimators(classifiers, cached_df)
    return [PipelineModel([*preprocessor.stages, model]) for model in models]


def _fit_pipeline(
    rows: DataFrame,
    classifier: Estimator,
    feature_cols: Sequence[str] = MEASURE_COLUMNS,
) -> PipelineModel:
    return _fit_pipelines(filter_split(rows, TRAIN), [classifier], feature_cols)[0]


def weighted_tree_model(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Fit a class-weighted decision tree, limited to eight leaves for interpretability."""
    rows = _split_by_client(spark, data_dir, seed)
    model = _fit_pipeline(rows, DecisionTree(depth=3, positive_weight=20, seed=seed))
    return model.transform(rows).select(*ROW_COLUMNS, LEAF, SCORE)


def random_forest_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    trees: int = 300,
    depth: int = MAX_DEPTH,
    features_per_split: str = "sqrt",
    bootstrap: bool = True,
    seed: int = SEED,
) -> DataFrame:
    """Fit and save a class-balanced random forest, then score with the reloaded model."""
    run = open_run(spark, "random_forest_model", output_dir, run_id)
    rows = _split_by_client(spark, data_dir, seed)
    model = _fit_pipeline(
        rows, RandomForest(trees, depth, features_per_split, bootstrap, seed=seed)
    )
    reloaded_model = load_model(save_model(run, "random_forest", model))
    return reloaded_model.transform(rows).select(*ROW_COLUMNS, SCORE)


def boosted_trees_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    iterations: int = 300,
    depth: int = MAX_DEPTH,
    seed: int = SEED,
) -> DataFrame:
    """Fit and save boosted trees with upweighted positives, then score with the reloaded model."""
    run = open_run(spark, "boosted_trees_model", output_dir, run_id)
    rows = _split_by_client(spark, data_dir, seed)
    model = _fit_pipeline(
        rows,
        BoostedTrees(iterations, depth, positive_weight=APPLICANT_WEIGHT, seed=seed),
    )
    reloaded_model = load_model(save_model(run, "boosted_trees", model))
    return reloaded_model.transform(rows).select(*ROW_COLUMNS, SCORE)


def adaptive_boosting_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    iterations: int = 300,
    seed: int = SEED,
) -> DataFrame:
    """Fit and save discrete and real AdaBoost, then score with the reloaded models."""
    run = open_run(spark, "adaptive_boosting_model", output_dir, run_id)
    rows = _split_by_client(spark, data_dir, seed)
    variants = {"discrete": DISCRETE, "real": REAL}
    boosters = [
        AdaBoost(iterations, algorithm=algorithm, seed=seed)
        for algorithm in variants.values()
    ]
    for name, model in zip(
        variants, _fit_pipelines(filter_split(rows, TRAIN), boosters), strict=True
    ):
        reloaded_model = load_model(save_model(run, f"adaptive_boosting_{name}", model))
        rows = (
            reloaded_model.transform(rows)
            .withColumnRenamed(SCORE, f"score_{name}")
            .drop(FEATURES)
        )
    return rows.select(*ROW_COLUMNS, "score_discrete", "score_real")


def undersampled_ensemble_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    iterations: int = 50,
    depth: int = 1,
    seed: int = SEED,
) -> DataFrame:
    """Fit and save an undersampled ensemble, then score with the reloaded model.

    The ensemble averages ten boosted models, each trained on a class-balanced sample.
    """
    run = open_run(spark, "undersampled_ensemble_model", output_dir, run_id)
    rows = _split_by_client(spark, data_dir, seed)
    model = _fit_pipeline(
        rows, undersampled_ensemble(KEYS, 10, iterations, depth, seed)
    )
    reloaded_model = load_model(save_model(run, "undersampled_ensemble", model))
    return reloaded_model.transform(rows).selectExpr(
        *ROW_COLUMNS, "member_scores AS bag_scores", SCORE
    )


def balanced_forest_model(
    spark: SparkSession,
    data_dir: str,
    trees: int = 300,
    depth: int = MAX_DEPTH,
    seed: int = SEED,
) -> DataFrame:
    """Fit a random forest using class-balanced samples per tree instead of class weights."""
    rows = _split_by_client(spark, data_dir, seed)
    model = _fit_pipeline(rows, balanced_forest(KEYS, trees, depth, seed=seed))
    return model.transform(rows).select(*ROW_COLUMNS, SCORE)


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced logistic regression baseline on the months before the test period."""
    panel = load_labelled_panel(spark, data_dir)
    rows = checkpoint(split_by_period(panel, CREDIT_SPEC, {TEST: TEST_START}))
    model = _fit_pipeline(
        rows,
        LogisticClassifier(),
        [name for name in MEASURE_COLUMNS if name != TOTAL_COUNT],
    )
    return model.transform(rows).select(*ROW_COLUMNS, SCORE)


def _impute_fold(fold: Fold) -> Fold:
    """Impute both splits of a fold with its training medians and assemble the feature vectors."""
    preprocessor = fit_preprocessor(fold.train, MEASURE_COLUMNS)
    return Fold(
        *(
            select_training_columns(preprocessor.transform(split_df), APPLIED)
            for split_df in fold
        )
    )


def grouped_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    grid: Mapping[str, Sequence] = BOOSTING_GRID,
    iterations: int = 300,
    depth: int = MAX_DEPTH,
    seed: int = SEED,
) -> DataFrame:
    """Grid-search boosted-tree hyperparameters using cross-validation grouped by client.

    The best model is refitted on all labelled rows and saved. Returns the per-fold results.
    """
    rows = checkpoint(
        group_folds(load_labelled_panel(spark, data_dir), CLIENT, FOLDS, seed)
    )
    build_estimator = partial(
        BoostedTrees, iterations, depth, positive_weight=APPLICANT_WEIGHT, seed=seed
    )
    family = Family("weighted_boosting", build_estimator, grid)
    folds = split_folds(rows, FOLDS)
    trials = grid_search(
        family, run_concurrently(spark, [partial(_impute_fold, fold) for fold in folds])
    )
    best = best_trial(trials)
    (best_model,) = _fit_pipelines(rows, [build_estimator(**best.setting)])
    save_model(
        open_run(spark, "grouped_grid_search", output_dir, run_id), "best", best_model
    )

    n_rows = sum(
        result.tp + result.fp + result.fn + result.tn for result in best.results
    )
    parsed_params = from_json("params", "learning_rate double, min_leaf_weight int")
    return (
        trial_table(spark, trials)
        .withColumns({"setting": parsed_params, "n_rows": lit(n_rows).cast("long")})
        .select(
            "setting.*",
            "fold",
            *CONFUSION_COLUMNS,
            "f1",
            "mean_f1",
            "is_best",
            "n_rows",
        )
    )
