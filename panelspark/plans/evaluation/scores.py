"""Classification metrics and rankings computed from logged model scores."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, row_number

from panelspark.credit import (
    APPLIED,
    CLIENT,
    CREDIT_SPEC,
    GRADE,
    KEYS,
    MONTH,
    has_valid_key,
)
from panelspark.functions.numeric import classify, is_probability
from panelspark.models.base import SCORE
from panelspark.operators import metrics
from panelspark.operators.panel import filter_labelled, get_latest_rows
from panelspark.plans.inputs import get_current_rows, load
from panelspark.runtime import materialize_lookup

MODEL_COL = "model_nr"
MODEL_AND_DATASET = [MODEL_COL, "dataset"]


def load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the score log, keeping rows whose score is a valid probability."""
    return load(spark, data_dir, "score_log").filter(is_probability(SCORE))


def load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_labelled(load_scores(spark, data_dir), CREDIT_SPEC)


def confusion_counts(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Compute the confusion matrix, with precision, recall and F1 for the applicant class.

    A model with no positive predictions has no false positives, so its precision is set to 1.
    """
    scores = load_labelled_scores(spark, data_dir)
    predicted = classify(SCORE, threshold)
    confusion = metrics.confusion_matrix(scores, APPLIED, predicted, MODEL_AND_DATASET)
    return metrics.add_binary_metrics(confusion, undefined_precision=1.0)


def class_report(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Report precision, recall, F1 and support per class. Scores >= ``threshold`` are positive."""
    predicted = classify(SCORE, threshold, inclusive=True)
    scores = load_labelled_scores(spark, data_dir)
    return metrics.classification_report(
        metrics.confusion_matrix(scores, APPLIED, predicted, MODEL_AND_DATASET)
    )


def roc_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per model and dataset."""
    return metrics.roc_auc(
        load_labelled_scores(spark, data_dir), APPLIED, SCORE, MODEL_AND_DATASET
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate nine decision thresholds per model and dataset, and flag the best by macro F1."""
    scores = load_labelled_scores(spark, data_dir)
    return metrics.sweep_thresholds(scores, APPLIED, SCORE, MODEL_AND_DATASET)


def best_model_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select thresholds and the best model on the validation set, and report their test F1."""
    candidates = (
        threshold_sweep(spark, data_dir)
        .filter("dataset IN ('validation', 'test')")
        .groupBy(MODEL_COL, "threshold")
        .agg(
            expr(
                "max(if(dataset = 'validation' AND is_best, macro_f1, NULL)) AS validation_f1"
            ),
            expr("max(if(dataset = 'test', macro_f1, NULL)) AS test_f1"),
        )
        .filter("validation_f1 IS NOT NULL")
    )
    return metrics.mark_best(candidates, "validation_f1", [MODEL_COL])


def score_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate predicted probabilities using log loss, focal loss and Pearson residuals."""
    return metrics.compute_losses(
        load_labelled_scores(spark, data_dir), APPLIED, SCORE, MODEL_AND_DATASET
    )


def top_prospects(spark: SparkSession, data_dir: str, places: int = 100) -> DataFrame:
    """Return the top-scoring clients per model and month, with their risk grade and outcome.

    Only the latest score for each model, client and month is used.
    """
    scores = load_scores(spark, data_dir).filter(has_valid_key())
    rank_window = Window.partitionBy(MODEL_COL, MONTH).orderBy(desc(SCORE), CLIENT)
    top_df = materialize_lookup(
        get_latest_rows(scores, [MODEL_COL, *KEYS], "scored_at", "score_id")
        .select(
            MODEL_COL,
            MONTH,
            row_number().over(rank_window).alias("place"),
            CLIENT,
            SCORE,
        )
        .filter(col("place") <= places)
    )
    matched_df = load(spark, data_dir, "client_months").join(top_df, KEYS, "left_semi")
    return top_df.join(get_current_rows(matched_df), KEYS, "left").select(
        *top_df.columns, APPLIED, GRADE
    )
