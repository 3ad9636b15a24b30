"""Calibration diagnostics and recalibration for logged model scores."""

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from panelspark.credit import APPLIED, CREDIT_SPEC
from panelspark.models.base import SCORE
from panelspark.models.calibration import IsotonicCalibrator, SigmoidCalibrator
from panelspark.operators import distributions
from panelspark.operators.metrics import calibration_curve
from panelspark.operators.panel import filter_labelled
from panelspark.operators.smoothing import loess_curve
from panelspark.plans.evaluation.scores import (
    MODEL_COL,
    MODEL_AND_DATASET,
    load_labelled_scores,
    load_scores,
)


def calibration_bins(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Compare the mean score with the observed application rate in each bin."""
    scores = load_labelled_scores(spark, data_dir)
    return calibration_curve(scores, APPLIED, SCORE, bins, MODEL_AND_DATASET)


def outcome_smoother(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a LOESS curve of outcome against score, giving a smooth calibration curve per model."""
    return loess_curve(
        load_labelled_scores(spark, data_dir), SCORE, APPLIED, [MODEL_COL]
    )


def score_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Count each model's scores in equal-width bins, including unlabelled rows."""
    return distributions.score_histogram(
        load_scores(spark, data_dir), SCORE, bins, [MODEL_COL]
    )


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's score density for months with and without an application."""
    scores = load_labelled_scores(spark, data_dir)
    return distributions.kernel_density(scores, [SCORE], [MODEL_COL, APPLIED]).drop(
        "measure"
    )


def _recalibrate_scores(scores: DataFrame, calibrator: Estimator) -> DataFrame:
    model = calibrator.fit(
        filter_labelled(scores, CREDIT_SPEC).filter("dataset = 'validation'")
    )
    return model.transform(
        scores.filter("dataset = 'test'").select("score_id", MODEL_COL, SCORE)
    )


def sigmoid_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate each model's test scores with a sigmoid fitted on its validation scores."""
    return _recalibrate_scores(
        load_scores(spark, data_dir), SigmoidCalibrator(APPLIED, [MODEL_COL])
    )


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate each model's test scores with isotonic regression on its validation scores."""
    return _recalibrate_scores(
        load_scores(spark, data_dir), IsotonicCalibrator(APPLIED, [MODEL_COL])
    )
