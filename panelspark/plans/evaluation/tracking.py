"""Experiment tracking, model quality gates and daily score monitoring."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, max_by, struct, when, year

from panelspark.credit import APPLIED
from panelspark.functions.numeric import classify
from panelspark.functions.text import normalized_name
from panelspark.models.base import SCORE
from panelspark.operators.metrics import (
    confusion_matrix,
    apply_quality_gate,
    weighted_metrics,
)
from panelspark.plans.evaluation.scores import MODEL_AND_DATASET, load_labelled_scores
from panelspark.plans.inputs import load, load_stream
from panelspark.sources.artifacts import open_run, resolve_output_dir
from panelspark.sources.metric_log import append_report
from panelspark.sources.versions import KeyedTable
from panelspark.streaming.monitor import DAILY_KEYS, daily_figures, monitor_stream


def metric_tracking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Log accuracy and support-weighted metrics per model and dataset; return the new entries."""
    scores = load_labelled_scores(spark, data_dir)
    predicted = classify(SCORE, threshold)
    confusion = confusion_matrix(scores, APPLIED, predicted, MODEL_AND_DATASET)
    metrics_df = weighted_metrics(confusion.withColumn("threshold", lit(threshold)))
    run = open_run(spark, "metric_tracking", output_dir, run_id)
    logged_df = append_report(run, "evaluation", metrics_df)
    return logged_df.select(*MODEL_AND_DATASET, "metric", "threshold", "metric_value")


def _latest_final_accuracy(dataset: str) -> Column:
    is_final_accuracy = expr(
        "stage = 'final' AND metric = 'accuracy' AND metric_value IS NOT NULL"
    ) & (normalized_name("dataset") == dataset)
    sort_key = when(is_final_accuracy, struct("logged_at", "entry_id"))
    return max_by("metric_value", sort_key).alias(f"{dataset}_score")


def run_quality_gate(
    spark: SparkSession, data_dir: str, min_score: float = 0.6, max_gap: float = 0.05
) -> DataFrame:
    """Check each logged run's test accuracy and train/test gap against the given thresholds."""
    runs = load(spark, data_dir, "run_metrics").groupBy("run_id")
    scores = runs.agg(_latest_final_accuracy("train"), _latest_final_accuracy("test"))
    return apply_quality_gate(scores, min_score, max_gap)


def score_monitor_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the stored daily metrics per model with scores that arrived since the last run."""
    output_path = resolve_output_dir(spark, "score_monitor_stream", output_dir)
    daily_metrics = daily_figures(load_stream(spark, data_dir, "score_log"), APPLIED)
    month = 100 * year("scored_on") + F.month("scored_on")
    table = KeyedTable(
        spark, f"{output_path}/daily_figures", daily_metrics.schema, DAILY_KEYS, month
    )
    monitor_stream(daily_metrics, table, output_path, interval).awaitTermination()
    return table.read()
