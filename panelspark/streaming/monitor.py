"""Daily monitoring metrics for model scores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, to_date, when
from pyspark.sql.streaming import StreamingQuery

from panelspark.functions.numeric import classify, is_probability
from panelspark.operators.metrics import confusion_aggregates
from panelspark.sources.versions import KeyedTable
from panelspark.streaming.runner import start_stream

DAILY_KEYS = ["model_nr", "scored_on"]


def daily_figures(scores: DataFrame, label: str, threshold: float = 0.5) -> DataFrame:
    """Compute total, invalid and flagged counts, mean score and confusion matrix per model and day.

    Rows are deduplicated on ``score_id``. Supports both batch and streaming DataFrames.
    """
    valid_score = when(is_probability("score"), col("score"))
    prediction = classify(valid_score, threshold)
    return (
        scores.select("score_id", "model_nr", "scored_at", "score", label)
        .dropDuplicates(["score_id"])
        .withColumn("scored_on", to_date("scored_at"))
        .groupBy(*DAILY_KEYS)
        .agg(
            count("*").alias("n_scores"),
            count_if(valid_score.isNull()).alias("n_unusable"),
            avg(valid_score).alias("mean_score"),
            count_if(prediction == 1).alias("n_flagged"),
            *confusion_aggregates(label, prediction),
        )
    )


def monitor_stream(
    metrics: DataFrame, table: KeyedTable, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the streaming ``metrics`` into ``table``, writing only the days that changed.

    Each micro-batch contains updated daily totals rather than increments, so replay is idempotent.
    """
    return start_stream(
        metrics,
        lambda batch_df, _: table.upsert(batch_df),
        output_dir,
        interval,
        "update",
    )
