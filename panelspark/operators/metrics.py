"""Binary classification metrics for any DataFrame of 0/1 labels and scores in [0, 1].

Operators accept grouping columns ``by``, so many models and datasets can be evaluated in one scan.
Threshold-based metrics are derived from the four counts returned by :func:`confusion_matrix`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log,
    map_from_arrays,
    rank,
    sqrt,
    try_divide,
    when,
)

from panelspark.functions.columns import ColumnOrName, as_column, double_literal, quoted
from panelspark.functions.numeric import pearson_residual, probability_bin, safe_divide
from panelspark.operators.ordering import BUCKET, with_range_bucket

THRESHOLDS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
CONFUSION_COLUMNS = ["tp", "fp", "fn", "tn"]
CLASS_METRICS = ["precision", "recall", "f1_score"]

_SCORE_EPSILON = 1e-7


def confusion_aggregates(label: str, predicted: ColumnOrName) -> list[Column]:
    """Return ``tp``, ``fp``, ``fn`` and ``tn`` aggregates, ignoring null labels and predictions."""
    label_col = col(label)
    prediction_col = as_column(predicted)
    outcomes = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    return [
        count_if((label_col == y_true) & (prediction_col == y_pred)).alias(name)
        for name, (y_true, y_pred) in outcomes.items()
    ]


def confusion_matrix(
    df: DataFrame, label: str, predicted: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Count true positives, false positives, false negatives and true negatives per group."""
    return df.groupBy(*by).agg(*confusion_aggregates(label, predicted))


def _class_metrics_sql(label: int) -> dict[str, str]:
    """Build the SQL for one class's metrics from the confusion counts; undefined metrics are 0."""
    tp, fp, fn = ("tp", "fp", "fn") if label == 1 else ("tn", "fn", "fp")
    return {
        "precision": f"coalesce(try_divide({tp}, {tp} + {fp}), 0D)",
        "recall": f"coalesce(try_divide({tp}, {tp} + {fn}), 0D)",
        "f1_score": f"coalesce(try_divide(2 * {tp}, 2 * {tp} + {fp} + {fn}), 0D)",
    }


def _macro_avg_sql(metric: str) -> str:
    return f"({_class_metrics_sql(0)[metric]} + {_class_metrics_sql(1)[metric]}) / 2"


def _weighted_avg_sql(metric: str) -> str:
    weighted_sum = f"{_class_metrics_sql(0)[metric]} * (tn + fp) + {_class_metrics_sql(1)[metric]} * (tp + fn)"
    return f"try_divide({weighted_sum}, tp + fp + fn + tn)"


def positive_f1() -> Column:
    return expr(_class_metrics_sql(1)["f1_score"])


def macro_f1() -> Column:
    return expr(_macro_avg_sql("f1_score"))


def accuracy() -> Column:
    return expr("try_divide(tp + tn, tp + fp + fn + tn)")


def add_binary_metrics(
    confusion: DataFrame, undefined_precision: float = 0.0
) -> DataFrame:
    """Add the positive class's ``precision``, ``recall`` and ``f1_score`` to confusion counts."""
    tp = col("tp")
    return confusion.withColumns(
        {
            "precision": safe_divide(tp, tp + col("fp"), undefined_precision),
            "recall": safe_divide(tp, tp + col("fn")),
            "f1_score": positive_f1(),
        }
    )


def classification_report(confusion: DataFrame) -> DataFrame:
    """Expand each confusion matrix into four rows: both classes, macro and weighted average."""
    total_support = "tp + fp + fn + tn"
    report_rows = {
        "0": {**_class_metrics_sql(0), "support": "tn + fp"},
        "1": {**_class_metrics_sql(1), "support": "tp + fn"},
        "macro avg": {
            **{name: _macro_avg_sql(name) for name in CLASS_METRICS},
            "support": total_support,
        },
        "weighted avg": {
            **{name: _weighted_avg_sql(name) for name in CLASS_METRICS},
            "support": total_support,
        },
    }
    structs = ", ".join(
        f"struct('{class_name}' AS class_name, "
        f"{', '.join(f'{sql} AS {name}' for name, sql in metric_exprs.items())})"
        for class_name, metric_exprs in report_rows.items()
    )
    return confusion.selectExpr("*", f"inline(array({structs}))").drop(
        *CONFUSION_COLUMNS
    )


def weighted_metrics(confusion: DataFrame) -> DataFrame:
    """Return accuracy and support-weighted class metrics as ``metric``, ``metric_value`` rows."""
    metrics = {
        "accuracy": accuracy(),
        **{name: expr(_weighted_avg_sql(name)) for name in CLASS_METRICS},
    }
    metric_map = map_from_arrays(lit(list(metrics)), array(*metrics.values()))
    return confusion.select(
        "*", explode(metric_map).alias("metric", "metric_value")
    ).drop(*CONFUSION_COLUMNS)


def metric_log_entries(confusion: DataFrame) -> DataFrame:
    """Return the weighted metrics and the full classification report as experiment log rows."""
    report = classification_report(confusion)
    value_cols = [*CLASS_METRICS, "support"]
    id_cols = [name for name in report.columns if name not in value_cols]
    per_class = report.unpivot(id_cols, value_cols, "metric", "metric_value")
    return per_class.unionByName(weighted_metrics(confusion), allowMissingColumns=True)


def mark_best(
    df: DataFrame, metric: str, tie_breakers: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``is_best`` per group, ranking by ``metric`` descending, then tie breakers ascending."""
    rank_window = Window.partitionBy(*by).orderBy(desc(metric), *tie_breakers)
    return df.withColumn("is_best", rank().over(rank_window) == 1)


def sweep_thresholds(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    thresholds: Sequence[float] = THRESHOLDS,
) -> DataFrame:
    """Compute confusion counts and ``macro_f1`` at each threshold and flag the best per group.

    Scores strictly above a threshold predict 1. Ties are broken by the lowest threshold.
    """
    is_positive = f"{quoted(label)} = 1"
    is_negative = f"{quoted(label)} = 0"
    structs = ", ".join(
        f"struct({threshold} AS threshold, count_if({quoted(score)} > {threshold} AND {is_positive}) AS tp,"
        f" count_if({quoted(score)} > {threshold} AND {is_negative}) AS fp)"
        for threshold in map(double_literal, thresholds)
    )
    counts_df = df.groupBy(*by).agg(
        expr(f"array({structs}) AS cuts"),
        expr(f"count_if({is_positive}) AS positives"),
        expr(f"count_if({is_negative}) AS negatives"),
    )
    sweep_df = (
        counts_df.select("*", inline("cuts"))
        .withColumns({"fn": expr("positives - tp"), "tn": expr("negatives - fp")})
        .select(*by, "threshold", *CONFUSION_COLUMNS, macro_f1().alias("macro_f1"))
    )
    return mark_best(sweep_df, "macro_f1", ["threshold"], by)


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``roc_area`` per group; ties count half.

    Labels are counted per distinct score within range buckets. Each positive outranks the
    lower-scored negatives in its own bucket plus all negatives in lower buckets, so no task has to
    sort an entire group.
    """
    bucketed_df, _ = with_range_bucket(df, by, score)
    per_score = bucketed_df.groupBy(*by, BUCKET, score).agg(
        count_if(col(label) == 1).alias("positives"),
        count_if(col(label) == 0).alias("negatives"),
    )
    totals = [F.sum(name).alias(name) for name in ("positives", "negatives", "wins")]
    positives = col("positives").cast("double")
    negatives = col("negatives")

    cum_negatives_by_score = F.sum(negatives).over(
        Window.partitionBy(*by, BUCKET).orderBy(score)
    )
    per_bucket = (
        per_score.withColumn(
            "wins", positives * (cum_negatives_by_score - negatives / 2)
        )
        .groupBy(*by, BUCKET)
        .agg(*totals)
    )
    cum_negatives_by_bucket = F.sum(negatives).over(
        Window.partitionBy(*by).orderBy(BUCKET)
    )
    return (
        per_bucket.withColumn(
            "wins", col("wins") + positives * (cum_negatives_by_bucket - negatives)
        )
        .groupBy(*by)
        .agg(*totals)
        .withColumn("roc_area", try_divide("wins", positives * negatives))
        .drop("wins")
    )


def calibration_curve(
    df: DataFrame, label: str, score: str, bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count, mean score and positive rate per non-empty, right-closed score bin."""
    return df.groupBy(*by, probability_bin(score, bins).alias("bin")).agg(
        count("*").alias("n_rows"),
        avg(score).alias("mean_score"),
        avg(label).alias("positive_share"),
    )


def compute_losses(
    df: DataFrame, label: str, score: str, by: Sequence[str] = (), gamma: float = 2.0
) -> DataFrame:
    """Compute log loss, focal loss and the root mean square of the Pearson residuals.

    Scores are clipped to just inside (0, 1), so a fully confident wrong prediction has finite loss.
    """
    clipped = least(greatest(score, lit(_SCORE_EPSILON)), lit(1 - _SCORE_EPSILON))
    true_class_prob = when(col(label) == 1, clipped).otherwise(1 - clipped)
    return df.groupBy(*by).agg(
        count("*").alias("n_rows"),
        avg(-log(true_class_prob)).alias("log_loss"),
        avg(-F.pow(1 - true_class_prob, gamma) * log(true_class_prob)).alias(
            "focal_loss"
        ),
        sqrt(avg(F.pow(pearson_residual(label, clipped), 2))).alias("residual_rms"),
    )


def apply_quality_gate(
    scores: DataFrame, min_score: float = 0.6, max_gap: float = 0.05
) -> DataFrame:
    """Add the absolute ``gap`` between ``train_score`` and ``test_score`` and a ``verdict``."""
    verdict = (
        when(isnull("gap"), "incomplete")
        .when(col("test_score") < min_score, "too_low")
        .when(col("gap") > max_gap, "gap")
        .otherwise("pass")
    )
    gap = F.abs(col("train_score") - col("test_score"))
    return scores.withColumn("gap", gap).withColumn("verdict", verdict)
