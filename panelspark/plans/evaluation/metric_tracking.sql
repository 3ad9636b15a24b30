WITH scores AS (
    SELECT model_nr, dataset,
           (tp + fn) / (tp + fp + fn + tn) AS share,
           (tp + tn) / (tp + fp + fn + tn) AS accuracy,
           share * coalesce(tp / nullif(tp + fp, 0), 0)
               + (1 - share) * coalesce(tn / nullif(tn + fn, 0), 0) AS precision,
           accuracy AS recall,
           share * f1_score
               + (1 - share) * coalesce(2 * tn / nullif(2 * tn + fp + fn, 0), 0) AS f1_score
    FROM ${confusion_counts}
)
SELECT model_nr, dataset, metric, 0.5::DOUBLE AS threshold, metric_value
FROM scores
UNPIVOT (metric_value FOR metric IN (accuracy, precision, recall, f1_score))
