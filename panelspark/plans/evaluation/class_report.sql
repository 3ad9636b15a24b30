WITH classes AS (
    SELECT model_nr, dataset, class::VARCHAR AS class_name,
           coalesce(avg((label = class)::INT) FILTER (predicted = class), 0) AS precision,
           coalesce(avg((predicted = class)::INT) FILTER (label = class), 0) AS recall,
           coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1_score,
           count(*) FILTER (label = class) AS support
    FROM (
        SELECT *, (score >= 0.3)::INT AS predicted, unnest([0, 1]) AS class FROM ${labelled_scores}
    )
    GROUP BY model_nr, dataset, class
)
FROM classes
UNION ALL
SELECT model_nr, dataset, 'macro avg', avg(precision), avg(recall), avg(f1_score),
       sum(support)::BIGINT
FROM classes
GROUP BY ALL
UNION ALL
SELECT model_nr, dataset, 'weighted avg', weighted_avg(precision, support),
       weighted_avg(recall, support), weighted_avg(f1_score, support), sum(support)::BIGINT
FROM classes
GROUP BY ALL
