WITH latest AS (
    SELECT run_id, lower(trim(dataset, ' ')) AS side, metric_value
    FROM run_metrics
    WHERE stage = 'final' AND metric = 'accuracy' AND NOT isnan(metric_value)
    QUALIFY row_number() OVER (PARTITION BY run_id, side ORDER BY logged_at DESC, entry_id DESC) = 1
)
SELECT run_id,
       max(metric_value) FILTER (side = 'train') AS train_score,
       max(metric_value) FILTER (side = 'test') AS test_score,
       abs(train_score - test_score) AS gap,
       CASE WHEN gap IS NULL THEN 'incomplete'
            WHEN test_score < 0.6 THEN 'too_low'
            WHEN gap > 0.05 THEN 'gap'
            ELSE 'pass' END AS verdict
FROM (SELECT DISTINCT run_id FROM run_metrics)
LEFT JOIN latest USING (run_id)
GROUP BY run_id
