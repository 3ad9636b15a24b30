WITH swept AS (
    SELECT model_nr, dataset, threshold,
           count(*) FILTER (label = 1 AND score > threshold) AS tp,
           count(*) FILTER (label = 0 AND score > threshold) AS fp,
           count(*) FILTER (label = 1 AND score <= threshold) AS fn,
           count(*) FILTER (label = 0 AND score <= threshold) AS tn,
           (coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)
               + coalesce(2 * tn / nullif(2 * tn + fp + fn, 0), 0)) / 2 AS macro_f1
    FROM (SELECT *, unnest(range(1, 10)) / 10 AS threshold FROM ${labelled_scores})
    GROUP BY model_nr, dataset, threshold
)
SELECT *,
       row_number() OVER (PARTITION BY model_nr, dataset ORDER BY macro_f1 DESC, threshold) = 1
           AS is_best
FROM swept
