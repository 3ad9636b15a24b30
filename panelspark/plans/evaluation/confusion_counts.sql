SELECT model_nr, dataset,
       count(*) FILTER (label = 1 AND score > 0.5) AS tp,
       count(*) FILTER (label = 0 AND score > 0.5) AS fp,
       count(*) FILTER (label = 1 AND score <= 0.5) AS fn,
       count(*) FILTER (label = 0 AND score <= 0.5) AS tn,
       coalesce(tp / nullif(tp + fp, 0), 1) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score
FROM ${labelled_scores}
GROUP BY model_nr, dataset
