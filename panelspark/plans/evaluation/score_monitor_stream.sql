WITH entries AS (
    SELECT DISTINCT score_id, model_nr, scored_at::DATE AS scored_on, credit_application AS label,
           if(score BETWEEN 0 AND 1, score, NULL) AS usable
    FROM score_log
)
SELECT model_nr, scored_on,
       count(*) AS n_scores,
       count(*) - count(usable) AS n_unusable,
       avg(usable) AS mean_score,
       count(*) FILTER (usable > 0.5) AS n_flagged,
       count(*) FILTER (usable > 0.5 AND label = 1) AS tp,
       count(*) FILTER (usable > 0.5 AND label = 0) AS fp,
       count(*) FILTER (usable <= 0.5 AND label = 1) AS fn,
       count(*) FILTER (usable <= 0.5 AND label = 0) AS tn
FROM entries
GROUP BY model_nr, scored_on
