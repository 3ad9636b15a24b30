WITH limited AS (
    SELECT *, least(greatest(score, 1e-7), 1 - 1e-7) AS p, if(label = 1, p, 1 - p) AS t
    FROM ${labelled_scores}
)
SELECT model_nr, dataset,
       count(*) AS n_rows,
       avg(-ln(t)) AS log_loss,
       avg(-pow(1 - t, 2) * ln(t)) AS focal_loss,
       sqrt(avg(pow(label - p, 2) / (p * (1 - p)))) AS residual_rms
FROM limited
GROUP BY ALL
