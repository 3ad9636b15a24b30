SELECT model_nr, dataset,
       len([edge FOR edge IN range(1, 50) IF edge / 50 < score])::INT AS bin,
       count(*) AS n_rows,
       avg(score) AS mean_score,
       avg(label) AS positive_share
FROM ${labelled_scores}
GROUP BY model_nr, dataset, bin
