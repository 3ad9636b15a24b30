SELECT model_nr, bin, bin / 20 AS lower, (bin + 1) / 20 AS upper, count(*) AS n_rows
FROM (
    SELECT model_nr, len([edge FOR edge IN range(1, 20) IF edge / 20 < score])::INT AS bin
    FROM score_log
    WHERE score BETWEEN 0 AND 1
)
GROUP BY model_nr, bin
