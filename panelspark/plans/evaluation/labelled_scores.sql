-- The log entries that have a 0/1 label and a probability.
SELECT model_nr, dataset, credit_application AS label, score
FROM score_log
WHERE credit_application IN (0, 1) AND score BETWEEN 0 AND 1
