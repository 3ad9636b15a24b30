WITH swept AS ${threshold_sweep}
SELECT model_nr, threshold, chosen.macro_f1 AS validation_f1, tested.macro_f1 AS test_f1,
       row_number() OVER (ORDER BY chosen.macro_f1 DESC, model_nr) = 1 AS is_best
FROM (FROM swept WHERE dataset = 'validation' AND is_best) chosen
LEFT JOIN (FROM swept WHERE dataset = 'test') tested USING (model_nr, threshold)
