SELECT count(*) AS n_rows,
       avg(months) AS mean_length,
       nullif(corr(months, credit_application), 'NaN'::DOUBLE) AS pearson_r
FROM (SELECT *, count(*) OVER (PARTITION BY client_nr) AS months FROM ${current_panel})
WHERE credit_application IN (0, 1)
