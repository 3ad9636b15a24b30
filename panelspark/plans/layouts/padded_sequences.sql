WITH steps AS ${sequence_steps},
slots AS (SELECT client_nr, unnest(range(32)) AS step FROM (SELECT DISTINCT client_nr FROM steps))
SELECT client_nr,
       list(list_transform(
           [total_nr_trx, nr_debit_trx, volume_debit_trx, nr_credit_trx, volume_credit_trx,
            min_balance, max_balance, crg],
           lambda x: coalesce(x, 0)
       ) ORDER BY step) AS features,
       list(coalesce(credit_application, 0)::FLOAT ORDER BY step) AS labels,
       list(yearmonth IS NOT NULL ORDER BY step) AS mask
FROM slots
LEFT JOIN steps USING (client_nr, step)
GROUP BY client_nr
