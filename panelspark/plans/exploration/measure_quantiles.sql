SELECT measure,
       unnest([0, 20, 40, 50, 60, 80, 99, 100]) AS percent,
       count(value) AS n_values,
       unnest(quantile_cont(value, [0, 0.2, 0.4, 0.5, 0.6, 0.8, 0.99, 1])) AS quantile
FROM (
    FROM ${stored_measures}
    UNION ALL BY NAME
    SELECT unnest([
        'total_nr_trx', 'nr_debit_trx', 'volume_debit_trx', 'nr_credit_trx', 'volume_credit_trx',
        'min_balance', 'max_balance', 'crg'
    ]) AS measure
)
GROUP BY measure
