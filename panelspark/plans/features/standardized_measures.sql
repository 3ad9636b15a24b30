WITH cells AS (SELECT *, if(yearmonth < 201603, 'train', 'test') AS side FROM ${panel_measures}),
moments AS (
    SELECT measure, avg(value) AS mean, if(min(value) < max(value), stddev_pop(value), 1) AS spread
    FROM cells
    WHERE side = 'train'
    GROUP BY measure
)
FROM (
    SELECT client_nr, yearmonth, side, measure, (value - mean) / spread AS z
    FROM cells
    LEFT JOIN moments USING (measure)
)
PIVOT (first(z) FOR measure IN (
    'total_nr_trx', 'nr_debit_trx', 'volume_debit_trx', 'nr_credit_trx', 'volume_credit_trx',
    'min_balance', 'max_balance', 'crg'
))
