WITH backward AS (
    SELECT *, first_value(value IGNORE NULLS) OVER (
        PARTITION BY client_nr, measure ORDER BY yearmonth
        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
    ) AS next_known
    FROM ${panel_measures}
),
filled AS (
    SELECT client_nr, yearmonth, measure,
           coalesce(next_known, median(next_known) OVER (PARTITION BY measure), 0) AS result,
           (count(next_known) OVER month - count(value) OVER month)::INT AS n_backfilled,
           (8 - count(next_known) OVER month)::INT AS n_median_filled
    FROM backward
    WINDOW month AS (PARTITION BY client_nr, yearmonth)
)
SELECT * EXCLUDE (n_backfilled, n_median_filled), n_backfilled, n_median_filled
FROM filled
PIVOT (first(result) FOR measure IN (
    'total_nr_trx', 'nr_debit_trx', 'volume_debit_trx', 'nr_credit_trx', 'volume_credit_trx',
    'min_balance', 'max_balance', 'crg'
))
