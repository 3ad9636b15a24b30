WITH recent AS (
    SELECT client_nr, yearmonth, measure,
           list_resize(list_reverse(coalesce(list(value) OVER (
               PARTITION BY client_nr, measure ORDER BY yearmonth
               ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING
           ), [])), 6) AS lags
    FROM ${panel_measures}
),
histories AS (
    SELECT client_nr, yearmonth, measure || '_history' AS name,
           lags || flatten([
               [list_min(lags[:k]), list_max(lags[:k]),
                list_avg(lags[:k]), list_stddev_samp(lags[:k])]
               FOR k IN range(2, 7)
           ]) AS history
    FROM recent
)
FROM histories
PIVOT (first(history) FOR name IN (
    'total_nr_trx_history', 'nr_debit_trx_history', 'volume_debit_trx_history',
    'nr_credit_trx_history', 'volume_credit_trx_history', 'min_balance_history',
    'max_balance_history', 'crg_history'
))
