WITH logged AS (
    SELECT client_nr, yearmonth,
           ln(1 + if(total_nr_trx > -1, total_nr_trx, NULL)) AS total_nr_trx,
           ln(1 + if(nr_debit_trx > -1, nr_debit_trx, NULL)) AS nr_debit_trx,
           ln(1 + if(volume_debit_trx > -1, volume_debit_trx, NULL)) AS volume_debit_trx,
           ln(1 + if(nr_credit_trx > -1, nr_credit_trx, NULL)) AS nr_credit_trx,
           COLUMNS('volume_credit_trx|_balance')::DOUBLE
    FROM ${current_panel}
),
caps AS (
    SELECT *,
           quantile_cont(volume_debit_trx, 0.99) OVER () AS debit_cap,
           quantile_cont(volume_credit_trx, 0.99) OVER () AS credit_cap,
           quantile_cont(max_balance, 0.99) OVER () AS balance_cap
    FROM logged
),
capped AS (
    SELECT * EXCLUDE (debit_cap, credit_cap, balance_cap) REPLACE (
        if(volume_debit_trx > debit_cap, debit_cap, volume_debit_trx) AS volume_debit_trx,
        if(volume_credit_trx > credit_cap, credit_cap, volume_credit_trx) AS volume_credit_trx,
        if(max_balance > balance_cap, balance_cap, max_balance) AS max_balance
    )
    FROM caps
)
SELECT *,
       total_nr_trx / nullif(max_balance, 0) AS transaction_balance_ratio,
       nr_debit_trx / nullif(nr_credit_trx, 0) AS debit_credit_ratio,
       if(min_balance < 0, 1, 0) AS min_balance_negative_flag,
       ln(1 + abs(min_balance)) AS min_balance_abs,
       if(max_balance < 0, 1, 0) AS max_balance_negative_flag,
       ln(1 + abs(max_balance)) AS max_balance_abs
FROM capped
