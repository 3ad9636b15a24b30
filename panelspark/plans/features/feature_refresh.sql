-- After the refresh, the table equals one built from all rows.
SELECT client_nr, yearmonth,
       lag(total_nr_trx::DOUBLE) OVER rolling AS total_nr_trx_lag_1,
       avg(total_nr_trx) OVER rolling AS total_nr_trx_rolling_mean_3,
       avg(total_nr_trx) OVER earlier AS total_nr_trx_mean_last_6,
       lag(nr_debit_trx::DOUBLE) OVER rolling AS nr_debit_trx_lag_1,
       avg(nr_debit_trx) OVER rolling AS nr_debit_trx_rolling_mean_3,
       avg(nr_debit_trx) OVER earlier AS nr_debit_trx_mean_last_6,
       lag(volume_debit_trx::DOUBLE) OVER rolling AS volume_debit_trx_lag_1,
       avg(volume_debit_trx) OVER rolling AS volume_debit_trx_rolling_mean_3,
       avg(volume_debit_trx) OVER earlier AS volume_debit_trx_mean_last_6,
       lag(nr_credit_trx::DOUBLE) OVER rolling AS nr_credit_trx_lag_1,
       avg(nr_credit_trx) OVER rolling AS nr_credit_trx_rolling_mean_3,
       avg(nr_credit_trx) OVER earlier AS nr_credit_trx_mean_last_6,
       lag(volume_credit_trx::DOUBLE) OVER rolling AS volume_credit_trx_lag_1,
       avg(volume_credit_trx) OVER rolling AS volume_credit_trx_rolling_mean_3,
       avg(volume_credit_trx) OVER earlier AS volume_credit_trx_mean_last_6,
       lag(min_balance::DOUBLE) OVER rolling AS min_balance_lag_1,
       avg(min_balance) OVER rolling AS min_balance_rolling_mean_3,
       avg(min_balance) OVER earlier AS min_balance_mean_last_6,
       lag(max_balance::DOUBLE) OVER rolling AS max_balance_lag_1,
       avg(max_balance) OVER rolling AS max_balance_rolling_mean_3,
       avg(max_balance) OVER earlier AS max_balance_mean_last_6,
       lag(crg::DOUBLE) OVER rolling AS crg_lag_1,
       avg(crg) OVER rolling AS crg_rolling_mean_3,
       avg(crg) OVER earlier AS crg_mean_last_6
FROM ${current_panel}
WINDOW rolling AS (PARTITION BY client_nr ORDER BY yearmonth ROWS 2 PRECEDING),
       earlier AS (
           PARTITION BY client_nr ORDER BY yearmonth ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING
       )
