SELECT client_nr, yearmonth,
       avg(total_nr_trx::DOUBLE) OVER rolling AS total_nr_trx_rolling_mean_3,
       stddev_samp(total_nr_trx::DOUBLE) OVER rolling AS total_nr_trx_rolling_std_3,
       sum(total_nr_trx::DOUBLE) OVER rolling AS total_nr_trx_rolling_sum_3,
       avg(nr_debit_trx::DOUBLE) OVER rolling AS nr_debit_trx_rolling_mean_3,
       stddev_samp(nr_debit_trx::DOUBLE) OVER rolling AS nr_debit_trx_rolling_std_3,
       sum(nr_debit_trx::DOUBLE) OVER rolling AS nr_debit_trx_rolling_sum_3,
       avg(volume_debit_trx::DOUBLE) OVER rolling AS volume_debit_trx_rolling_mean_3,
       stddev_samp(volume_debit_trx::DOUBLE) OVER rolling AS volume_debit_trx_rolling_std_3,
       sum(volume_debit_trx::DOUBLE) OVER rolling AS volume_debit_trx_rolling_sum_3,
       avg(nr_credit_trx::DOUBLE) OVER rolling AS nr_credit_trx_rolling_mean_3,
       stddev_samp(nr_credit_trx::DOUBLE) OVER rolling AS nr_credit_trx_rolling_std_3,
       sum(nr_credit_trx::DOUBLE) OVER rolling AS nr_credit_trx_rolling_sum_3,
       avg(volume_credit_trx::DOUBLE) OVER rolling AS volume_credit_trx_rolling_mean_3,
       stddev_samp(volume_credit_trx::DOUBLE) OVER rolling AS volume_credit_trx_rolling_std_3,
       sum(volume_credit_trx::DOUBLE) OVER rolling AS volume_credit_trx_rolling_sum_3,
       avg(min_balance::DOUBLE) OVER rolling AS min_balance_rolling_mean_3,
       stddev_samp(min_balance::DOUBLE) OVER rolling AS min_balance_rolling_std_3,
       sum(min_balance::DOUBLE) OVER rolling AS min_balance_rolling_sum_3,
       avg(max_balance::DOUBLE) OVER rolling AS max_balance_rolling_mean_3,
       stddev_samp(max_balance::DOUBLE) OVER rolling AS max_balance_rolling_std_3,
       sum(max_balance::DOUBLE) OVER rolling AS max_balance_rolling_sum_3,
       avg(crg::DOUBLE) OVER rolling AS crg_rolling_mean_3,
       stddev_samp(crg::DOUBLE) OVER rolling AS crg_rolling_std_3,
       sum(crg::DOUBLE) OVER rolling AS crg_rolling_sum_3,
       (sum(total_nr_trx) OVER so_far)::BIGINT AS total_nr_trx_cumulative,
       (sum(nr_debit_trx) OVER so_far)::BIGINT AS nr_debit_trx_cumulative,
       (sum(volume_debit_trx) OVER so_far)::BIGINT AS volume_debit_trx_cumulative,
       (sum(nr_credit_trx) OVER so_far)::BIGINT AS nr_credit_trx_cumulative,
       (sum(volume_credit_trx) OVER so_far)::BIGINT AS volume_credit_trx_cumulative
FROM ${current_panel}
WINDOW so_far AS (PARTITION BY client_nr ORDER BY yearmonth),
       rolling AS (PARTITION BY client_nr ORDER BY yearmonth ROWS 2 PRECEDING)
