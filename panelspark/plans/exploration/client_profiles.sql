SELECT client_nr,
       count(*) AS n_rows,
       count(*) FILTER (credit_application = 1) > 0 AS ever_applied,
       count(crg) = 0 AS crg_all_missing,
       avg(total_nr_trx::DOUBLE) AS total_nr_trx_mean,
       median(total_nr_trx::DOUBLE) AS total_nr_trx_median,
       max(total_nr_trx::DOUBLE) AS total_nr_trx_max,
       avg(nr_debit_trx::DOUBLE) AS nr_debit_trx_mean,
       median(nr_debit_trx::DOUBLE) AS nr_debit_trx_median,
       max(nr_debit_trx::DOUBLE) AS nr_debit_trx_max,
       avg(volume_debit_trx::DOUBLE) AS volume_debit_trx_mean,
       median(volume_debit_trx::DOUBLE) AS volume_debit_trx_median,
       max(volume_debit_trx::DOUBLE) AS volume_debit_trx_max,
       avg(nr_credit_trx::DOUBLE) AS nr_credit_trx_mean,
       median(nr_credit_trx::DOUBLE) AS nr_credit_trx_median,
       max(nr_credit_trx::DOUBLE) AS nr_credit_trx_max,
       avg(volume_credit_trx::DOUBLE) AS volume_credit_trx_mean,
       median(volume_credit_trx::DOUBLE) AS volume_credit_trx_median,
       max(volume_credit_trx::DOUBLE) AS volume_credit_trx_max,
       avg(min_balance::DOUBLE) AS min_balance_mean,
       median(min_balance::DOUBLE) AS min_balance_median,
       max(min_balance::DOUBLE) AS min_balance_max,
       avg(max_balance::DOUBLE) AS max_balance_mean,
       median(max_balance::DOUBLE) AS max_balance_median,
       max(max_balance::DOUBLE) AS max_balance_max,
       avg(crg::DOUBLE) AS crg_mean,
       median(crg::DOUBLE) AS crg_median,
       max(crg::DOUBLE) AS crg_max
FROM ${stored_rows}
WHERE client_nr IS NOT NULL
GROUP BY client_nr
