-- One row per panel row and measure, missing values included.
SELECT client_nr, yearmonth, measure, value::DOUBLE AS value
FROM ${current_panel}
UNPIVOT INCLUDE NULLS (value FOR measure IN (
    total_nr_trx, nr_debit_trx, volume_debit_trx, nr_credit_trx, volume_credit_trx,
    min_balance, max_balance, crg
))
