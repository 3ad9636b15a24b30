-- One row per warehouse row and measure, missing values included.
SELECT client_nr, yearmonth, credit_application, measure, value::DOUBLE AS value
FROM ${stored_rows}
UNPIVOT INCLUDE NULLS (value FOR measure IN (
    total_nr_trx, nr_debit_trx, volume_debit_trx, nr_credit_trx, volume_credit_trx,
    min_balance, max_balance, crg
))
