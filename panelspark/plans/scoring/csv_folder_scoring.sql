-- The scored rows if every upload lands as the file <upload_id>.csv.
WITH sent AS (
    SELECT upload_id, line_no, map(list(column_name), list(value)) AS cells
    FROM ${sound_values}
    GROUP BY ALL
)
SELECT upload_id || '.csv' AS source_file, line_no, client_nr, yearmonth,
       try_cast(cells['credit_application'] AS INT) AS credit_application,
       cells['nr_credit_applications']::BIGINT AS nr_credit_applications,
       cells['total_nr_trx']::BIGINT AS total_nr_trx,
       cells['nr_debit_trx']::BIGINT AS nr_debit_trx,
       cells['volume_debit_trx']::BIGINT AS volume_debit_trx,
       cells['nr_credit_trx']::BIGINT AS nr_credit_trx,
       cells['volume_credit_trx']::BIGINT AS volume_credit_trx,
       cells['min_balance']::BIGINT AS min_balance,
       cells['max_balance']::BIGINT AS max_balance,
       cells['crg'] AS crg, score, predicted_column
FROM ${upload_scoring}
JOIN sent USING (upload_id, line_no)
