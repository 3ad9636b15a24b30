-- The first place of every name in an upload's header, and what the schema says of that name.
SELECT upload_id, width,
       translate(field, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS column_name,
       min(position) AS position,
       column_name IN (
           'client_nr', 'yearmonth', 'total_nr_trx', 'nr_debit_trx', 'volume_debit_trx',
           'nr_credit_trx', 'volume_credit_trx', 'min_balance', 'max_balance', 'crg'
       ) AS required
FROM ${upload_fields}
WHERE line_no = 1
GROUP BY upload_id, width, column_name
