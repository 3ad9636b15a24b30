WITH declared AS (
    SELECT DISTINCT upload_id, true AS is_declared, unnest([
        'client_nr', 'yearmonth', 'credit_application', 'nr_credit_applications', 'total_nr_trx',
        'nr_debit_trx', 'volume_debit_trx', 'nr_credit_trx', 'volume_credit_trx', 'min_balance',
        'max_balance', 'crg'
    ]) AS column_name
    FROM upload_files
),
counts AS (
    SELECT upload_id, column_name,
           count(*) FILTER (missing) AS n_missing,
           count(*) FILTER (NOT missing AND value IS NULL) AS n_bad
    FROM ${upload_values}
    GROUP BY ALL
)
SELECT upload_id, column_name,
       CASE WHEN position IS NULL THEN 'absent'
            WHEN is_declared THEN 'present'
            ELSE 'extra' END AS status,
       position,
       if(status = 'present', coalesce(n_missing, 0), NULL) AS n_missing,
       if(status = 'present', coalesce(n_bad, 0), NULL) AS n_bad
FROM declared
FULL JOIN ${upload_columns} USING (upload_id, column_name)
LEFT JOIN counts USING (upload_id, column_name)
